"""Multi-step jobs: incremental refresh with versioned state, recovery and publishing."""
