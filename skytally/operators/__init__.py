"""DataFrame -> DataFrame operators: cleaning, reports, rankings, analytics, graphs and models."""
