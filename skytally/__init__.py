"""skytally: incremental flight-performance reporting on Spark.

The package keeps six ranked reports over a table of flight legs up to date
(departures per airport, operated flights per airline, on-time departures per
airline and airport, mean arrival delay per weekday, flights per delay cause
and each cause's share of delay minutes), plus loading, auditing, analytic,
graph, model and streaming jobs over the same data.

Everything is expressed with the DataFrame API so that Catalyst can push
filters into the scan, prune columns and plan partial aggregation.
"""

__all__ = ["schema", "session"]
