"""Command-line refresh of all six reports.

    python -m skytally MANIFEST_CSV STORE_CSV OUTPUT_ROOT [--state PARQUET] [--run-date YYYY-MM-DD]

MANIFEST_CSV names the airlines, airports and flights CSV files (name,path);
STORE_CSV is the report control table.  Saved totals come from the newest
committed version under OUTPUT_ROOT, or from --state on the first run.
The next control table is printed when the run has committed.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from skytally.operators.reports import empty_state
from skytally.plans.refresh import refresh_reports
from skytally.schema import AIRLINE_SCHEMA, AIRPORT_SCHEMA, FLIGHT_SCHEMA
from skytally.sources.tables import (
    csv_dataset_reader,
    load_datasets,
    scan_manifest,
    scan_metric_store,
)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="skytally", description="Refresh the six flight reports.")
    p.add_argument("manifest")
    p.add_argument("store")
    p.add_argument("output_root")
    p.add_argument("--state", help="Parquet saved totals for the first run")
    p.add_argument("--run-date", type=dt.date.fromisoformat)
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName("skytally-refresh").getOrCreate()
    reader = csv_dataset_reader(
        spark, {"airlines": AIRLINE_SCHEMA, "airports": AIRPORT_SCHEMA, "flights": FLIGHT_SCHEMA}
    )
    frames, _ = load_datasets(spark, scan_manifest(spark, args.manifest), reader)
    state = spark.read.parquet(args.state) if args.state else empty_state(spark)
    result = refresh_reports(
        spark,
        _with_load_columns(frames["flights"]),
        scan_metric_store(spark, args.store),
        state,
        args.output_root,
        run_date=args.run_date,
    )
    result.store.show(truncate=False)


def _with_load_columns(flights):
    """CSV deliveries carry no load columns; the refresh reads only the flight columns."""
    from pyspark.sql import functions as F

    return flights.withColumns(
        {"source_file": F.input_file_name(), "loaded_at": F.current_timestamp()}
    )


if __name__ == "__main__":
    main()
