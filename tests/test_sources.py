"""CSV sources and sinks: positional reads, round trips of published reports, the manifest."""

from __future__ import annotations

import datetime as dt

import pytest

from skytally.schema import STORE_SCHEMA
from skytally.sources.tables import (
    load_datasets,
    resolve_manifest,
    scan_airports,
    scan_flights,
    scan_metric_store,
    scan_report,
    write_csv,
)


def test_report_round_trip_keeps_text(spark, scratch):
    rows = [("ÅBC", 3), ("0705", 2), ("A B", 1)]  # accented, leading zero, no-break space
    df = spark.createDataFrame(rows, "airport string, count long")
    write_csv(df, f"{scratch}/r", single_file=True)
    back = scan_report(spark, f"{scratch}/r", "TopAirportsByFlights")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_missing_report_is_empty_history(spark, scratch):
    assert scan_report(spark, f"{scratch}/nothing", "DelayPercents").count() == 0


def test_positional_scan_ignores_header_names(spark, scratch):
    path = f"{scratch}/airports.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("code;name;city;state;country;lat;lon\n")
        f.write("AAA;Airport A;City;ST;USA;;-70.5\n")
        f.write("BBB;Aéroport B;Ville;ST;USA;45.0;\n")
    got = sorted(tuple(r) for r in scan_airports(spark, path, sep=";").collect())
    assert got == [
        ("AAA", "Airport A", "City", "ST", "USA", 0.0, -70.5),
        ("BBB", "Aéroport B", "Ville", "ST", "USA", 45.0, 0.0),
    ]


def test_flight_csv_keeps_clock_text_and_fails_on_bad_number(spark, scratch):
    good = f"{scratch}/good.csv"
    # A flight made up for this test: early departure shortly after midnight, no delay causes.
    cols = ["2022", "7", "19", "2", "ZQ", "3071", "N555QZ", "XAA", "XBB", "0020", "0013", "-7", "12", "0025",
            "95", "88", "70", "512", "0135", "6", "0155", "0141", "-14", "0", "0", "", "", "", "", "", ""]
    with open(good, "w") as f:
        f.write("HEADER\n" + ",".join(cols) + "\n")
    row = scan_flights(spark, good).collect()[0]
    assert row["scheduled_departure"] == "0020" and row["departure_delay"] == -7
    assert row["cancellation_reason"] is None and row["weather_delay"] is None
    bad = f"{scratch}/bad.csv"
    with open(bad, "w") as f:
        f.write("HEADER\n" + ",".join(cols[:11] + ["x"] + cols[12:]) + "\n")
    with pytest.raises(Exception):
        scan_flights(spark, bad).collect()


def test_metric_store_csv(spark, scratch):
    path = f"{scratch}/store.csv"
    with open(path, "w") as f:
        f.write("metric_name,top,order,date,date_from,date_to,path,path_all\n")
        f.write("DelayReasons,5,desc,2023-01-01,2010-01-01,2011-12-31,top.csv,all.csv\n")
    row = scan_metric_store(spark, path).collect()[0]
    assert row["date_to"] == dt.date(2011, 12, 31) and row["top"] == 5


def test_manifest_first_listing_wins_and_missing_name_fails(spark):
    m = spark.createDataFrame(
        [("flights", "f1"), ("airlines", "a"), ("flights", "f2"), ("airports", "p")], "name string, path string"
    )
    assert resolve_manifest(m)["flights"] == "f1"
    frames, summary = load_datasets(
        spark, m, lambda name, path: spark.createDataFrame([(path,)], "p string")
    )
    assert sorted(tuple(r) for r in summary.collect()) == [("airlines", "a", 1), ("airports", "p", 1), ("flights", "f1", 1)]
    with pytest.raises(ValueError, match="airports"):
        resolve_manifest(spark.createDataFrame([("flights", "f")], "name string, path string"))


def test_store_schema_names():
    assert STORE_SCHEMA.fieldNames() == [
        "metric_name", "top", "order", "date", "date_from", "date_to", "path", "path_all",
    ]


def test_required_dataset_listed_late_in_a_long_manifest(spark):
    from pyspark.sql import functions as F

    from skytally.sources.tables import resolve_manifest

    long = spark.range(120_000).select(F.concat(F.lit("n"), "id").alias("name"), F.lit("x").alias("path"))
    late = spark.createDataFrame([("flights", "first"), ("flights", "second")], "name string, path string")
    assert resolve_manifest(long.union(late.coalesce(1)), ["flights"]) == {"flights": "first"}
