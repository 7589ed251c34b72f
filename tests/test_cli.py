"""The command-line refresh over CSV inputs, run twice."""

from __future__ import annotations

import datetime as dt

from skytally.__main__ import main
from skytally.plans import storage
from skytally.schema import FLIGHT_COLUMNS, REPORT_NAMES
from tests.rows import EDGE_COLUMNS, EDGE_ROWS


def _write(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")


def test_cli_refresh_twice(spark, scratch, capsys):
    flights = []
    for r in EDGE_ROWS:
        values = dict(zip(EDGE_COLUMNS, r))
        flights.append([values.get(c) for c in FLIGHT_COLUMNS])
    _write(f"{scratch}/flights.csv", [c.upper() for c in FLIGHT_COLUMNS], flights)
    _write(f"{scratch}/airlines.csv", ["IATA_CODE", "AIRLINE"], [("X1", "Ex One")])
    _write(f"{scratch}/airports.csv", ["IATA_CODE", "AIRPORT", "CITY", "STATE", "COUNTRY", "LATITUDE", "LONGITUDE"],
           [("AAA", "A", "C", "S", "USA", 1.0, 2.0)])
    _write(f"{scratch}/manifest.csv", ["name", "path"],
           [("airlines", f"{scratch}/airlines.csv"), ("airports", f"{scratch}/airports.csv"),
            ("flights", f"{scratch}/flights.csv")])
    _write(f"{scratch}/store.csv", ["metric_name", "top", "order", "date", "date_from", "date_to", "path", "path_all"],
           [(n, 2, "desc", "2023-12-31", "2023-01-01", "2023-12-31", f"top/{n}.csv", f"all/{n}.csv") for n in REPORT_NAMES])
    root = f"{scratch}/out"
    args = [f"{scratch}/manifest.csv", f"{scratch}/store.csv", root, "--run-date", "2024-01-10"]
    main(args)
    first = storage.latest_committed(spark, f"{root}/store")
    main(args)
    second = storage.latest_committed(spark, f"{root}/store")
    assert first != second
    a = sorted(tuple(r) for r in spark.read.parquet(f"{root}/store/{first}").collect())
    b = sorted(tuple(r) for r in spark.read.parquet(f"{root}/store/{second}").collect())
    assert a == b
    assert all(r[5] == dt.date(2024, 1, 9) for r in a)
    top = spark.read.option("header", True).csv(f"{root}/versions/{first}/top/TopAirportsByFlights.csv").collect()
    assert [(r["airport"], r["count"]) for r in top] == [("CCC", "3"), ("AAA", "2")]
