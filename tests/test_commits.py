"""Where refreshes put their reports, and what happens when two run at once or in separate sessions."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

from skytally.operators import reports
from skytally.operators.cleaning import valid_flights
from skytally.plans import refresh, storage
from skytally.schema import REPORT_NAMES, STORE_SCHEMA
from tests.rows import edge_flights

D = dt.date


def _store(spark, path="top/{}", path_all="all/{}"):
    rows = [(n, 3, "desc", D(2023, 12, 31), D(2023, 1, 1), D(2023, 12, 31), path.format(n), path_all.format(n)) for n in REPORT_NAMES]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reports_go_where_they_are_configured(spark, scratch):
    flights, root = edge_flights(spark), f"{scratch}/root"
    assert refresh.current_reports(spark, root).collect() == []
    for run in (1, 2):
        store = _store(spark, scratch + "/site/top/{}.csv", f"file://{scratch}/site/all/{{}}.csv")
        result = refresh.refresh_reports(spark, flights, store, reports.empty_state(spark), root)
        places = {r["metric_name"]: r for r in refresh.current_reports(spark, root).collect()}
        assert places.keys() == set(REPORT_NAMES)
        assert len(os.listdir(f"{scratch}/site/top/OnTimeAirlines.csv")) == run
        for name in REPORT_NAMES:
            place = places[name]
            assert place["path"] == f"{scratch}/site/top/{name}.csv/{result.version}"
            full = spark.read.schema(result.full_report(name).schema).option("header", True).csv(place["path_all"])
            assert _rows(full) == _rows(result.full_report(name))


def test_a_refresh_that_comes_too_late_counts_again_on_top(spark, scratch, monkeypatch):
    store, none = _store(spark), reports.empty_state(spark)
    first, every = edge_flights(spark, first_batch_only=True), edge_flights(spark)
    build = refresh._build_version
    built = []

    def overtaken(*args):
        result = build(*args)
        built.append(result.version)
        if len(built) == 1:  # another refresh commits while this one is still at work
            refresh.refresh_reports(spark, every, store, none, scratch)
        return result

    monkeypatch.setattr(refresh, "_build_version", overtaken)
    last = refresh.refresh_reports(spark, first, store, none, scratch)
    assert storage.log_entries(spark, f"{scratch}/log") == built[1:] == [built[1], last.version]
    assert set(last.batch_rows.values()) == {0}
    assert _rows(last.state) == _rows(reports.state_from_flights(valid_flights(every)))


def test_refreshes_at_once_count_every_flight_once(spark, scratch):
    store, none, flights = _store(spark), reports.empty_state(spark), edge_flights(spark)
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(refresh.refresh_reports, spark, flights, store, none, scratch, only=[n]) for n in REPORT_NAMES[:3]]
    versions = {r.result().version for r in runs}
    assert set(storage.log_entries(spark, f"{scratch}/log")) == versions
    last = refresh.refresh_reports(spark, flights, store, none, scratch)
    assert sorted(last.batch_rows.values()) == [0, 0, 0, 7, 7, 7]
    assert _rows(last.state) == _rows(reports.state_from_flights(valid_flights(flights)))


SESSION = """
import sys
from pyspark.sql import SparkSession
from skytally import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
jobs.refresh_all_reports(spark, sys.argv[2]).count()
from skytally.plans import storage
log = jobs._history(spark, sys.argv[2]) + "/log"
print("versions", len(storage.log_entries(spark, log)), spark.read.parquet(
    log[:-4] + "/versions/" + storage.log_entries(spark, log)[-1] + "/batch").count())
"""


def test_a_second_session_goes_on_from_the_first(scratch, sf001):
    command = [sys.executable, "-c", SESSION, scratch, sf001]
    found = [subprocess.run(command, capture_output=True, text=True, timeout=300, check=True).stdout for _ in range(2)]
    words = [next(line for line in out.splitlines() if line.startswith("versions")).split() for out in found]
    assert [w[1] for w in words] == ["1", "2"]
    assert int(words[0][2]) > 0 and words[1][2] == "0"
