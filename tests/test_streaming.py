"""Streaming jobs fed file by file, stopped and restarted, against their batch counterparts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytally.operators import analytics, cleaning, reports
from skytally.schema import RAW_COLUMNS, TOP_AIRPORTS
from skytally.streaming import flights as S


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The small flight table landed as four files in load order."""
    root = str(tmp_path_factory.mktemp("landing"))
    raw = spark.read.parquet(f"{sf001}/flights.parquet")
    year = F.year("loaded_at")
    parts = [raw.where(year <= 2021), raw.where(year == 2022), raw.where(year == 2023), raw.where(year >= 2024)]
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{root}/part{i}")
    return raw, root


def _rounded(c: Counter) -> Counter:
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in k) for k in c.elements())


def _stream(spark, root):
    return S.flight_stream(spark, f"{root}/part[0-9]/*.parquet", max_files_per_trigger=1)


def test_airport_departures_survives_restart(spark, landed, scratch, tmp_path):
    raw, root = landed
    # A first run sees only the first two files; the restart picks up the rest.
    early = str(tmp_path / "early")
    for i in (0, 1):
        spark.read.parquet(f"{root}/part{i}").coalesce(1).write.parquet(f"{early}/part{i}")
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    S.airport_departures(_stream(spark, early), cp, out)
    for i in (2, 3):
        spark.read.parquet(f"{root}/part{i}").coalesce(1).write.parquet(f"{early}/part{i}")
    final = S.airport_departures(_stream(spark, early), cp, out)
    want = reports.report_from_flights(cleaning.valid_flights(raw), TOP_AIRPORTS)
    assert bag(final) == bag(want)


def test_delay_cause_counts_stream_equals_batch(spark, landed, scratch):
    raw, root = landed
    got = S.delay_cause_counts(_stream(spark, root), f"{scratch}/cp", f"{scratch}/out")
    want = reports.report_from_flights(cleaning.valid_flights(raw), "DelayReasons")
    assert bag(got) == bag(want)


def test_refresh_reports_stream_equals_batch(spark, landed, scratch):
    raw, root = landed
    got = S.refresh_reports(_stream(spark, root), f"{scratch}/cp", f"{scratch}/out")
    state = reports.state_from_flights(cleaning.valid_flights(raw))
    want = reports.report_values(state)
    assert _rounded(bag(got)) == _rounded(bag(want))


def test_dedupe_stream_keeps_one_copy(spark, landed, scratch):
    raw, root = landed
    got = S.dedupe(_stream(spark, root), f"{scratch}/cp", f"{scratch}/out")
    assert bag(got, RAW_COLUMNS) == bag(raw.dropDuplicates(), RAW_COLUMNS)


def test_dedupe_stream_takes_files_in_any_order(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/flights.parquet")
    days = [r[0] for r in raw.select(F.to_date("loaded_at")).distinct().orderBy(F.to_date("loaded_at").desc()).collect()]
    cuts = [days[0], days[len(days) // 3], days[2 * len(days) // 3], days[-1]]
    for k, (new, old) in enumerate(zip(cuts, cuts[1:], strict=False)):
        day = F.to_date("loaded_at")
        part = raw.where((day <= F.lit(new)) & ((day > F.lit(old)) | F.lit(k == 2)))
        part.coalesce(1).write.parquet(f"{scratch}/land/part{k}")
        if k:  # the stream stops after the first two files and starts again for the third
            got = S.dedupe(_stream(spark, f"{scratch}/land"), f"{scratch}/cp", f"{scratch}/out")
    assert bag(got, RAW_COLUMNS) == bag(raw.dropDuplicates(), RAW_COLUMNS)


def test_latest_versions_stream_equals_batch(spark, landed, scratch):
    raw, root = landed
    got = S.latest_versions(_stream(spark, root), f"{scratch}/cp", f"{scratch}/out")
    want = cleaning.latest_versions(cleaning.valid_flights(raw))
    cols = RAW_COLUMNS + ["flight_date"]
    assert bag(got, cols) == bag(want, cols)


def test_daily_departures_with_lateness(spark, landed, scratch):
    raw, root = landed
    result = S.daily_departures_with_lateness(_stream(spark, root), f"{scratch}/cp", f"{scratch}/out")
    valid = cleaning.valid_flights(raw)
    limit = (F.unix_date("flight_date").cast("long") + 3) * 86_400_000_000
    accepted = valid.where(F.unix_micros("loaded_at") < limit)
    want = analytics.daily_airport_departures(accepted).select("origin_airport", "flight_date", "departures")
    assert bag(result.departures) == bag(want)
    assert result.dropped.count() == valid.count() - accepted.count()
