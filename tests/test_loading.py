"""Loading jobs: the curated latest-version table under batches in any order, and the clean load."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytally.operators import cleaning
from skytally.operators.analytics import file_quality_summary, previous_legs
from skytally.operators.legs import late_aircraft_root_causes
from skytally.plans import storage
from skytally.plans.files import totals_by_file
from skytally.plans.loading import load_flights, upsert_corrections
from skytally.schema import RAW_COLUMNS, RAW_FLIGHT_SCHEMA

COLS = RAW_COLUMNS + ["flight_date"]


def bag(df):
    return Counter(tuple(r) for r in df.select(*COLS).collect())


def test_batches_in_any_order_give_the_one_pass_table(spark, sf001, scratch):
    valid = cleaning.valid_flights(spark.read.parquet(f"{sf001}/flights.parquet"))
    want = bag(cleaning.latest_versions(valid))
    y = F.year("loaded_at")
    parts = [valid.where(y >= 2023), valid.where(y <= 2021), valid.where(y == 2022)]
    out = None
    for p in parts:
        out = upsert_corrections(spark, p, scratch)
    assert bag(out) == want
    before = storage.latest_committed(spark, f"{scratch}/manifest")
    replay = upsert_corrections(spark, parts[1], scratch)
    assert bag(replay) == want
    assert storage.latest_committed(spark, f"{scratch}/manifest") != before


def test_only_touched_dates_are_rewritten(spark, sf001, scratch):
    valid = cleaning.valid_flights(spark.read.parquet(f"{sf001}/flights.parquet"))
    upsert_corrections(spark, valid, scratch)
    one_day = valid.where(F.col("flight_date") == F.lit("2022-03-01").cast("date"))
    upsert_corrections(spark, one_day, scratch)
    latest = storage.latest_committed(spark, f"{scratch}/manifest")
    versions = spark.read.parquet(f"{scratch}/manifest/{latest}").groupBy("version").count().collect()
    counts = sorted(r["count"] for r in versions)
    assert counts[0] == 1 and len(counts) == 2


def test_clean_load_fills_blanks_and_quarantines(spark, odd, scratch):
    raw = spark.read.parquet(f"{odd}/flights.parquet")
    result = load_flights(spark, raw, scratch)
    assert result.clean.count() + result.quarantine.count() == raw.count()
    nulls = result.clean.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in result.clean.columns]).first()
    assert all(v == 0 for v in nulls)
    written = spark.read.parquet(f"{scratch}/clean")
    assert written.count() == result.clean.count()


def test_strict_load_fails_on_invalid_row(spark, odd, scratch):
    with pytest.raises(ValueError, match="invalid flight row"):
        load_flights(spark, spark.read.parquet(f"{odd}/flights.parquet"), scratch, strict=True)


def _groups_before_shuffle(df) -> bool:
    """Whether rows are grouped within the parts of the input, below the lowest shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    return "Aggregate" in plan.rsplit("Exchange ", 1)[1]


def test_equal_rows_are_shuffled_before_they_are_compared(spark, sf001):
    assert not _groups_before_shuffle(cleaning.dedupe_rows(spark.read.parquet(f"{sf001}/flights.parquet")))


def test_file_profile_shuffles_rows_before_it_groups_them(spark, sf001):
    assert not _groups_before_shuffle(file_quality_summary(spark.read.parquet(f"{sf001}/flights.parquet")))


@pytest.mark.parametrize("by_date", [False, True])
def test_versions_are_shuffled_before_they_are_compared(spark, sf001, by_date):
    valid = cleaning.valid_flights(spark.read.parquet(f"{sf001}/flights.parquet"))
    assert not _groups_before_shuffle(cleaning.latest_versions(valid, by_date=by_date))


def test_versions_as_of_shuffles_flights_once(spark, sf001):
    valid = cleaning.valid_flights(spark.read.parquet(f"{sf001}/flights.parquet"))
    plan = cleaning.versions_as_of(valid, [0])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_totals_by_file_take_more_tasks_for_more_flights(spark, monkeypatch):
    monkeypatch.setattr("skytally.session.ROWS_PER_TASK", 10)
    day = {"year": 2021, "month": 1, "day": 1, "day_of_week": 5, "airline": "AA", "tail_number": "N1"}
    rows = spark.range(400).select(
        *[F.lit(day.get(f.name)).cast(f.dataType).alias(f.name) for f in RAW_FLIGHT_SCHEMA if f.name != "flight_number"],
        F.col("id").cast("int").alias("flight_number"),
    )
    plan = totals_by_file(rows)._jdf.queryExecution().executedPlan().toString()
    assert ", 40), REPARTITION_BY_NUM" in plan


def one_day(spark, n):
    """Invented flights of one aircraft and day, raw."""
    day = {"year": 2021, "month": 1, "day": 1, "day_of_week": 5, "airline": "AA", "tail_number": "N1"}
    return spark.range(n).select(
        *[F.lit(day.get(f.name)).cast(f.dataType).alias(f.name) for f in RAW_FLIGHT_SCHEMA if f.name != "flight_number"],
        F.col("id").cast("int").alias("flight_number"),
    )


def shuffles_to(df, tasks):
    """How many shuffles of a plan go to so many tasks."""
    return df._jdf.queryExecution().executedPlan().toString().count(f", {tasks}), REPARTITION_BY_NUM")


@pytest.mark.parametrize("by_date", [False, True])
def test_newest_versions_take_more_tasks_for_more_flights(spark, monkeypatch, by_date):
    monkeypatch.setattr("skytally.session.ROWS_PER_TASK", 10)
    valid = cleaning.valid_flights(one_day(spark, 400))
    assert shuffles_to(cleaning.latest_versions(valid, by_date=by_date), 40) == 1


def test_versions_as_of_take_more_tasks_for_more_flights(spark, monkeypatch):
    monkeypatch.setattr("skytally.session.ROWS_PER_TASK", 10)
    assert shuffles_to(cleaning.versions_as_of(cleaning.valid_flights(one_day(spark, 400)), [0]), 40) == 1


def test_only_flights_with_several_versions_are_shuffled(spark, monkeypatch, sf001, odd):
    """A large table gives the rows that one shuffle of everything gives, and moves few of them."""
    for folder in (sf001, odd):
        valid = cleaning.valid_flights(spark.read.parquet(f"{folder}/flights.parquet"))
        place = F.struct("tail_number", "distance")
        cuts = [1_640_995_200_000_000, 1_672_531_200_000_000]
        makers = [
            lambda tasks: cleaning.latest_versions(valid, tasks=tasks),
            lambda tasks: cleaning.latest_versions(valid, F.year("loaded_at"), place, tasks=tasks),
            lambda tasks: cleaning.versions_as_of(valid, cuts, tasks),
        ]
        for make in makers:
            whole, split = make([]), make([5])
            assert split.columns == whole.columns
            assert Counter(split.collect()) == Counter(whole.collect())
    valid = cleaning.valid_flights(one_day(spark, 400).union(one_day(spark, 3)))
    alone, others = cleaning._split_by_versions(valid, [5])
    assert alone.count() == 397 and others.count() == 6


def test_aircraft_days_take_more_tasks_for_more_flights(spark, monkeypatch):
    monkeypatch.setattr("skytally.session.ROWS_PER_TASK", 10)
    valid = cleaning.valid_flights(one_day(spark, 400))
    assert shuffles_to(previous_legs(valid, ["arrival_delay"]), 40) == 2


def test_root_causes_take_more_tasks_for_more_flights(spark, monkeypatch):
    monkeypatch.setattr("skytally.session.ROWS_PER_TASK", 10)
    valid = cleaning.valid_flights(one_day(spark, 400))
    assert shuffles_to(late_aircraft_root_causes(valid), 40) == 1
