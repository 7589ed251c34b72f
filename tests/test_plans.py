"""Physical plans: filters reach the scan, top N is a per-task top N, no Python in the hot path."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from skytally import jobs
from skytally.operators.cleaning import valid_flights
from skytally.plans.refresh import StoreRow, pending_batches, read_store
from skytally.plans.state import totals_up_to
from skytally.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_validity_checks_and_columns_reach_the_scan(spark, sf01):
    plan = plan_text(jobs.airport_departures(spark, sf01))
    for c in ("year", "month", "day", "day_of_week", "flight_number"):
        assert f"IsNotNull({c})" in plan
    assert "ReadSchema: struct<year:int,month:int,day:int,day_of_week:int,flight_number:int,origin_airport:string>" in plan


def test_refresh_scan_is_bounded_by_the_oldest_watermark(spark, sf01):
    rows = [
        StoreRow("TopAirportsByFlights", 5, "desc", None, None, dt.date(2022, 6, 30), "a", "b"),
        StoreRow("DelayPercents", 5, "desc", None, None, dt.date(2023, 3, 31), "a", "b"),
    ]
    totals, _, _ = pending_batches(read_table(spark, sf01, "flights"), rows)
    plan = plan_text(totals)
    assert "GreaterThanOrEqual(year,2022)" in plan
    assert plan.count("Exchange (") == 1


def test_top_n_is_take_ordered(spark, sf01):
    assert "TakeOrderedAndProject" in plan_text(jobs.flagship(spark, sf01))
    assert "TakeOrderedAndProject" in plan_text(jobs.busiest_routes_top_n(spark, sf01))


def test_single_report_is_one_exchange(spark, sf01):
    for job in (jobs.airport_departures, jobs.weekday_mean_delay, jobs.airline_operated_flights):
        assert plan_text(job(spark, sf01)).count("Exchange (") == 1


def test_no_python_evaluation_in_report_plans(spark, sf01):
    for job in (
        jobs.airport_departures, jobs.airline_airport_on_time, jobs.delay_cause_shares,
        jobs.airline_scorecard, jobs.rolling_7day_airport_delay, jobs.scan_flight_files,
    ):
        plan = plan_text(job(spark, sf01))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimensions_join_aggregates_not_flights(spark, sf01):
    # The tree prints top-down: an aggregate below the join feeds it one row per code.
    plan = plan_text(jobs.airport_report_with_names(spark, sf01))
    join_at = plan.find("Join")
    agg_at = plan.find("HashAggregate", join_at)
    assert join_at >= 0 and agg_at > join_at


def test_report_aggregates_combine_before_the_shuffle(spark, sf01):
    """Every exchange under a report is fed by a partial aggregate, so a hot key adds one row per task."""
    for job in (jobs.airport_departures, jobs.airline_airport_on_time, jobs.delay_cause_counts,
                jobs.route_flight_counts, jobs.daily_airport_departures):
        plan = plan_text(job(spark, sf01))
        tree = plan.split("\n\n")[0]
        lines = [line.strip(" +-:") for line in tree.splitlines()]
        checked = 0
        for i, line in enumerate(lines):
            if line.startswith("Exchange"):
                assert lines[i + 1].startswith("HashAggregate"), (job.__name__, lines[i : i + 2])
                checked += 1
        assert checked >= 1, job.__name__


def test_watermark_jobs_bound_the_scan(spark, sf01):
    assert "GreaterThanOrEqual(year," in plan_text(jobs.pending_flight_counts(spark, sf01))
    rows = read_store(read_table(spark, sf01, "metric_store"))
    valid = valid_flights(read_table(spark, sf01, "flights"))
    assert "LessThanOrEqual(year," in plan_text(totals_up_to(valid, rows))


def test_reports_are_built_from_totals_of_one_flight_scan(spark, sf01):
    for job in (jobs.top_n_reports, jobs.rebuild_report_state, jobs.reconcile_report_state):
        assert "flights.parquet" not in plan_text(job(spark, sf01))
    late = plan_text(jobs.late_rows_behind_watermark(spark, sf01))
    assert "GreaterThanOrEqual(loaded_at," in late and "LessThanOrEqual(year," in late
