"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes a Spark session and the folder holding the input tables
(`flights`, `airlines`, `airports`, `metric_store`, `report_state`,
`file_manifest`, `landing_lines`, each as `<name>.parquet`) and returns a
DataFrame.  Jobs that also persist output write it under the session's
output root (see `skytally.session.output_root`) in a new version folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import analytics as A
from skytally.operators import cleaning, connections, journeys, legs, repair, reports, shifts
from skytally.operators.ranking import ranked_top_n
from skytally.plans import activity, corrections, files, nightly
from skytally.plans import refresh as refresh_plan
from skytally.plans import state as state_plan
from skytally.plans import storage
from skytally.schema import (
    CAUSE_COLUMNS,
    DELAY_PERCENTS,
    DELAY_REASONS,
    FLIGHTS_BY_DAY_OF_WEEK,
    ON_TIME_AIRLINES,
    TOP_AIRLINES_AND_AIRPORTS,
    TOP_AIRPORTS,
)
from skytally.session import materialize, output_root, written
from skytally.sources.tables import clean_airports, load_datasets, read_table


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flights")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.valid_flights(_flights(spark, folder))


def _job_root(spark: SparkSession, job: str, folder: str) -> str:
    """A stable folder per job and input folder under the session's output root."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


# --- loading ---------------------------------------------------------------


def load_flights(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Clean flight table written partitioned by flight_date, quarantine beside it."""
    from skytally.plans.loading import load_flights as run

    root = f"{_job_root(spark, 'load_flights', folder)}/{storage.new_version()}"
    return run(spark, _flights(spark, folder), root, strict=strict).clean


def quarantine_invalid_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid raw flight rows with their reason, written as a table."""
    from skytally.plans.loading import write_quarantine

    root = f"{_job_root(spark, 'quarantine', folder)}/{storage.new_version()}"
    return write_quarantine(spark, _flights(spark, folder), root)


def dedupe_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flights with rows delivered twice kept once, written as a table."""
    root = f"{_job_root(spark, 'dedupe_flights', folder)}/{storage.new_version()}"
    cleaning.dedupe_rows(_flights(spark, folder)).write.parquet(root)
    return spark.read.parquet(root)


def upsert_flight_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Curated table holding the newest version of every flight leg."""
    from skytally.plans.loading import upsert_corrections

    root = _job_root(spark, "curated_flights", folder)
    return upsert_corrections(spark, _valid(spark, folder), root)


def load_datasets_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the manifest and register each dataset; report path and row count."""
    manifest = read_table(spark, folder, "file_manifest")

    def reader(name: str, path: str) -> DataFrame:
        return read_table(spark, folder, name)

    _, summary = load_datasets(spark, manifest, reader)
    return summary


def load_airports(spark: SparkSession, folder: str) -> DataFrame:
    """The airport dimension with blank coordinates as 0.0."""
    return clean_airports(read_table(spark, folder, "airports"))


# --- the six reports over all valid flights ---------------------------------


def airport_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per origin airport over all valid flights, cancelled included."""
    return reports.report_from_flights(_valid(spark, folder), TOP_AIRPORTS)


def airline_operated_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights not cancelled per airline over all valid flights."""
    return reports.report_from_flights(_valid(spark, folder), ON_TIME_AIRLINES)


def airline_airport_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """On-time departures per (airline, airport), crediting both ends of each flight."""
    return reports.report_from_flights(_valid(spark, folder), TOP_AIRLINES_AND_AIRPORTS)


def weekday_mean_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per stated weekday; a blank delay counts as 0."""
    return reports.report_from_flights(_valid(spark, folder), FLIGHTS_BY_DAY_OF_WEEK)


def delay_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights delayed by each cause (positive minutes); causes that never occur are absent."""
    return reports.report_from_flights(_valid(spark, folder), DELAY_REASONS)


def delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each cause's whole-number percentage of all cause minutes; always five rows."""
    return reports.report_from_flights(_valid(spark, folder), DELAY_PERCENTS)


def delay_cause_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Total minutes per delay cause; always five rows."""
    return reports.cause_minutes(_valid(spark, folder))


def delay_cause_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid flight and cause with positive minutes."""
    return reports.cause_events(_valid(spark, folder))


def top_n_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every report recomputed over all valid flights, ranked, cut at its configured N."""
    store = read_table(spark, folder, "metric_store")
    rows = refresh_plan.read_store(store)
    refresh_plan.check_store(rows)
    names = [r.metric_name for r in rows]
    # Saved once: every report reads these totals, none reads the flights again.
    totals = materialize(reports.batch_totals(_valid(spark, folder), names))
    state = reduce(DataFrame.unionByName, [reports.state_from_totals(totals, n) for n in names])
    return state_plan.ranked_reports(state, rows)


def pending_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per report: the flights after its watermark that the next refresh will process."""
    store = read_table(spark, folder, "metric_store")
    return state_plan.pending_counts(_valid(spark, folder), store)


# --- incremental refresh and saved state -----------------------------------


def _history(spark: SparkSession, folder: str) -> str:
    """Where all refreshes of one input folder keep their common history."""
    return _job_root(spark, "reports", folder)


def _refresh(spark: SparkSession, folder: str, only=None, run_date=None):
    return refresh_plan.refresh_reports(
        spark,
        _flights(spark, folder),
        read_table(spark, folder, "metric_store"),
        read_table(spark, folder, "report_state"),
        _history(spark, folder),
        run_date=run_date,
        only=only,
    )


def refresh_all_reports(
    spark: SparkSession, folder: str, run_date: dt.date | None = None, recovered: bool = False
) -> DataFrame:
    """Refresh all six reports; returns the committed next control table.

    With `recovered`, continue from the newest totals that
    `rebuild_report_state`, `absorb_late_flights` or
    `replay_reports_from_version` saved.
    """
    manifest = read_table(spark, folder, "file_manifest")

    def reader(name: str, path: str) -> DataFrame:
        return read_table(spark, folder, name)

    frames, _ = load_datasets(spark, manifest, reader)
    return refresh_plan.refresh_reports(
        spark,
        frames["flights"],
        read_table(spark, folder, "metric_store"),
        read_table(spark, folder, "report_state"),
        _history(spark, folder),
        run_date=run_date,
        recovered=recovered,
    ).store


def _refresh_one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    result = _refresh(spark, folder, only=[name])
    return result.full_report(name)


def refresh_airport_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh departures per airport; returns the merged full report."""
    return _refresh_one(spark, folder, TOP_AIRPORTS)


def refresh_airline_operated_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh operated flights per airline; returns the merged full report."""
    return _refresh_one(spark, folder, ON_TIME_AIRLINES)


def refresh_airline_airport_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh on-time credits per (airline, airport); returns the merged report."""
    return _refresh_one(spark, folder, TOP_AIRLINES_AND_AIRPORTS)


def refresh_weekday_mean_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the weekday mean arrival delay from saved sums and counts."""
    return _refresh_one(spark, folder, FLIGHTS_BY_DAY_OF_WEEK)


def refresh_delay_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh flights per delay cause; returns the merged full report."""
    return _refresh_one(spark, folder, DELAY_REASONS)


def refresh_delay_cause_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh cause shares from saved minutes; shares are recomputed."""
    return _refresh_one(spark, folder, DELAY_PERCENTS)


def rebuild_report_state(spark: SparkSession, folder: str) -> DataFrame:
    """Saved totals rebuilt from flights up to each watermark, written as a new version."""
    store = read_table(spark, folder, "metric_store")
    rebuilt = state_plan.rebuild_state(_valid(spark, folder), store)
    return refresh_plan.save_recovered(rebuilt, refresh_plan.read_store(store), _history(spark, folder))


def absorb_late_flights(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Saved totals plus the flights that landed too late for a refresh, written as a new version.

    Watermarks stay; the day of the last run moves to `run_date`, so a later
    run does not add the same flights again.
    """
    store = read_table(spark, folder, "metric_store")
    totals = state_plan.absorb_late(_valid(spark, folder), read_table(spark, folder, "report_state"), store)
    today = run_date or dt.datetime.now(dt.timezone.utc).date()
    rows = [replace(r, date=today) for r in refresh_plan.read_store(store)]
    return refresh_plan.save_recovered(totals, rows, _history(spark, folder))


def replay_reports_from_version(
    spark: SparkSession, folder: str, base_version: int | None = None, run_date: dt.date | None = None
) -> DataFrame:
    """Take all reports back to an earlier version, count the flights since, publish and save the result.

    By default the second newest committed version, which undoes the newest refresh.
    """
    wanted = () if base_version is None else (base_version,)
    found = state_plan.committed_versions(read_table(spark, folder, "refresh_versions"), *wanted)
    if not wanted and len(found) < 2:
        raise ValueError("there is no earlier committed version to go back to")
    base, date_to = found[-1]
    valid = _valid(spark, folder)
    totals = state_plan.replay(valid, read_table(spark, folder, "report_state_versions"), base, date_to)
    today = run_date or dt.datetime.now(dt.timezone.utc).date()
    first, last = valid.where(F.col("flight_date") > F.lit(date_to)).agg(F.min("flight_date"), F.max("flight_date")).first()
    rows = [
        replace(r, date=today, date_from=first or r.date_from, date_to=last or date_to)
        for r in refresh_plan.read_store(read_table(spark, folder, "metric_store"))
    ]
    return refresh_plan.save_recovered(totals, rows, _history(spark, folder), publish=True)


def report_state_drift(
    spark: SparkSession, folder: str, old_version: int | None = None, new_version: int | None = None
) -> DataFrame:
    """How saved totals moved between two committed versions, by default the two newest."""
    versions = read_table(spark, folder, "refresh_versions")
    saved = read_table(spark, folder, "report_state_versions")
    newest = [v for v, _ in state_plan.committed_versions(versions)]
    named = [v for v in (old_version, new_version) if v is not None]
    if named:
        state_plan.committed_versions(versions, *named)
    if len(newest) < 2 and len(named) < 2:
        return state_plan.drift(saved.limit(0), 0, 0)
    old = old_version if old_version is not None else newest[1]
    return state_plan.drift(saved, old, new_version if new_version is not None else newest[0])


def refresh_reports_with_corrections(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    """Refresh all reports so that a corrected flight replaces its earlier version; returns the new totals."""
    return corrections.refresh_with_corrections(
        spark,
        _flights(spark, folder),
        read_table(spark, folder, "metric_store"),
        read_table(spark, folder, "report_state"),
        _job_root(spark, "corrected_reports", folder),
        run_date=run_date,
    )


def reports_as_known_at_refresh(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """All reports as the flights stood at a committed refresh, by default the newest, beside today's totals."""
    versions = read_table(spark, folder, "refresh_versions")
    found = state_plan.committed_versions(versions, *([] if version is None else [version]))
    valid = _valid(spark, folder)
    if not found:
        return corrections.reports_as_known(valid, 0, dt.date.max).limit(0)
    number, date_to = found[0]
    at = versions.where(F.col("version") == number).agg(F.max(F.unix_micros("committed_at"))).first()[0]
    return corrections.reports_as_known(valid, at, date_to)


def refresh_reports_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered files that were not counted before; returns what each counted file adds to each report."""
    root = _job_root(spark, "reports_by_file", folder)
    return files.refresh_by_file(spark, _flights(spark, folder), read_table(spark, folder, "metric_store"), root)


def airline_activity_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft in use and usual and bad delays per airline and period, from saved summaries."""
    root = _job_root(spark, "airline_activity", folder)
    return activity.by_period(activity.refresh_activity(spark, _flights(spark, folder), root))


def nightly_reports_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Take in raw files, correct flights delivered earlier and publish all reports with names."""
    tables = [read_table(spark, folder, t) for t in ("landing_lines", "flights", "airlines", "airports", "metric_store")]
    return nightly.nightly_reports(spark, *tables, _job_root(spark, "nightly_reports", folder))


def reconcile_report_state(spark: SparkSession, folder: str) -> DataFrame:
    """Saved totals against totals rebuilt from flights up to each watermark, with a status per key."""
    store = read_table(spark, folder, "metric_store")
    saved = read_table(spark, folder, "report_state")
    return state_plan.reconcile(saved, state_plan.rebuild_state(_valid(spark, folder), store))


def publish_reports_from_state(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all reports from saved totals alone; returns the long ranked table."""
    store = read_table(spark, folder, "metric_store")
    saved = read_table(spark, folder, "report_state")
    root = _job_root(spark, "publish_reports_from_state", folder)
    return state_plan.publish_from_state(spark, saved, store, root)


def validate_metric_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every problem of the control table that would make a refresh fail or misbehave."""
    return state_plan.store_issues(read_table(spark, folder, "metric_store"))


def late_rows_behind_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Per report, rows loaded after its last run but dated on or before its watermark (never counted)."""
    store = read_table(spark, folder, "metric_store")
    return state_plan.late_rows(_valid(spark, folder), store)


def flagship(spark: SparkSession, folder: str) -> DataFrame:
    """The ten airports with the most departures, ranked."""
    full = airport_departures(spark, folder)
    return ranked_top_n(full, "count", ["airport"], "desc", 10)


# --- analytics -------------------------------------------------------------


def _dim(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def weekday_mean_delay_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Mean arrival delay per airline and stated weekday; a blank delay counts as 0."""
    return A.weekday_mean_delay_by_airline(_valid(spark, folder))


def departures_by_scheduled_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, mean departure delay and share departing 15+ minutes late per scheduled hour."""
    return A.departures_by_scheduled_hour(_valid(spark, folder))


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.latest_versions(_valid(spark, folder))


def airline_delay_versus_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Each airline's mean arrival delay against what is usual at its airports and hours."""
    return legs.airline_delay_versus_expected(_legs(spark, folder))


def late_aircraft_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Late-aircraft minutes credited to the cause that first delayed the aircraft that day."""
    flown = _legs(spark, folder).select(
        "flight_date", "airline", "flight_number", "tail_number", "origin_airport", "scheduled_departure", "cancelled", *CAUSE_COLUMNS
    )
    return legs.late_aircraft_root_causes(written(flown))


def airborne_flights_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Flights in the air per UTC hour, and the most at the same time within it."""
    return legs.airborne_flights_by_hour(_legs(spark, folder), read_table(spark, folder, "airport_time_zones"))


def missed_connections_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Per connecting airport, the planned connections between flights and how many were missed."""
    zones = read_table(spark, folder, "airport_time_zones")
    return connections.missed_connections(connections.planned_legs(_legs(spark, folder), zones))


def same_day_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Airports that passengers reach from each other within one day, on how many days and how fast."""
    zones = read_table(spark, folder, "airport_time_zones")
    return journeys.same_day_journeys(connections.planned_legs(_legs(spark, folder), zones))


def next_flight_after_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    """For every cancelled flight, the next flight on its route and how long its passengers wait."""
    return journeys.next_flights(written(_legs(spark, folder).select(*journeys.REBOOKING_COLUMNS)))


def airport_delay_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport, periods of a steady departure delay and the change at the start of each."""
    return shifts.delay_level_shifts(_legs(spark, folder))


def repair_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Suggestions for unknown airport codes; all flights are written with them filled in."""
    flights = _flights(spark, folder)
    root = f"{_job_root(spark, 'repair_airport_codes', folder)}/{storage.new_version()}"
    repair.code_suggestions(flights, read_table(spark, folder, "airports")).write.parquet(f"{root}/suggestions")
    suggestions = spark.read.parquet(f"{root}/suggestions")
    repair.with_suggestions(flights, suggestions).write.parquet(f"{root}/flights")
    return suggestions


def aircraft_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Legs flown and airborne block minutes per aircraft and day."""
    return A.aircraft_daily_utilization(_valid(spark, folder))


def aircraft_delay_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline, how often a late inbound leg is followed by a late departure of the same aircraft."""
    return A.aircraft_delay_propagation(_valid(spark, folder))


def taxi_out_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum taxi-out minutes per origin airport."""
    return A.taxi_out_by_airport(_valid(spark, folder))


def airline_airport_month_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Flights by airline, origin and month with airline, airport and grand subtotals."""
    return A.airline_airport_month_cube(_valid(spark, folder))


def state_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per state of the origin airport (null for unknown airports)."""
    return A.state_departures(_valid(spark, folder), _dim(spark, folder, "airports"))


def great_circle_distance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reported route distances against the great-circle distance between the airports."""
    return A.great_circle_distance_check(_valid(spark, folder), _dim(spark, folder, "airports"))


def airline_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, cancellation, diversion, on-time arrival and mean arrival delay per airline, with its name."""
    return A.airline_scorecard(_valid(spark, folder), _dim(spark, folder, "airlines"))


def distinct_tails_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct aircraft flown per airline."""
    return A.distinct_tails_per_airline(_valid(spark, folder))


def airport_report_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per origin airport with the airport's name, city and state."""
    return A.airport_report_with_names(_valid(spark, folder), _dim(spark, folder, "airports"))


def airline_report_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Operated flights per airline with the carrier's name."""
    operated = reports.report_from_flights(_valid(spark, folder), ON_TIME_AIRLINES)
    return A.airline_report_with_names(operated, _dim(spark, folder, "airlines"))


def top_airlines_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """The three airlines with the most on-time credits at each airport."""
    credits = reports.report_from_flights(_valid(spark, folder), TOP_AIRLINES_AND_AIRPORTS)
    return A.top_airlines_per_airport(credits)


def route_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, cancellations and mean arrival delay per directed route."""
    return A.route_flight_counts(_valid(spark, folder))


def busiest_routes_top_n(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n directed routes with the most valid flights, ranked."""
    return A.busiest_routes_top_n(_valid(spark, folder), n)


def monthly_airline_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly on-time arrival rate per airline over arrived flights."""
    return A.monthly_airline_on_time_rate(_valid(spark, folder))


def daily_airport_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and cancellations per origin airport and day."""
    return A.daily_airport_departures(_valid(spark, folder))


def rolling_7day_airport_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day mean departure delay per origin airport and day."""
    return A.rolling_7day_airport_delay(_valid(spark, folder))


def cancellation_rate_by_airline_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cancellation rate per airline."""
    return A.cancellation_rate_by_airline_month(_valid(spark, folder))


def cancellation_reasons_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled flights per month and cancellation reason."""
    return A.cancellation_reasons_by_month(_valid(spark, folder))


def delay_cause_shares_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Each airline's split of cause minutes into whole-number percentages."""
    return A.delay_cause_shares_by_airline(_valid(spark, folder))


def airline_share_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Each airline's share of departures at each origin airport."""
    return A.airline_share_by_airport(_valid(spark, folder))


def departure_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Departure delays in 15-minute buckets per airline."""
    return A.departure_delay_histogram(_valid(spark, folder))


def delay_cause_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline, flights whose five cause minutes do not add up to their arrival delay."""
    return A.delay_cause_sum_check(_valid(spark, folder))


def weekday_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows whose stated weekday contradicts their date."""
    return A.weekday_mismatch_audit(_valid(spark, folder))


def orphan_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Airport codes used by flights but unknown to the airport dimension, with usage counts."""
    return A.orphan_airport_codes(_flights(spark, folder), _dim(spark, folder, "airports"))


def orphan_airline_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier codes unknown to the airline dimension, and whether a trimmed upper-case form is known."""
    return A.orphan_airline_codes(_flights(spark, folder), _dim(spark, folder, "airlines"))


def file_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, invalid rows, repeated rows and load time range."""
    return A.file_quality_summary(_flights(spark, folder))


# --- landing files ---------------------------------------------------------


def scan_flight_files(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed flight rows parsed from raw landing lines; malformed lines go to a quarantine."""
    from skytally.sources.landing import scan_landing_lines

    result = scan_landing_lines(read_table(spark, folder, "landing_lines"), strict=strict)
    root = f"{_job_root(spark, 'scan_flight_files', folder)}/{storage.new_version()}"
    result.malformed.write.parquet(f"{root}/malformed")
    return result.flights


def landing_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw landing file: separator, header check, data, blank and malformed lines."""
    from skytally.sources.landing import file_profile

    return file_profile(read_table(spark, folder, "landing_lines"))


# --- approximate answers, sampling and graphs -------------------------------


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per airline."""
    from skytally.operators.approx import arrival_delay_quantiles

    return arrival_delay_quantiles(_valid(spark, folder))


def approx_distinct_tails_per_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct aircraft per airline (HyperLogLog++)."""
    from skytally.operators.approx import approx_distinct_tails

    return approx_distinct_tails(_valid(spark, folder))


def approx_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes holding at least 0.2% of all valid flights, with their counts."""
    from skytally.operators.approx import heavy_routes

    return heavy_routes(_valid(spark, folder))


def stratified_flight_sample(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of valid flights at the same rate in every airline."""
    from skytally.operators.approx import bernoulli_sample

    placed = _flights(spark, folder).select("*", "_metadata.file_name", "_metadata.row_index")
    return bernoulli_sample(cleaning.valid_flights(placed), fraction, seed)


def route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the undirected route network, labelled by their smallest code."""
    from skytally.operators.graph import connected_components, route_edges

    return connected_components(route_edges(_valid(spark, folder))).withColumnRenamed("vertex", "airport")


def route_network_core(spark: SparkSession, folder: str) -> DataFrame:
    """How firmly each airport sits in the route network: its links and its core number."""
    from skytally.operators.graph import core_numbers, route_edges

    return core_numbers(route_edges(_valid(spark, folder)))


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of airports over the route network weighted by flight counts."""
    from skytally.operators.graph import pagerank, route_edges

    return pagerank(route_edges(_valid(spark, folder)))


def hub_reachability_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest legs from the busiest origin to every airport it reaches."""
    from skytally.operators.graph import busiest_origin, hops_from, route_edges

    valid = _valid(spark, folder)
    hub = busiest_origin(valid)
    if hub is None:
        return spark.createDataFrame([], "airport string, hops int")
    return hops_from(route_edges(valid), hub)


# --- models ----------------------------------------------------------------


def delay_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on flights up to mid-2023 and score later flights with a late-arrival probability."""
    from skytally.operators.model import train_and_score

    return train_and_score(_valid(spark, folder))


def daily_delay_forecast_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Four weeks of forecast daily mean departure delay per airport."""
    from skytally.operators.forecast import forecast_daily_delay

    return forecast_daily_delay(_valid(spark, folder))


# --- streaming -------------------------------------------------------------


def _one_file_glob(path: str) -> str:
    """A glob that matches exactly one file (file streams take folders or globs)."""
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def _stream_dirs(spark: SparkSession, job: str, folder: str) -> tuple[str, str]:
    base = f"{_job_root(spark, job, folder)}/{storage.new_version()}"
    return f"{base}/checkpoint", f"{base}/out"


def _flight_stream(spark: SparkSession, folder: str) -> DataFrame:
    from skytally.streaming.flights import flight_stream

    return flight_stream(spark, _one_file_glob(f"{folder.rstrip('/')}/flights.parquet"))


def stream_airport_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming departures per origin airport over the landed flight rows."""
    from skytally.streaming import flights as S

    cp, out = _stream_dirs(spark, "stream_airport_departures", folder)
    return S.airport_departures(_flight_stream(spark, folder), cp, out)


def stream_delay_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming flights per delay cause over the landed flight rows."""
    from skytally.streaming import flights as S

    cp, out = _stream_dirs(spark, "stream_delay_cause_counts", folder)
    return S.delay_cause_counts(_flight_stream(spark, folder), cp, out)


def stream_refresh_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All six reports maintained from streamed flight rows, in long form."""
    from skytally.streaming import flights as S

    cp, out = _stream_dirs(spark, "stream_refresh_reports", folder)
    return S.refresh_reports(_flight_stream(spark, folder), cp, out)


def stream_dedupe_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed flight rows with exact repeats dropped, appended to a table."""
    from skytally.streaming import flights as S

    cp, out = _stream_dirs(spark, "stream_dedupe_flights", folder)
    return S.dedupe(_flight_stream(spark, folder), cp, out)


def stream_latest_flight_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The curated latest version of each flight leg, upserted per micro-batch."""
    from skytally.streaming import flights as S

    cp, out = _stream_dirs(spark, "stream_latest_flight_versions", folder)
    return S.latest_versions(_flight_stream(spark, folder), cp, out)


def stream_daily_departures_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming daily departures per origin, dropping rows landed 3+ days after their date."""
    from skytally.streaming import flights as S

    cp, out = _stream_dirs(spark, "stream_daily_departures_with_lateness", folder)
    return S.daily_departures_with_lateness(_flight_stream(spark, folder), cp, out).departures


def stream_aircraft_days(spark: SparkSession, folder: str, complete_to: dt.date = dt.date.max) -> DataFrame:
    """Each aircraft's finished days from streamed flight rows: legs, gaps in the route, longest late run.

    By default all rows have landed, so that every day is finished.
    """
    from skytally.streaming.aircraft import finished_days

    cp, out = _stream_dirs(spark, "stream_aircraft_days", folder)
    return finished_days(_flight_stream(spark, folder), cp, out, complete_to)


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landing files parsed as they arrive; typed rows appended, malformed lines quarantined."""
    from skytally.streaming import landing as L

    cp, out = _stream_dirs(spark, "stream_landing_ingest", folder)
    path = _one_file_glob(f"{folder.rstrip('/')}/landing_lines.parquet")
    return L.ingest(L.landing_stream(spark, path), cp, out)


def daily_delay_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport: error of the daily delay forecast on its last four weeks, and of a flat forecast."""
    from skytally.operators.forecast import backtest

    return backtest(_valid(spark, folder))


def airport_turnaround_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport: aircraft turns, mean scheduled and actual ground minutes, short turns."""
    return A.airport_turnaround_minutes(_valid(spark, folder))


def airline_delay_cause_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline, month and delay cause: flights delayed by it and its minutes."""
    return A.airline_delay_cause_trend(_valid(spark, folder))


def route_delay_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay and late share per directed route and scheduled departure hour."""
    return A.route_delay_by_hour(_valid(spark, folder))
