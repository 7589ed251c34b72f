"""Graph, approximate and sampling jobs against brute-force answers on the small tables."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict, deque

from pyspark.sql import functions as F

from skytally import jobs
from skytally.operators import cleaning
from skytally.operators.analytics import aircraft_delay_propagation, airport_turnaround_minutes
from skytally.operators.graph import core_numbers
from skytally.schema import RAW_COLUMNS


def _edges(spark, folder):
    v = cleaning.valid_flights(spark.read.parquet(f"{folder}/flights.parquet"))
    rows = (
        v.where(~F.coalesce(F.col("cancelled") == 1, F.lit(False)))
        .select("origin_airport", "destination_airport")
        .collect()
    )
    return [(a, b) for a, b in rows if a and b]


def test_components_match_union_find(spark, sf001):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _edges(spark, sf001):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: min(ms) for ms in members.values() for x in ms}
    got = {r["airport"]: r["component"] for r in jobs.route_network_components(spark, sf001).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, sf001):
    edges = Counter(_edges(spark, sf001))
    nodes = sorted({x for e in edges for x in e})
    n = len(nodes)
    out = defaultdict(int)
    for (a, _), w in edges.items():
        out[a] += w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (a, b), w in edges.items():
            nxt[b] += 0.85 * r[a] * w / out[a]
        r = nxt
    got = {row["airport"]: row["rank"] for row in jobs.airport_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[v] - r[v]) < 1e-9 for v in nodes)


def _peeled(edges) -> dict[str, tuple[int, int]]:
    """(links, core) of each vertex by taking away the weakest one again and again."""
    near = defaultdict(set)
    for a, b in edges:
        near[a] |= {b} - {a}
        near[b] |= {a} - {b}
    left, core, out = {v: set(n) for v, n in near.items()}, 0, {}
    while left:
        v = min(left, key=lambda x: (len(left[x]), x))
        core = max(core, len(left[v]))
        out[v] = (len(near[v]), core)
        for u in left.pop(v):
            left[u].discard(v)
    return out


def test_core_numbers_match_peeling(spark, sf001):
    got = {r["airport"]: (r["links"], r["core"]) for r in jobs.route_network_core(spark, sf001).collect()}
    assert got == _peeled(_edges(spark, sf001))
    # A dense group with a long tail, a vertex that only meets itself, and random links.
    rnd = random.Random(2)
    dense = [(f"k{i}", f"k{j}") for i in range(6) for j in range(i)]
    tail = [("k0", "t0"), *((f"t{i}", f"t{i + 1}") for i in range(12)), ("self", "self")]
    loose = [(f"r{rnd.randrange(30)}", f"r{rnd.randrange(30)}") for _ in range(90)]
    for edges in (dense + tail + loose, tail[-1:], []):
        found = core_numbers(spark.createDataFrame(edges, "src string, dst string")).collect()
        assert {r["airport"]: (r["links"], r["core"]) for r in found} == _peeled(edges)


def test_hops_match_breadth_first_search(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/flights.parquet")
    v = cleaning.valid_flights(raw)
    counts = Counter(r[0] if r[0] is not None else "" for r in v.select("origin_airport").collect())
    hub = min(counts, key=lambda c: (-counts[c], c))
    adj = defaultdict(set)
    for a, b in _edges(spark, sf001):
        adj[a].add(b)
    hops, q = {hub: 0}, deque([hub])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in hops:
                hops[y] = hops[x] + 1
                q.append(y)
    got = {r["airport"]: r["hops"] for r in jobs.hub_reachability_hops(spark, sf001).collect()}
    assert got == hops


def test_quantiles_within_rank_error(spark, sf01):
    v = cleaning.valid_flights(spark.read.parquet(f"{sf01}/flights.parquet"))
    values = defaultdict(list)
    for a, d in v.where(F.col("arrival_delay").isNotNull()).select("airline", "arrival_delay").collect():
        values[a if a is not None else ""].append(d)
    got = {r["airline"]: r for r in jobs.approx_arrival_delay_quantiles(spark, sf01).collect()}
    assert set(got) == set(values)
    for airline, xs in values.items():
        n = len(xs)
        assert got[airline]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ans = got[airline][col]
            assert ans in xs
            below = sum(x < ans for x in xs)
            at_or_below = sum(x <= ans for x in xs)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = {r["airline"]: r["tails"] for r in jobs.distinct_tails_per_airline(spark, sf01).collect()}
    approx = {r["airline"]: r["approx_tails"] for r in jobs.approx_distinct_tails_per_airline(spark, sf01).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_heavy_routes_bounds(spark, sf01):
    counts = {
        (r["origin_airport"], r["destination_airport"]): r["flights"]
        for r in jobs.route_flight_counts(spark, sf01).collect()
    }
    total = sum(counts.values())
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_routes(spark, sf01).collect()}
    assert {r for r, c in counts.items() if c >= 0.002 * total} <= set(got)
    assert all(counts[r] >= 0.0015 * total for r in got)
    assert all(abs(got[r] - counts[r]) <= 0.0002 * total for r in got)


def test_sample_is_reproducible_and_within_bounds(spark, sf01):
    a = jobs.stratified_flight_sample(spark, sf01, 0.01, 7)
    b = jobs.stratified_flight_sample(spark, sf01, 0.01, 7)
    rows_a = Counter(tuple(r) for r in a.collect())
    assert rows_a == Counter(tuple(r) for r in b.collect())
    valid = cleaning.valid_flights(spark.read.parquet(f"{sf01}/flights.parquet")).select(*RAW_COLUMNS)
    population = Counter(tuple(r) for r in valid.collect())
    assert all(population[row] >= k for row, k in rows_a.items())
    per_airline_n = Counter(r[RAW_COLUMNS.index("airline")] for r in population.elements())
    per_airline_k = Counter(r[RAW_COLUMNS.index("airline")] for r in rows_a.elements())
    for airline, n in per_airline_n.items():
        f = 0.01
        assert abs(per_airline_k[airline] - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1


def test_delay_model_separates_late_flights(spark, sf01):
    from skytally.operators.model import auc

    scored = jobs.delay_risk_model(spark, sf01).cache()
    probs = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert auc(scored) >= 0.60


def test_forecast_covers_every_airport_for_four_weeks(spark, sf001):
    fc = jobs.daily_delay_forecast_by_airport(spark, sf001)
    per = {r["airport"]: r["n"] for r in fc.groupBy("airport").agg(F.count(F.lit(1)).alias("n")).collect()}
    v = cleaning.valid_flights(spark.read.parquet(f"{sf001}/flights.parquet"))
    airports = {
        r[0] if r[0] is not None else ""
        for r in v.where(F.col("departure_delay").isNotNull()).select("origin_airport").distinct().collect()
    }
    assert set(per) == airports
    assert set(per.values()) == {28}
    assert fc.where(F.col("forecast_mean_delay").isNull()).count() == 0


def test_forecast_holds_up_against_flat_mean_on_held_out_weeks(spark, sf01):
    b = jobs.daily_delay_forecast_backtest(spark, sf01)
    row = b.agg(
        (F.sum(F.col("mae") * F.col("days")) / F.sum("days")).alias("mae"),
        (F.sum(F.col("flat_mae") * F.col("days")) / F.sum("days")).alias("flat"),
    ).first()
    assert row["mae"] <= 1.05 * row["flat"]


def test_delay_propagation_matches_python_pairing(spark, sf01):
    valid = cleaning.valid_flights(spark.read.parquet(f"{sf01}/flights.parquet"))
    days = defaultdict(list)
    for r in cleaning.latest_versions(valid).where("tail_number <> '' and not cancelled <=> 1").collect():
        days[r["tail_number"], r["flight_date"]].append(r)
    want = defaultdict(lambda: [0, 0, 0])
    for legs in days.values():
        legs.sort(key=lambda r: (_none_first(r["scheduled_departure"]), r["flight_number"], _none_first(r["origin_airport"])))
        for before, r in zip(legs, legs[1:]):
            late = (before["arrival_delay"] or 0) >= 15
            counts = want[r["airline"]]
            counts[0] += 1
            counts[1] += late
            counts[2] += late and (r["departure_delay"] or 0) >= 15
    assert {r[0]: list(r[1:]) for r in aircraft_delay_propagation(valid).collect()} == dict(want)


def _none_first(v):
    return (v is not None, v)


def _minutes(text):
    if text is None or len(text) != 4 or not text.isascii() or not text.isdigit():
        return None
    return (int(text[:2]) * 60 + int(text[2:])) % 1440


def test_turnaround_matches_python_pairing(spark, sf01):
    valid = cleaning.valid_flights(spark.read.parquet(f"{sf01}/flights.parquet"))
    legs = cleaning.latest_versions(valid).where(
        ~F.coalesce(F.col("cancelled") == 1, F.lit(False))
        & F.col("tail_number").isNotNull()
        & (F.col("tail_number") != "")
    ).collect()
    days = defaultdict(list)
    for r in legs:
        days[(r["tail_number"], r["flight_date"])].append(r)
    per = defaultdict(lambda: [0, [], [], 0])
    for group in days.values():
        group.sort(key=lambda r: (_none_first(r["scheduled_departure"]), _none_first(r["flight_number"]), _none_first(r["origin_airport"])))
        for prev, cur in zip(group, group[1:]):
            if prev["destination_airport"] is None or prev["destination_airport"] != cur["origin_airport"]:
                continue
            acc = per[cur["origin_airport"]]
            acc[0] += 1
            a, b = _minutes(cur["scheduled_departure"]), _minutes(prev["scheduled_arrival"])
            if a is not None and b is not None:
                acc[1].append((a - b) % 1440)
            a, b = _minutes(cur["departure_time"]), _minutes(prev["arrival_time"])
            if a is not None and b is not None:
                acc[2].append((a - b) % 1440)
                acc[3] += (a - b) % 1440 < 30
    want = {
        k: (v[0], sum(v[1]) / len(v[1]) if v[1] else None, sum(v[2]) / len(v[2]) if v[2] else None, v[3])
        for k, v in per.items()
    }
    got = {
        r["airport"]: (r["turns"], r["mean_scheduled_minutes"], r["mean_actual_minutes"], r["short_turns"])
        for r in airport_turnaround_minutes(valid).collect()
    }
    assert set(got) == set(want)
    for k in want:
        g, w = got[k], want[k]
        assert g[0] == w[0] and g[3] == w[3]
        for x, y in zip(g[1:3], w[1:3]):
            assert (x is None and y is None) or abs(x - y) < 1e-9


def test_sample_does_not_depend_on_file_splits(spark, sf01):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        seen = []
        for split in ("128m", "200k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            seen.append(sorted(map(str, jobs.stratified_flight_sample(spark, sf01, 0.05, 7).collect())))
        assert seen[0] == seen[1] and seen[0]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_components_of_a_long_chain(spark):
    from skytally.operators.graph import connected_components

    edges = [(f"A{i:04d}", f"A{i + 1:04d}") for i in range(300)] + [("B1", "B2"), ("C", "C")]
    got = dict(connected_components(spark.createDataFrame(edges, "src string, dst string")).collect())
    assert got == {**{f"A{i:04d}": "A0000" for i in range(301)}, "B1": "B1", "B2": "B1", "C": "C"}
