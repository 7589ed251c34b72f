"""Graph algorithms over the route network, as iterated DataFrame joins.

The network has one vertex per airport and one edge per route, so it is
small next to the flights; the flights are reduced to weighted edges in a
single aggregation and every iteration then joins edge and vertex tables.
Intermediate results are checkpointed to the session's checkpoint folder,
which keeps plans short and lets a lost executor recompute only the last
block of steps.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.flights import code
from skytally.session import ensure_checkpoint_dir, materialize

STEPS_PER_JOB = 5


def route_edges(valid: DataFrame) -> DataFrame:
    """(src, dst, weight) from flown legs with both codes present."""
    flown = valid.where(
        ~F.coalesce(F.col("cancelled") == 1, F.lit(False))
        & F.col("origin_airport").isNotNull()
        & (F.col("origin_airport") != "")
        & F.col("destination_airport").isNotNull()
        & (F.col("destination_airport") != "")
    )
    return flown.groupBy(
        F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"))


def _vertices(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("airport"))
        .union(edges.select(F.col("dst").alias("airport")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component): every vertex with the smallest one of its undirected component.

    `edges` holds two columns of one orderable type, `src` and `dst`.  Each
    round turns the edges into stars twice: first every vertex hands its
    larger neighbours to the smallest neighbour it knows, then every vertex
    hands its smaller ones to the smallest of them.  Both steps keep the
    components and shorten long chains quickly, so the rounds grow with the
    logarithm of the longest path; the loop ends when a round changes nothing.
    """
    known = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    vertices = known.select(F.col("src").alias("vertex")).union(known.select("dst")).distinct()
    links = materialize(
        known.where("src <> dst")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        links = (
            both.join(lowest, "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        links = materialize(
            links.join(lowest, "u")
            .where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(lowest)
            .distinct()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return vertices.join(links, vertices["vertex"] == links["u"], "left").select(
        "vertex", F.coalesce("v", "vertex").alias("component")
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank; dangling vertices spread their rank evenly.

    One step is r'(v) = damping * sum_u r(u) w(u,v) / W(u) + (1 - sum_v of
    that) / N: ranks sum to 1, so the teleport share and the rank held by
    dangling vertices together are whatever the inflow leaves over.  That
    total is one number per step, joined to every vertex as a broadcast
    one-row table, so steps chain without a driver round trip.  `STEPS_PER_JOB` steps run as
    one job, whose result is checkpointed; iteration stops when a block of
    steps changes the ranks by less than `tol` in total.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    verts = _vertices(edges).checkpoint()
    n = verts.count()
    if n == 0:
        return verts.select("airport", F.lit(0.0).alias("rank"))
    trans = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
        .checkpoint()
    )
    ranks = verts.select("airport", F.lit(1.0 / n).alias("rank")).checkpoint()
    while True:
        nxt = ranks
        for _ in range(STEPS_PER_JOB):
            flow = (
                trans.join(nxt, trans["src"] == nxt["airport"])
                .groupBy(F.col("dst").alias("airport"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
            )
            # The leftover mass is one number: broadcast as a one-row table on a
            # constant key, so the vertex table is never gathered in one task.
            leftover = flow.agg(
                (F.lit(1.0) - F.lit(damping) * F.coalesce(F.sum("inflow"), F.lit(0.0))).alias("left")
            ).withColumn("_k", F.lit(0))
            nxt = (
                verts.withColumn("_k", F.lit(0))
                .join(F.broadcast(leftover), "_k")
                .join(flow, "airport", "left")
                .select(
                    "airport",
                    (
                        F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0)) + F.col("left") / F.lit(n)
                    ).alias("rank"),
                )
            )
        nxt = nxt.checkpoint()
        delta = (
            nxt.join(ranks.select("airport", F.col("rank").alias("old")), "airport")
            .agg(F.sum(F.abs(F.col("rank") - F.col("old"))))
            .first()[0]
        )
        ranks = nxt
        if delta is not None and delta < tol:
            break
    return ranks


def hops_from(edges: DataFrame, source: str) -> DataFrame:
    """Breadth-first search: fewest directed legs from `source` to each reachable vertex."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    adj = edges.select("src", "dst").distinct().checkpoint()
    seen = spark.createDataFrame([(source, 0)], "airport string, hops int").checkpoint()
    frontier = seen
    for depth in count(1):
        nxt = (
            frontier.join(adj, frontier["airport"] == adj["src"])
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(seen, "airport", "left_anti")
            .select("airport", F.lit(depth).alias("hops"))
            .checkpoint()
        )
        if nxt.limit(1).count() == 0:
            break
        seen = seen.unionByName(nxt).checkpoint()
        frontier = nxt
    return seen


def core_numbers(edges: DataFrame) -> DataFrame:
    """How firmly each airport sits in the network: `airport`, `links` and `core`.

    `links` counts the other airports it is joined to, in either direction.
    `core` is the greatest k for which the airport stays when airports with
    fewer than k links among those left are taken away again and again.
    Instead of taking airports away for one k after the other, every airport
    starts with its links as an upper bound and lowers it to the largest h
    for which h of its neighbours have a bound of at least h.  Bounds that no
    longer move are the cores.  Neighbours are counted by their bound first,
    so a hub adds one row for each distinct bound.
    """
    pairs = edges.where("src <> dst")
    links = materialize(pairs.select("src", "dst").union(pairs.select("dst", "src")).distinct())
    degrees = cores = materialize(links.groupBy("src").agg(F.count(F.lit(1)).alias("core")))
    stronger = Window.partitionBy("src").orderBy(F.desc("core"))
    before = None
    while True:
        total = cores.agg(F.sum("core")).first()[0]
        if total == before:
            break
        before = total
        cores = materialize(
            links.join(cores.withColumnRenamed("src", "dst"), "dst")
            .groupBy("src", "core")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("src", F.least("core", F.sum("n").over(stronger)).alias("core"))
            .groupBy("src")
            .agg(F.max("core").alias("core"))
        )
    found = degrees.withColumnRenamed("core", "links").join(cores, "src").withColumnRenamed("src", "airport")
    return _vertices(edges).join(found, "airport", "left").select(
        "airport", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("core", F.lit(0)).cast("int").alias("core")
    )


def busiest_origin(valid: DataFrame) -> str | None:
    """The origin code with the most valid rows, ties to the smallest code."""
    top = (
        valid.groupBy(code("origin_airport").alias("airport"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("airport").asc())
        .limit(1)
        .collect()
    )
    return top[0]["airport"] if top else None
