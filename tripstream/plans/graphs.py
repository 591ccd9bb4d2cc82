"""Graph jobs over the origin-destination flow between zones.

Both are iterative DataFrame jobs; every few rounds the working table is
checkpointed to the shared folder so a lost executor resumes from there and
the plan does not grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefn import floor_div
from ..operators.trips import distinct_trips, with_duration
from ..session import cut_lineage, table
from ..sources import tables
from .trip_reports import order_statistics

DAMPING = 0.85
# A chain's cost is its time in these units plus its number of legs.
LEGS_UNIT = 1 << 20


def _flows(spark: SparkSession, folder: str) -> DataFrame:
    t = distinct_trips(tables.read_trips(spark, table(folder, "trip_records")), ["PULocationID", "DOLocationID"])
    t = t.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    return t.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def pagerank(flows: DataFrame, damping: float = DAMPING, tol: float = 1e-12, every: int = 10) -> DataFrame:
    """PageRank over weighted edges ``src, dst, w``; dangling nodes spread their rank evenly.

    Each round reads the rank table once: every node also has a zero-weight
    edge to itself that carries its rank when it has no out-links, so one
    join and one aggregation give both the link contributions and the
    dangling mass.  Rounds run in batches between checkpoints until the L1
    change falls below ``tol``.
    """
    flows = cut_lineage(flows)
    nodes = cut_lineage(
        flows.select(F.col("src").alias("node")).union(flows.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    out_w = flows.groupBy("src").agg(F.sum("w").alias("out_total"))
    links = flows.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_total")).alias("p"), F.lit(0.0).alias("dangling"))
    selfs = nodes.join(out_w, nodes["node"] == out_w["src"], "left").select(
        F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"),
        F.when(F.col("out_total").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("dangling"),
    )
    edges = cut_lineage(links.unionByName(selfs))
    everyone = Window.partitionBy()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    while True:
        prev = ranks
        for _ in range(every):
            spread = ranks.join(edges, ranks["node"] == edges["src"]).groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("rank") * F.col("p")).alias("c"), F.sum(F.col("rank") * F.col("dangling")).alias("dm")
            )
            # The node table is bounded by the zone ids, so one global window is cheap.
            ranks = spread.select(
                "node",
                (F.lit((1 - damping) / n) + damping * (F.col("c") + F.sum("dm").over(everyone) / n)).alias("rank"),
            )
        ranks = cut_lineage(ranks)
        delta = ranks.join(prev.withColumnRenamed("rank", "old"), "node").agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        if delta < tol:
            break
    return ranks


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of zones in the trip flow graph (damping 0.85)."""
    return pagerank(_flows(spark, folder)).select(F.col("node").cast("int").alias("LocationID"), "rank")


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node over undirected ``links (a, b)``.

    Min-label propagation: each round every node takes the smallest label
    among itself and its neighbours and then its label's own label, so long
    chains shrink fast, until no label changes.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = cut_lineage(nodes.select("node", F.col("node").alias("label")))
    changed = 1
    while changed:
        offered = labels.join(both, labels["node"] == both["a"]).groupBy(F.col("b").alias("node")).agg(
            F.min("label").alias("offer")
        )
        updated = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label")).alias("changed")
        )
        updated = cut_lineage(updated)
        changed = updated.where(F.col("changed")).limit(1).count()
        targets = updated.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = cut_lineage(updated.select("node", "label").join(targets, "label").select("node", F.col("next").alias("label")))
    return labels


def od_graph_components(spark: SparkSession, folder: str, min_trips: int = 10) -> DataFrame:
    """Clusters of zones linked by corridors with at least ten trips in either direction combined."""
    flows = _flows(spark, folder)
    nodes = flows.select(F.col("src").alias("node")).union(flows.select(F.col("dst").alias("node"))).distinct()
    pair = flows.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "w"
    ).groupBy("a", "b").agg(F.sum("w").alias("w"))
    links = pair.where(F.col("w") >= min_trips)
    return connected_components(nodes, links).select(
        F.col("node").cast("int").alias("LocationID"), F.col("label").cast("int").alias("component")
    )


OD_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE t AS (SELECT * FROM trip_records QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1),
f AS (SELECT PULocationID AS s, DOLocationID AS d, count(*) AS w FROM t WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL),
n AS (SELECT s AS node FROM f UNION SELECT d FROM f),
p AS (SELECT least(s, d) AS a, greatest(s, d) AS b, sum(w) AS w FROM f WHERE s <> d GROUP BY ALL HAVING sum(w) >= 10),
e AS (SELECT a, b FROM p UNION SELECT b, a FROM p),
r(node, reach) AS (SELECT node, node FROM n UNION SELECT r.node, e.b FROM r JOIN e ON e.a = r.reach)
SELECT CAST(node AS INTEGER) AS LocationID, CAST(min(reach) AS INTEGER) AS component FROM r GROUP BY node
"""


def quickest_chains(legs: DataFrame) -> DataFrame:
    """The least total ``time`` over chains of ``legs (src, dst, time)``, and the fewest legs with that time.

    Each round joins all chains found so far end to end, so they double in
    length; no chain has more legs than there are nodes.  Of each pair only the
    best chain is kept.  Its cost is one number, time above legs, so costs add
    up and compare like numbers.
    """
    chains = cut_lineage(legs.select("src", "dst", (F.col("time").cast("long") * LEGS_UNIT + 1).alias("cost")))
    while True:
        first = chains.select("src", F.col("dst").alias("via"), F.col("cost").alias("a"))
        second = chains.select(F.col("src").alias("via"), "dst", F.col("cost").alias("b"))
        longer = first.join(second, "via").where("src <> dst").select("src", "dst", (F.col("a") + F.col("b")).alias("cost"), F.lit(None).cast("long").alias("before"))
        known = chains.select("*", F.col("cost").alias("before"))
        better = cut_lineage(known.union(longer).groupBy("src", "dst").agg(F.min("cost").alias("cost"), F.min("before").alias("before")))
        chains = better.select("src", "dst", "cost")
        if better.where(~F.col("cost").eqNullSafe(F.col("before"))).isEmpty():
            return chains.select("src", "dst", floor_div("cost", LEGS_UNIT).alias("total"), F.pmod("cost", F.lit(LEGS_UNIT)).cast("int").alias("legs"))


def zone_travel_times(spark: SparkSession, folder: str, min_trips: int = 5, max_seconds: int = 10800) -> DataFrame:
    """Travel time between all zones that trips connect, directly or over other zones.

    A pair with enough trips has their median duration.  Others have the
    quickest chain of such pairs.
    """
    columns = ["PULocationID", "DOLocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
    trips = with_duration(distinct_trips(tables.read_trips(spark, table(folder, "trip_records")), columns))
    pair = ["PULocationID", "DOLocationID"]
    counted = trips.where((F.col("PULocationID") != F.col("DOLocationID")) & F.col("d").between(1, max_seconds)).groupBy(*pair, "d").agg(F.count("*").alias("c"))
    medians = order_statistics(counted, pair, "d", "c", {"time": (1, 2)}).where(F.col("n_trips") >= min_trips)
    legs = cut_lineage(medians.select(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"), "time"))
    best = quickest_chains(legs).join(legs, ["src", "dst"], "left")
    direct = F.col("time").isNotNull()
    return best.select(
        F.col("src").alias("PULocationID"), F.col("dst").alias("DOLocationID"), F.coalesce(F.col("time").cast("long"), "total").alias("travel_s"),
        F.when(direct, 1).otherwise(F.col("legs")).alias("n_legs"),
    )
