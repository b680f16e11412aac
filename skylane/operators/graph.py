"""Iterative graph algorithms over edge DataFrames.

Each algorithm is a loop of joins and aggregations over node and edge tables; the loop condition
is a count (one number to the driver). Every iteration's state is checkpointed to the shared
checkpoint folder, so a lost executor recomputes at most one step and the plan stays short.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.session import cut_lineage


def _signature(df: DataFrame) -> tuple:
    """Row count and order-free checksum of ``df``: equal for equal sets of rows."""
    return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first())


def connected_components(edges: DataFrame, groups: Sequence[str] = (), src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected connected components of one graph per ``groups`` value.

    Returns (groups..., node, component) where component is the smallest node id in the node's
    component. Large-star and small-star steps alternate: the first links every larger neighbour
    of a node to the node's smallest neighbour, the second every smaller one, until the edges no
    longer change and each component is a star around its smallest node. The number of rounds
    grows with the logarithm of the graph's size, not with its diameter. Edges with a null end
    are ignored. A node's neighbours are never gathered in a list. One with very many is one row of
    an aggregation and one key of the join with its result.
    """
    g = list(groups)
    hi, lo = F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")
    start = cut_lineage(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(*g, hi, lo).distinct())
    nodes = start.select(*g, F.col("u").alias("node")).union(start.select(*g, F.col("v").alias("node"))).distinct()
    links = start.where("u <> v")
    seen = _signature(links)
    while seen[0]:
        both = links.unionByName(links.select(*g, F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(*g, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, [*g, "u"]).where("v > u").select(*g, F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = cut_lineage(large)
        least = large.groupBy(*g, "u").agg(F.min("v").alias("m"))
        moved = large.join(least, [*g, "u"]).where("v <> m").select(*g, F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(moved.unionByName(least.withColumnRenamed("m", "v")).distinct())
        now = _signature(links)
        if now == seen:
            break
        seen = now
    roots = links.withColumnsRenamed({"u": "node", "v": "component"})
    return nodes.join(roots, [*g, "node"], "left").withColumn("component", F.coalesce("component", "node"))


def hop_distances(edges: DataFrame, source, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable node: (node, hops)."""
    e = cut_lineage(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct())
    spark = edges.sparkSession
    reached = spark.createDataFrame([(source, 0)], "node long, hops int")
    frontier = reached
    for depth in count(1):
        nxt = frontier.join(e, frontier["node"] == e["u"]).select(F.col("v").alias("node")).distinct()
        nxt = nxt.join(reached, "node", "left_anti").withColumn("hops", F.lit(depth))
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt
    return reached


def path_lengths(links: DataFrame) -> DataFrame:
    """Least total length of a path from every node to every node it leads to: (src, dst, length).

    ``links`` has the same columns, with lengths of 0 or more. Each round adds a link to the paths that the
    round before found or shortened. The result has a row per connected pair, so it suits graphs of
    regions or hubs, not of single flights.
    """
    links = cut_lineage(links.groupBy("src", "dst").agg(F.min("length").alias("length")))
    steps = links.select(F.col("src").alias("dst"), F.col("dst").alias("next"), F.col("length").alias("step"))
    known = new = links
    while not new.isEmpty():
        longer = new.join(steps, "dst").select("src", F.col("next").alias("dst"), (F.col("length") + F.col("step")).alias("length"))
        best = cut_lineage(known.unionByName(longer).groupBy("src", "dst").agg(F.min("length").alias("length")))
        new = best.join(known, ["src", "dst", "length"], "left_anti")
        known = best
    return known


def pagerank(
    edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight", damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Weighted PageRank with dangling-node mass spread evenly; ranks sum to 1.

    r(v) = (1 - d)/N + d * (sum over u of r(u) w(u,v)/W(u) + D/N), iterated until the total
    absolute change falls below ``tolerance``. Returns (node, rank).
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("u").agg(F.sum("w").alias("_out_weight"))
    e = cut_lineage(e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("_out_weight")).alias("p")))
    nodes = e.select(F.col("u").alias("node")).union(e.select(F.col("v").alias("node"))).distinct()
    n = nodes.count()
    has_out = out_w.select(F.col("u").alias("node"), F.lit(True).alias("_out"))
    ranks = cut_lineage(nodes.join(has_out, "node", "left").select(
        "node", F.lit(1.0 / n).alias("rank"), F.coalesce("_out", F.lit(False)).alias("_out")
    ))
    while True:
        dangling = ranks.where(~F.col("_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        flow = e.join(ranks.select(F.col("node").alias("u"), "rank"), "u").groupBy(F.col("v").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in")
        )
        base = F.lit((1 - damping) / n)
        new = (
            ranks.join(flow, "node", "left")
            .select(
                "node", "_out",
                (base + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
                F.col("rank").alias("_old"),
            )
        )
        new = cut_lineage(new)
        delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new.drop("_old")
        if delta < tolerance:
            break
    return ranks.select("node", "rank")
