"""Mix sources to target weights by systematic sampling.

Every source gets a target size. Its documents expect target / size copies each. Laid end to end
in a fixed order, these expectations form a line on which one random offset marks a boundary per
unit; a document is taken once for each boundary inside its stretch. So each is taken the rounded
number of times it expects, and the source comes out near its target. The order follows document
size, which keeps a few long documents from tipping the balance.

The running sums never gather a source in one task: documents are dealt into cells by size class
and hash, cells are summed, and only the cells' sums are run through in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Target size per source from (source, source_size): one row per source, few by nature.

    Sources in code-point order, null last, take the weights in turn and share the total size by
    weight. No target exceeds ``most`` times its source's size; the excess goes to the others by
    weight. Sorted by the level at which each source fills up, the full ones come first, so one
    running sum finds the common level of the rest: the highest that leaves its own source unfilled.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    rows = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    open_size = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", open_size / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return rows.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mixed_copies(
    docs: DataFrame, keep: Sequence[str] = ("*",), source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
    weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 1, buckets: int = 1024,
) -> DataFrame:
    """Columns ``keep`` of every row in a struct ``row``, with how many times the mix takes it.

    Only these columns are shuffled, so leave out texts that aren't needed.

    Returns (row, size, source_size, target, copies). Size counts words; a null text has none, and
    a null source is a source of its own. An empty source has target 0. The offsets depend only on
    ``seed`` and the source, and ties are ordered by id and text, so reruns agree. An empty table
    gives an empty result. ``buckets`` spreads the documents of one source and size class over that many tasks.
    """
    key = F.struct(F.col(source_col).alias("source"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.struct(*keep).alias("row"), key.alias("key"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), text).alias("hash"), F.col(id_col).alias("id"),
    ).withColumn("class", F.floor(4 * F.log2(F.col("size") + F.lit(1))).cast("int")).withColumn(
        "bucket", F.pmod("hash", F.lit(buckets)).cast("int")
    )
    cell = ["key", "class", "bucket"]
    cells = cut_lineage(sized.groupBy(*cell).agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words")))
    sizes = cells.groupBy("key").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes.select("key.source", "source_size"), weights, most)
    targets = targets.select(F.struct("source").alias("key"), "source_size", "target")
    earlier = Window.partitionBy("key").orderBy("class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumn("before", F.coalesce(F.sum("docs").over(earlier), F.lit(0))).join(targets, "key").select(
        *cell, "before", "source_size", "target"
    )
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "id", "hash"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("key")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("before") + F.col("rank")
    crossed = F.floor(expected * place + offset) - F.floor(expected * (place - 1) + offset)
    return sized.join(placed, cell).withColumn("rank", rank).select(
        "row", "size", "source_size", "target", F.least(crossed, F.ceil(expected)).cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each row of ``docs`` as many times as ``mixed_copies`` takes it."""
    taken = mixed_copies(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
