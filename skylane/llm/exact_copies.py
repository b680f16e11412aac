"""Groups of identical texts, found by naming text blocks with integers.

Every text is cut into blocks of a fixed size. The different blocks of the whole table are sorted
and numbered; then neighbouring names of a text are paired, the different pairs sorted and
numbered, and so on, until each text has a single name. Texts are identical exactly when they
have the same number of blocks and the same name: the names stand for compared content, not for
hashes of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm.texts import row_key, rows_of_keys
from skylane.session import cut_lineage


def _numbered(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` in sorted order with increasing integers ``name``.

    Written once before use, so that a recomputed task can't number the rows differently.
    """
    return cut_lineage(keys.orderBy(*keys.columns).withColumn("name", F.monotonically_increasing_id()))


def _blocks(text_col: str, block_chars: int) -> Column:
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return F.when(F.length(text) <= block_chars, F.array(text)).otherwise(cut)


def _named_blocks(docs: DataFrame, text_col: str, block_chars: int) -> tuple[DataFrame, list]:
    """Names of all different blocks, and the functions whose values sort and find a block.

    Blocks are sorted by hashes of their content. Different blocks are told apart by content
    first, so two of them under the same hashes show up as a repeated key; then a further hash is
    added until no two blocks share a key.
    """
    width = 2
    while True:
        hashes = [lambda b, seed=seed: F.xxhash64(F.lit(seed), b) for seed in range(width)]
        keys = [h(F.col("block")).alias(f"h{i}") for i, h in enumerate(hashes)]
        blocks = docs.select(F.explode(_blocks(text_col, block_chars)).alias("block"))
        names = _numbered(blocks.distinct().select(*keys))
        if names.count() == names.select(*[f"h{i}" for i in range(width)]).distinct().count():
            return names, hashes
        width += 1


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (),
    block_chars: int = 512,
) -> DataFrame:
    """For each row: which row of its group of identical texts stays.

    Returns (id, carry..., keep_id, group_size, kept), one row per input row. The largest id
    stays; null ids come before all others, and of several rows with the largest id one stays. A
    null text counts as empty, empty texts are copies of each other, and an empty table gives an
    empty result. ``carry`` names small columns to pass through.

    Only different blocks are shuffled as text, after each task has dropped its own repeats. All
    later steps move integers. A text copied millions of times is one row of each aggregation. Its
    result is stored before the join with the single texts, where adaptive execution then splits the
    many rows of such a text.
    """
    names, hashes = _named_blocks(docs, text_col, block_chars)
    found = F.transform(
        _blocks(text_col, block_chars), lambda b: F.struct(*[h(b).alias(f"h{i}") for i, h in enumerate(hashes)])
    )
    rows = cut_lineage(docs.select(
        F.monotonically_increasing_id().alias("uid"), F.struct(id_col, *carry).alias("info"), found.alias("blocks")
    ))
    level = rows.select(
        "uid", "info", F.size("blocks").alias("blocks"), F.size("blocks").alias("left"),
        F.posexplode("blocks").alias("pos", "b"),
    ).select("uid", "info", "blocks", "left", "pos", "b.*")
    level = level.join(names, [f"h{i}" for i in range(len(hashes))]).select("uid", "info", "blocks", "left", "pos", "name")
    level = cut_lineage(level)
    named = level.where("left = 1")
    while (level.agg(F.max("left")).first()[0] or 0) > 1:
        pairs = level.where("left > 1").groupBy(
            "uid", "blocks", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.floor(F.col("pos") / 2).alias("pos")
        ).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
            F.max("info").alias("info"),
        )
        pairs = cut_lineage(pairs)
        names = _numbered(pairs.select("first", "second").distinct())
        level = cut_lineage(pairs.join(names, ["first", "second"]).select("uid", "info", "blocks", "left", "pos", "name"))
        named = named.unionByName(level.where("left = 1"))
    groups = cut_lineage(named.groupBy("blocks", "name").agg(
        F.max(F.struct(F.col(f"info.{id_col}").alias("id"), "uid")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    ))
    return named.join(groups, ["blocks", "name"]).select(
        "info.*", F.col("keep.id").alias("keep_id"), "group_size", (F.col("uid") == F.col("keep.uid")).alias("kept")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without exact copies: of equal texts the row with the largest id stays."""
    keyed = docs.select(id_col, text_col, row_key(id_col, text_col).alias("key"))
    keys = exact_copies(keyed, id_col, text_col, ["key"]).where("kept")
    return rows_of_keys(docs, keys, id_col, text_col)
