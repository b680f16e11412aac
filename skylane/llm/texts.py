"""Helpers shared by the text operators: batched Python over texts, and keys for whole rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts of one Arrow batch are handed to Python in slices of about this many bytes.
SLICE_BYTES = 8 << 20

#: Spark type name, as used in a schema, and the Arrow type it travels as.
ARROW_TYPES = {
    "boolean": pa.bool_(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "string": pa.string(),
    "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts in ``column`` of each piece take few megabytes.

    A single longer text is a piece of its own; no text is cut.
    """
    for batch in batches:
        if batch.num_rows:
            rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.column(column).nbytes)))
            for at in range(0, batch.num_rows, rows):
                yield batch.slice(at, rows)


def map_texts(
    docs: DataFrame, text_col: str, keep: Sequence[str], fields: Sequence[tuple[str, str]],
    worker: Callable[[], Callable[[list[str]], Sequence[Sequence]]],
) -> DataFrame:
    """Columns ``keep`` of every row, and the new ``fields`` that Python derives from its text.

    ``worker()`` runs once per task and returns the function that turns a list of texts (null
    became empty) into one list of values per field.
    """
    kept = docs.select(*keep).schema
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{n}` {t}" for n, t in fields)])
    names = [*(f.name for f in kept), *(n for n, _ in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        derive = worker()
        for part in slices(batches, len(kept)):
            values = derive([t or "" for t in part.column(len(kept)).to_pylist()])
            new = [pa.array(v, ARROW_TYPES[t]) for v, (_, t) in zip(values, fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *new], names=names)

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(run, schema)


def row_key(id_col: str, text_col: str) -> Column:
    """A key that tells rows apart by id and text; null ids are equal to each other."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))


def rows_of_keys(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in column ``key`` of ``keys``, each key's row once.

    The rows travel as one struct, so columns of any name pass through. One shuffle of the rows
    serves the join and the removal of repeats.
    """
    rows = docs.select(F.struct("*").alias("row"), row_key(id_col, text_col).alias("key"))
    found = rows.join(keys.select("key").distinct(), "key", "left_semi")
    return found.dropDuplicates(["key"]).select("row.*")
