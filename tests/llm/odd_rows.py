"""Small document tables with the odd rows that every text operator must take."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, `key` int"

LONG = "".join(f"word{i % 997} " for i in range(12_000))


def documents(spark, texts, sources=None, ids=None):
    """A documents table with two extra columns named like the operators' own."""
    rows = [
        (ids[i] if ids else i, t, None, sources[i] if sources else "a", None if t is None else len(t), "x", 1)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty and long texts, a repeated row, ties and a repeated text."""
    texts = ["the same words here", "the same words here", None, "", " \n", LONG, LONG, "one", "ünï code 漢字 \U0001F600", "z z z z", "z z z z"]
    rows = [(i, t, "en", None if i % 3 else "b", 1, None, None) for i, t in enumerate(texts)]
    rows += [rows[9], (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
