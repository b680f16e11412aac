"""Licence notices in texts, found by an exact set-similarity join with known notices.

A notice is found where a block of neighbouring words holds enough of its different words. Its
words are put in the order of how often they occur in all texts, rarest first. A block that holds
enough of them must hold one of the first few, the prefix, so only words of prefixes are joined.
Block length and the places of the joined word in both orders rule out further pairs; the others
are compared in full. Phrases must occur word by word as well.

Blocks are twice as long as the steps between them, and a step is no shorter than the notice, so a
notice always lies whole in some block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylane.llm.texts import row_key

#: Words are runs of digits, letters and all characters beyond ASCII.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count where their words stand one after the other, with their labels.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

#: Opening words of widely used licence notices, with their labels.
NOTICES = (
    ("mit", "the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files"),
    ("apache", "Apache License, Version 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
            " Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY NC"),
    ("cc-by-sa", "CC BY SA"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
)


def words_of(text: Column) -> Column:
    """The lower-case words of a text; none for null."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BREAK), "")


def notice_table(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """(notice, label, exact, words, step): one row per known phrase or notice."""
    rows = [(i, label, i < len(phrases), text) for i, (label, text) in enumerate([*phrases, *notices])]
    fields = ("notice", "label", "exact", "text")
    given = F.array(*[F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, r, strict=True)]) for r in rows])
    table = spark.range(1).select(F.inline(given)).withColumn("words", words_of(F.col("text")))
    step = F.pow(F.lit(2), F.ceil(F.log2(F.size("words")))).cast("int")
    return table.select("notice", "label", "exact", "words", step.alias("step"))


def prefix_index(texts: DataFrame, notices: DataFrame, least: float) -> DataFrame:
    """The notices by each word of their prefixes; ``texts`` has the words of every text.

    Adds ``need``, how many different words a block must share; ``rest``, the notice's words from
    this one on in order of frequency; and ``later``, those of all notices. Its size depends on the
    notices alone.
    """
    known = notices.select(F.explode("words").alias("word")).distinct()
    seen = texts.select(F.explode("words").alias("word")).join(F.broadcast(known), "word").groupBy("word").count()
    order = Window.orderBy("count", "word")
    ranked = known.join(seen, "word", "left").fillna(0, ["count"]).select(
        "word", F.row_number().over(order).alias("rank"),
        F.collect_list("word").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("later"),
    )
    own = Window.partitionBy("notice").orderBy("rank")
    words = notices.select("*", F.explode(F.array_distinct("words")).alias("word")).join(ranked, "word").select(
        "*", F.row_number().over(own).alias("place"),
        F.collect_list("word").over(own.rowsBetween(0, Window.unboundedFollowing)).alias("rest"),
    )
    size = F.size(F.array_distinct("words"))
    need = F.when(F.col("exact"), size).otherwise(F.ceil(size * F.lit(least))).cast("int")
    return words.withColumn("size", size).withColumn("need", need).where("place <= size - need + 1")


def notice_blocks(texts: DataFrame, index: DataFrame) -> DataFrame:
    """(key, label, exact, start, share, places) of every block that holds enough of a notice.

    ``texts`` has (key, words). ``share`` is the part of the notice's words found, ``places`` where
    an exact phrase begins in the first half of the block, which no other block covers.
    """
    hits = texts.select("key", F.col("words").alias("all"), F.posexplode("words").alias("at", "word")).join(
        F.broadcast(index), "word"
    )
    first = F.col("at") - F.col("at") % F.col("step")
    starts = F.when(first > 0, F.array(first - F.col("step"), first)).otherwise(F.array(first))
    block = F.slice("all", F.col("start") + 1, 2 * F.col("step"))
    pairs = hits.withColumn("start", F.explode(starts)).withColumn("block", block).where(
        (F.size("block") >= F.col("need")) & (F.size(F.array_intersect("later", "block")) >= F.col("need"))
    ).withColumn("shared", F.size(F.array_intersect("rest", "block"))).where("shared >= need")
    places = F.filter(
        F.transform(F.sequence(F.lit(0), F.col("step") - 1), lambda i: F.when(
            F.slice("block", i + 1, F.size("words")) == F.col("words"), F.col("start") + i)),
        lambda place: place.isNotNull(),
    )
    return pairs.select(
        "key", "notice", "label", "exact", "start", (F.col("shared") / F.col("size")).alias("share"),
        F.when(F.col("exact"), places).alias("places"),
    ).where("not exact or size(places) > 0").groupBy("key", "notice", "label", "exact", "start").agg(
        F.max("share").alias("share"), F.max("places").alias("places")
    )


def license_notices(
    docs: DataFrame, keep: Sequence[str], id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
    phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """Columns ``keep`` of every row, and the licence notices in its whole text.

    - n_words: words in the text
    - n_phrases, first_word, last_word: how often ``phrases`` occur, and the smallest and largest
      word number (from 0) where one begins, null if there is none
    - phrase_labels, labels: labels of the phrases, and of phrases and notices, sorted
    - score: the largest share of a notice found in one block, from ``least`` to 1; 0 if none is

    A null text counts as empty and has no words. Equal rows give equal results, and an empty table
    an empty one. Other columns of ``docs`` are not looked at.
    """
    key = row_key(id_col, text_col).alias("key")
    texts = docs.select(key, words_of(F.col(text_col)).alias("words"))
    index = prefix_index(texts, notice_table(docs.sparkSession, phrases, notices), least)
    found = notice_blocks(texts, index).groupBy("key").agg(
        F.sum(F.coalesce(F.size("places"), F.lit(0))).alias("n_phrases"),
        F.min(F.array_min("places")).alias("first_word"), F.max(F.array_max("places")).alias("last_word"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("share").alias("score"),
    )
    none = F.array().cast("array<string>")
    rows = docs.select(F.struct(*keep).alias("row"), key, F.size(words_of(F.col(text_col))).alias("n_words"))
    return rows.join(found, "key", "left").select(
        "row.*", F.col("n_words").cast("bigint"), F.coalesce("n_phrases", F.lit(0)).cast("bigint").alias("n_phrases"),
        F.col("first_word").cast("bigint"), F.col("last_word").cast("bigint"),
        *[F.coalesce(c, none).alias(c) for c in ("phrase_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
