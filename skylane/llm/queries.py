"""The text operators applied to the stored tables with their production settings.

Each function takes (spark, folder of tables) and reads its whole table. Where an operator returns
texts or files, the query returns digests of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylane.llm.exact_copies import exact_copies
from skylane.llm.language_id import fit_languages, identified
from skylane.llm.language_model import language_scores
from skylane.llm.license_scan import license_notices
from skylane.llm.main_text import extracted_pages
from skylane.llm.near_copies import near_copies
from skylane.llm.periodic_runs import periodic_runs
from skylane.llm.personal_data import personal_data
from skylane.llm.quality_rules import COUNTS, fit_rules, judged
from skylane.llm.sequence_packing import pack_documents
from skylane.llm.source_mixing import mixed_copies
from skylane.llm.token_matrices import token_matrices
from skylane.llm.tokenizer_alignment import aligned_tokens
from skylane.sources.tables import read_table


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file, the byte-level one unless named, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target."""
    mixed = mixed_copies(read_table(spark, data_dir, "documents"), ["doc_id"])
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in packed sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.unhex(F.sha2(text, 256)).alias("text_sha256")
    )
    return exact_copies(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_sha256")).alias("text_sha256")
    )


def near_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_copies(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    rules = fit_rules(docs, read_table(spark, data_dir, "labels"))
    return judged(docs, rules, ["doc_id"]).select("doc_id", *COUNTS, "base_failed", "kept", "rule")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    found = personal_data(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans"
    )


def _remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of the document id as text: fixes which documents are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a word model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False)).alias("held_out")
    return language_scores(docs, ~held_out).select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extracted_pages(read_table(spark, data_dir, "pages"), ["page_id", "url"])
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identified(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return token_matrices(read_table(spark, data_dir, "documents"), tokenizer_path())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = license_notices(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.concat_ws(",", "phrase_labels").alias("base_labels"), F.concat_ws(",", "labels").alias("labels"), "score",
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Repeating stretches in every row's text: their number, the longest one, and digests.

    ``runs_sha256`` covers all of them, one line each; ``collapsed_sha256`` the text without repeats.
    """
    runs = F.transform(F.arrays_zip("starts", "lengths", "periods"), lambda r: F.struct(
        r["lengths"].alias("length"), (-r["starts"]).alias("before"), (-r["periods"]).alias("shorter")
    ))
    lines = F.transform(
        F.arrays_zip("starts", "lengths", "periods"),
        lambda r: F.concat(r["starts"], F.lit(","), r["lengths"], F.lit(","), r["periods"], F.lit("\n")),
    )
    found = periodic_runs(docs, ["doc_id"]).withColumn("longest", F.array_max(runs))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id", F.size("starts").cast("bigint").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary line up in every document."""
    docs = read_table(spark, data_dir, "documents")
    return aligned_tokens(docs, ["doc_id"], tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
