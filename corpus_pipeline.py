"""Turn the documents table into packed training sequences, stage by stage.

Every stage reads what the one before it kept: poor documents go, of identical and of nearly
identical documents one stays, the sources are mixed to their target weights, and the result is
packed into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylane.llm.exact_copies import drop_exact_copies
from skylane.llm.near_copies import drop_near_copies
from skylane.llm.quality_rules import drop_poor_documents, fit_rules
from skylane.llm.queries import tokenizer_path
from skylane.llm.sequence_packing import pack_documents
from skylane.llm.source_mixing import mix_sources
from skylane.session import scratch_path
from skylane.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learned from the labelled ones accept."""
    rules = fit_rules(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return drop_poor_documents(docs, rules)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly identical texts."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents' pieces with their place in the training sequences."""
    return pack_documents(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("source_mix", source_mix),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written before the next stage reads it.

    A stage's result is removed once the next one is complete, so only the last one stays.
    """
    docs, read = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if read is not None:
            read.getFileSystem(spark._jsc.hadoopConfiguration()).delete(read, True)
        read = spark._jvm.org.apache.hadoop.fs.Path(path)
    return docs
