"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It is
written as Parquet and read again as the documents of the next stage; all but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep.llm.exact_dedup import drop_copies
from pairprep.llm.near_dedup import drop_near_copies
from pairprep.llm.packing import pack_documents
from pairprep.llm.quality import fit_quality, statistics, with_statistics
from pairprep.llm.queries import tokenizer_file
from pairprep.llm.repeats import drop_repeats
from pairprep.sources.tables import read_table
from pairprep.workspace import staged

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules, learned from the labels, reject."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    rules = fit_quality(with_statistics(docs), labels)
    return docs.where(rules.score(statistics(docs["text"])) >= LEAST_QUALITY)


def drop_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return drop_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_equal),
    ("near dedup", drop_near),
    ("suffix-array dedup", cut_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
