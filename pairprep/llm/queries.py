"""Corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

Each applies one operator with production settings to a whole table. The
tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep.llm import byte_bpe, quality
from pairprep.llm.class_model import fit_class_model, score_texts
from pairprep.llm.exact_dedup import mark_copies
from pairprep.llm.near_dedup import near_copies
from pairprep.llm.packing import pack_documents
from pairprep.llm.phrases import collocations
from pairprep.llm.repeats import cut_repeats
from pairprep.llm.similar_sets import similar_documents
from pairprep.llm.word_tokens import count_tokens
from pairprep.operators.partitioning import spread_for_python
from pairprep.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' ids and texts; a small single-split table is spread over the cores."""
    return spread_for_python(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counted = count_tokens(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text encoded by the multilingual byte-level ranks, and decoded again, as digests."""
    ranks = byte_bpe.load_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = documents(spark, tables_dir).select("doc_id", byte_bpe.encode_bytes(ranks, F.col("text")).alias("tokens"))
    return encoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens.ids", ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_bytes(ranks, F.col("tokens.ids"), F.col("tokens.ends")), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of those equal to it but for white space."""
    return mark_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def quality_scores(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out.

    One in five documents is held out, by a checksum of its id.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    stats = quality.with_statistics(documents(spark, tables_dir))
    scored = stats.select(F.col("id").alias("doc_id"), quality.fit_quality(stats, labels).score(F.col("stats")).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies (0.75 of the five-word shingles in common)."""
    return near_copies(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    docs = documents(spark, tables_dir).withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return cut_repeats(docs).select("row.*", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, by a class model trained on nine in ten of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = documents(spark, tables_dir)
    model = fit_class_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that attract each other most, for every language."""
    return collocations(spread_for_python(read_table(spark, tables_dir, "documents").select("lang", "text")))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of those that share 0.85 of their four-word shingles."""
    return similar_documents(documents(spark, tables_dir))
