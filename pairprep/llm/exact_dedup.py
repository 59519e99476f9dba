"""Exact deduplication of texts that are equal but for white space.

Two passes, with DataFrame functions only. The first puts a digest of every
text into a Bloom filter of fixed size whose slots are 64-bit words, and keeps
the bits of those digests that came more than once. The second tests every
row against that filter, which is broadcast: rows it does not know have no
copy and pass straight through; only possibly repeated ones are shuffled and
compared by their SHA-256. The filter never holds more than ``FILTER_WORDS``
words. As a corpus outgrows it, more rows without copies are shuffled too, and
the result stays the same.

A null text counts as empty. Null ids sort behind all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairprep.workspace import staged

#: Words of 64 bits in the Bloom filter: 2^20 words, 16 bytes a row when broadcast.
FILTER_WORDS = 1 << 20
#: Parts into which every group of copies is dealt when its rows learn which one stays.
SALTS = 16
WHITE_SPACE = " \t\n\v\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text without its ASCII white space."""
    bare = reduce(lambda c, blank: F.replace(c, F.lit(blank), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))
    return F.sha2(bare, 256)


def _word_and_bits(digest: Column) -> dict[str, Column]:
    """The filter word of a digest, and the four bits it sets there."""
    key = F.xxhash64(digest)
    bits = [F.expr(f"shiftleft(1L, cast(shiftright(_key, {shift}) & 63 as int))") for shift in (20, 26, 32, 38)]
    return {"_key": key, "_word": F.col("_key").bitwiseAND(FILTER_WORDS - 1), "_bits": reduce(Column.bitwiseOR, bits)}


def _hashed(digests: DataFrame) -> DataFrame:
    for name, column in _word_and_bits(F.col("_digest")).items():
        digests = digests.withColumn(name, column)
    return digests


def repeated_filter(digests: DataFrame) -> DataFrame:
    """First pass: ``_word`` and ``_repeated``, the bits of digests that came more than once."""
    seen = _hashed(digests.select("_digest")).groupBy("_word", "_bits").agg(F.count(F.lit(1)).alias("_times"))
    return seen.where("_times > 1").groupBy("_word").agg(F.bit_or("_bits").alias("_repeated"))


def _tested(digests: DataFrame, known: DataFrame) -> DataFrame:
    """Second pass: the rows with ``_possible``, whether another may have their digest."""
    possible = F.coalesce(F.col("_repeated").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    return _hashed(digests).join(F.broadcast(known), "_word", "left").withColumn("_possible", possible)


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row with the row of its group that stays.

    Of equal texts the one with the most characters stays, then the one with
    the smallest id. Columns: the id, ``keep_id``, ``group_size`` (rows),
    ``kept`` and ``text_sha256``. Rows that repeat an id and a text belong to
    one group and are all marked alike.
    """
    chars = F.length(F.coalesce(docs[text], F.lit("")))
    digests = staged(
        docs.select(docs[id_column].alias("_id"), chars.alias("_chars"), text_digest(docs[text]).alias("_digest")), "digests"
    )
    tested = _tested(digests, repeated_filter(digests)).select("_id", "_chars", "_digest", "_possible")
    alone = tested.where("not _possible").select("_id", "_digest", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_size"))
    shared = tested.where("_possible")
    order = F.struct(-F.col("_chars"), F.col("_id").isNull(), F.col("_id"))
    groups = shared.groupBy("_digest").agg(F.min_by("_id", order).alias("_keep"), F.count(F.lit(1)).alias("_size"))
    salted = shared.withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(SALTS)))
    everywhere = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    marked = alone.unionByName(salted.join(everywhere, ["_digest", "_salt"]).select("_id", "_digest", "_keep", "_size"))
    return marked.select(
        F.col("_id").alias(id_column),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without copies: one row of each group of equal texts, all columns as they were.

    The same row stays as in :func:`mark_copies`, once. Each task sends at
    most one row of a group, so a text that fills much of the corpus costs no
    more than any other.
    """
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("_row"),
        docs[id_column].alias("_id"),
        F.length(F.coalesce(docs[text], F.lit(""))).alias("_chars"),
        text_digest(docs[text]).alias("_digest"),
    )
    tested = _tested(rows, repeated_filter(rows))
    order = Window.partitionBy("_digest").orderBy(F.desc("_chars"), F.asc_nulls_last("_id"))
    first = tested.where("_possible").withColumn("_rank", F.row_number().over(order)).where("_rank = 1")
    return tested.where("not _possible").select("_row.*").unionByName(first.select("_row.*"))
