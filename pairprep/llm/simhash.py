"""SimHash fingerprints of texts, and the search for those that differ in few bits.

Every pair of neighbouring words is a term; its 128-bit hash votes for or
against each bit with the weight 1 + ln(occurrences), and the majority sets
the fingerprint. Texts that share most of their terms thus differ in few bits.

To find all fingerprints within a Hamming radius r, the 128 bits are cut into
r + 2 blocks. At most r of them can hold a difference, so near fingerprints
agree on two whole blocks: one table for each two blocks, led by both, finds
them by an ordinary equality join, and the other bits confirm them. A pair comes
out of one table only, that of the first two blocks in which it agrees.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.shipping import ship_by_value

BITS = 128
#: Bits in which near copies differ at most: 98% of web texts from 100 words up with one word replaced, 89% with two.
RADIUS = 10
#: So many searched fingerprints are sent to the stored ones, which then stay where they are.
FEW_SEARCHED = 10_000
#: Terms whose votes are counted at once.
VOTES_AT_ONCE = 50_000


def _mixed(values: np.ndarray, factor: int) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(factor)
    return values ^ (values >> np.uint64(29))


def fingerprint(text: str) -> bytes:
    """The 16 bytes of a text's fingerprint; all zero for a text without words."""
    words = text.lower().encode().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = _mixed(hashes[:-1], 0x9FB21C651E98DF25) + hashes[1:] if len(hashes) > 1 else hashes
    terms, times = np.unique(pairs, return_counts=True)
    weights = (1 + np.log(times)).astype(np.float32)
    votes = np.full(BITS, -weights.sum() / 2, np.float32)
    for at in range(0, len(terms), VOTES_AT_ONCE):
        part = terms[at : at + VOTES_AT_ONCE]
        both = np.stack([_mixed(part, 0xD6E8FEB86659FD93), _mixed(part, 0xA0761D6478BD642F)], axis=1)
        votes += weights[at : at + VOTES_AT_ONCE] @ np.unpackbits(both.view(np.uint8), axis=1)
    return np.packbits(votes > 0).tobytes()


def _fingerprints(texts: pd.Series) -> pd.DataFrame:
    found = np.frombuffer(b"".join(map(fingerprint, texts)), ">i8").reshape(-1, 2).astype(np.int64)
    return pd.DataFrame({"high": found[:, 0], "low": found[:, 1]})


def simhash(text: Column) -> Column:
    """The fingerprint as a struct of two longs, ``high`` and ``low``; null counts as empty."""
    return F.pandas_udf(_fingerprints, "struct<high:long,low:long>")(F.coalesce(text, F.lit("")))


def as_hex(print_: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(print_.high), 16, "0"), F.lpad(F.hex(print_.low), 16, "0")))


def differing_bits(one: Column, other: Column) -> Column:
    return F.bit_count(one.high.bitwiseXOR(other.high)) + F.bit_count(one.low.bitwiseXOR(other.low))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - differing_bits(one, other) / BITS


def _block(print_: Column, first: int, last: int) -> Column:
    """Bits ``first`` to ``last`` (exclusive) of a fingerprint, as text."""
    return F.substring(F.concat(F.lpad(F.bin(print_.high), 64, "0"), F.lpad(F.bin(print_.low), 64, "0")), first + 1, last - first)


def within_radius(searched: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a searched and a stored fingerprint that differ in at most ``radius`` bits.

    Both frames hold a column ``print`` from :func:`simhash`; repeated and
    null ones are looked at once or not at all. Returns ``searched``,
    ``print`` and ``bits``, one row a pair. A fingerprint has a bounded number
    of others within the radius, however many documents carry them.
    """
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]

    def tables(frame: DataFrame, name: str) -> DataFrame:
        blocks = F.array(*(_block(F.col(name), a, b) for a, b in zip(edges, edges[1:])))
        # Blocks whose hashes collide only add candidates.
        leads = [F.struct(F.xxhash64(F.lit(a), F.lit(b), F.col("_blocks")[a], F.col("_blocks")[b]).alias("lead"), F.array(F.lit(a), F.lit(b)).alias("table")) for a, b in combinations(range(radius + 2), 2)]
        return frame.select(name, blocks.alias("_blocks")).select(name, F.inline(F.array(*leads)))

    asked = searched.select(F.col("print").alias("searched")).dropna().distinct()
    left = tables(asked, "searched")
    if asked.limit(FEW_SEARCHED + 1).count() <= FEW_SEARCHED:
        left = F.broadcast(left)
    right = tables(prints.select("print").dropna().distinct(), "print").withColumnRenamed("table", "_table")
    bits = differing_bits(F.col("searched"), F.col("print"))
    equal = F.array(*(F.when(_block(F.col("searched"), a, b) == _block(F.col("print"), a, b), F.lit(k)) for k, (a, b) in enumerate(zip(edges, edges[1:]))))
    first = F.slice(F.array_compact(equal), 1, 2)
    near = (left["lead"] == right["lead"]) & (F.col("table") == F.col("_table")) & (bits <= radius) & (first == F.col("table"))
    return left.join(right, near).select("searched", "print", bits.alias("bits"))


ship_by_value(__name__)
