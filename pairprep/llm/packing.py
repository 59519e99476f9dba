"""Packing tokenized documents into training sequences of a fixed length.

Documents are encoded once and cut only where they exceed a sequence; the
pieces (a few numbers each) are written to the shared folder. Full pieces are
sequences already. The others are dealt evenly into groups of bounded size,
and each group is packed by itself: best fit, largest first, then a local
search that moves documents between underfull sequences or exchanges one for
one or two for one, always so that the sum of squared fills grows. Fuller
sequences thus fill up and the emptiest run empty. At most about one sequence
of a group stays underfull for want of documents.
"""

from __future__ import annotations

import zlib
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.llm.word_tokens import load_tokenizer
from pairprep.shipping import ship_by_value
from pairprep.workspace import staged

#: Pieces packed together by one task.
GROUP_PIECES = 20_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document and where it lies in the sequences.

    Columns: the document's id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    (its place there; sequences have no gaps), and with ``keep_ids`` also
    ``ids`` (those bytes). A document is its token ids and ``end_id``, so a
    null or empty text is one piece of length 1. Every row is a document of
    its own, also if ids repeat or are null.
    """
    pieces = staged(encoded_pieces(docs, tokenizer_file, capacity, end_id, id_column, text, keep_ids), "pieces")
    row = F.monotonically_increasing_id()  # of files that no longer change
    full = pieces.where(F.col("length") == capacity).select("*", (-1 - row).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    partial = pieces.where(F.col("length") < capacity)
    groups = max(1, round(partial.count() / GROUP_PIECES))

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(group["length"].to_numpy(), capacity)
        return group.drop(columns="_group").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    packed = (
        partial.withColumn("_group", F.pmod(row, F.lit(groups)))
        .repartition(groups, "_group")
        .groupBy("_group")
        .applyInPandas(pack_group, full.schema)
    )
    return full.unionByName(packed)


def encoded_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_column: str, text: str, keep_ids: bool
) -> DataFrame:
    """The documents' ids in pieces of at most ``capacity``, not placed yet."""
    shared = load_tokenizer(docs.sparkSession, tokenizer_file)
    end, step = end_id.to_bytes(4, "little"), 4 * capacity
    fields = "piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def cut(content: str) -> list[tuple]:
        ids = shared.value.encode(content) + end
        parts = [ids[at : at + step] for at in range(0, len(ids), step)]
        return [(k, k * capacity, len(p) // 4, zlib.crc32(p), p)[: 4 + keep_ids] for k, p in enumerate(parts)]

    @F.pandas_udf(f"array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(cut)

    found = docs.select(docs[id_column].alias("_id"), F.explode(encode(F.coalesce(docs[text], F.lit("")))).alias("_piece"))
    return found.select(F.col("_id").alias(id_column), "_piece.*")


def place(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each size its sequence (from 0) and its offset there."""
    bins = improve(best_fit(sizes, capacity), sizes, capacity)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for number, members in enumerate(filter(None, bins)):
        sequence[members] = number
        offset[members] = np.cumsum(sizes[members]) - sizes[members]
    return sequence, offset


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Each size, largest first, in the fullest bin that takes it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for r
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        room -= size
        with_room[room].append(chosen)
        rooms |= 1 << room
    return bins


def improve(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges; every one of them raises the sum of squared fills.

    The emptiest bin gives away its documents: one moves to a bin with room,
    or one or two of them change places with a smaller one of a fuller bin.
    Bins that cannot give are set aside until all are; the search ends when
    none could since then, or when there are as few bins as their total size
    needs.
    """
    fill = np.array([sizes[members].sum() for members in bins], np.int64)
    fewest = -(-int(sizes.sum()) // capacity)
    home = np.zeros(len(sizes), np.int64)
    for number, members in enumerate(bins):
        home[members] = number
    stuck, changed = np.zeros(len(bins), bool), False
    while np.count_nonzero(fill) > fewest:
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if len(open_bins):
            emptiest = int(open_bins[np.argmin(fill[open_bins])])
            stuck[emptiest] = not _give_away(emptiest, bins, home, fill, sizes, capacity)
            changed |= not stuck[emptiest]
        elif changed:
            stuck[:], changed = False, False
        else:
            break
    return bins


def _choices(members: list[int], sizes: np.ndarray) -> list[tuple[int, ...]]:
    """One or two members of a bin, larger first, for every total size once."""
    alike: dict[int, list[int]] = {}
    for member in sorted(members, key=lambda i: -sizes[i]):
        alike.setdefault(int(sizes[member]), []).append(member)
    chosen = {size: (same[0],) for size, same in alike.items()}
    for one, two in combinations_with_replacement(alike, 2):
        if one != two or len(alike[one]) > 1:
            chosen.setdefault(one + two, (alike[one][0], alike[two][-1]))
    return list(chosen.values())


def _give_away(giver: int, bins: list[list[int]], home: np.ndarray, fill: np.ndarray, sizes: np.ndarray, capacity: int) -> bool:
    room = capacity - fill
    taking = (fill >= fill[giver]) & (room > 0)
    taking[giver] = False
    for given in _choices(bins[giver], sizes):
        size = int(sizes[list(given)].sum())
        fits = np.flatnonzero(taking & (room >= size))
        if len(fits):
            taker, back = int(fits[np.argmin(room[fits])]), []
        else:
            left = room[home] + sizes - size  # room after the exchange
            able = np.flatnonzero(taking[home] & (sizes < size) & (left >= 0))
            if not len(able):
                continue
            back = [int(able[np.argmin(left[able])])]
            taker = int(home[back[0]])
        for item, source, target in [*((i, giver, taker) for i in given), *((i, taker, giver) for i in back)]:
            bins[source].remove(item)
            bins[target].append(item)
            home[item] = target
            fill[source] -= sizes[item]
            fill[target] += sizes[item]
        return True
    return False


ship_by_value(__name__)
