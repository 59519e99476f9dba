"""Removing passages that an earlier document already holds.

A byte goes if some string of 50 bytes covers it that also starts in a
document with a smaller id. To find these strings without comparing all
positions of a corpus, every 50-byte string names one of its 16-byte pieces as
its anchor: the one with the smallest hash. Equal strings name equal anchors.

1. The documents are dealt into blocks of about two megabytes. Each block
   sends the hashes of its distinct anchors, and learns which of them other
   blocks hold too.
2. Only around anchors that several documents hold, the surrounding text is
   sent on, once per block for equal surroundings, to where all surroundings
   of that anchor meet. There the suffixes on its right and the reversed
   texts on its left are sorted (:mod:`pairprep.llm.suffixes`). What
   neighbours in these orders share tells which strings are equal.
3. The spans found go back to the blocks, which cut them out.

The texts are shuffled once, by block, and used in all three steps. Blocks
answer for their own repeats, so a passage that fills much of the corpus
reaches a task once per block and not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairprep.llm.suffixes import suffix_order
from pairprep.shipping import ship_by_value

#: Bytes of a string that counts as repeated, and of its anchor (two words of eight).
LENGTH, ANCHOR = 50, 16
#: Bytes of an anchor's surroundings on its left, and with the anchor on its right.
LEFT, RIGHT = LENGTH - ANCHOR, LENGTH
BLOCK_BYTES = 2_000_000
#: Blocks whose anchors fill one bucket.
BUCKET_BLOCKS = 6
#: Positions whose anchors are chosen together; place numbers take this many bits of a key.
PLACE_BITS = 19

MULTIPLIER = 0xD6E8FEB86659FD93
LAST_ID = (1 << 63) - 1


class Block:
    """The texts of a block one after another, and the anchor of each 50-byte string."""

    def __init__(self, table: pa.Table):
        texts = table["_text"].combine_chunks().cast(pa.large_binary())
        ids = table["_id"].fill_null(LAST_ID).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        parts = [texts[int(i)].as_py() for i in self.order]
        self.ids = ids[self.order]
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.text = np.frombuffer(b"".join(parts), np.uint8)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of strings with one anchor: its hash and place, the runs' first and last starts, and documents."""
        found = []
        step = (1 << PLACE_BITS) - LENGTH
        for at in range(0, max(len(self.text) - LENGTH + 1, 0), step):
            part = self.text[at : at + step + LENGTH - 1]
            hashes = _piece_hashes(part)
            keys = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
            place = (_window_minimum(keys, LEFT + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
            found.append((hashes[place], place + at))
        if not found:
            return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 4)
        hashes, place = (np.concatenate(part) for part in zip(*found))
        start = np.arange(len(place))
        document = np.repeat(np.arange(len(self.sizes)), self.sizes)[: len(start)]
        inside = start + LENGTH <= (self.first + self.sizes)[document]  # strings never cross documents
        hashes, place, start, document = (a[inside] for a in (hashes, place, start, document))
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
        last = np.append(new[1:], len(start)) - 1 if len(new) else new
        return hashes[new], place[new], start[new], start[last], document[new]


def _piece_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position on."""
    words = np.lib.stride_tricks.sliding_window_view(text, 8).view("<u8")[:, 0] if len(text) >= 8 else np.empty(0, np.uint64)
    return _anchor_hash(words[: len(text) - ANCHOR + 1], words[ANCHOR - 8 :])


def _anchor_hash(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    mixed = head * np.uint64(MULTIPLIER)
    mixed = ((mixed ^ (mixed >> np.uint64(32))) + tail) * np.uint64(MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(32))


def _window_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        keys = np.minimum(keys[: len(keys) - step], keys[step:])
        reach += step
    return keys


def _several(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The distinct hashes that more than one owner holds."""
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    return np.unique(hashes[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] != owner[:-1])])


def _packed(keys: np.ndarray, rows: np.ndarray) -> list[tuple[int, bytes]]:
    """The rows of each key as bytes, one field after another, which compresses best."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    fields = [rows[name] for name in rows.dtype.names] if rows.dtype.names else [rows]
    return [(int(keys[a]), b"".join(f[a:b].tobytes() for f in fields)) for a, b in zip(starts, np.append(starts[1:], len(keys)))]


def _unpacked(data: bytes) -> np.ndarray:
    """The rows of ``SURROUNDED`` that :func:`_packed` made bytes of."""
    rows, at = np.empty(len(data) // SURROUNDED.itemsize, SURROUNDED), 0
    for name in SURROUNDED.names:
        field = SURROUNDED[name]
        rows[name] = np.frombuffer(data, field.base, len(rows) * (field.itemsize // field.base.itemsize), at).reshape(rows[name].shape)
        at += len(rows) * field.itemsize
    return rows


def _table(schema: list[tuple[str, pa.DataType]], columns: list) -> pa.Table:
    return pa.table({name: pa.array(values, kind) for (name, kind), values in zip(schema, columns)})


SENT = [("_bucket", pa.int64()), ("_block", pa.int64()), ("_data", pa.binary())]
SENT_DDL = "_bucket long, _block long, _data binary"
SURROUNDED = np.dtype([("id", "<i8"), ("place", "<i8"), ("least", "u1"), ("most", "u1"), ("text", "u1", (LEFT + RIGHT,))])
SPAN = np.dtype([("start", "<i8"), ("end", "<i8")])


def _send_anchors(buckets: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes = np.unique(Block(table).anchors()[0])
        rows = _packed((hashes % np.uint64(buckets)).astype(np.int64), hashes)
        return _table(SENT, [[k for k, _ in rows], [key[0].as_py()] * len(rows), [d for _, d in rows]])

    return send


def _shared_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """To each block, those of its anchors in this bucket that other blocks hold too."""
    parts = [np.frombuffer(d, np.uint64) for d in table["_data"].to_pylist()]
    blocks = np.repeat(table["_block"].to_numpy(), [len(p) for p in parts])
    hashes = np.concatenate(parts)
    shared = np.isin(hashes, _several(hashes, blocks))
    rows = _packed(blocks[shared], hashes[shared])
    return _table(SENT, [[key[0].as_py()] * len(rows), [k for k, _ in rows], [d for _, d in rows]])


def _send_surroundings(buckets: int):
    def send(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table(SENT, [[], [], []])
        block = Block(table)
        anchor, place, first, last, document = block.anchors()
        known = np.concatenate([np.frombuffer(d, np.uint64) for d in answers["_data"].to_pylist()] + [_several(anchor, block.ids[document])])
        chosen = np.flatnonzero(np.isin(anchor, known))
        anchor, place, first, last, document = (a[chosen] for a in (anchor, place, first, last, document))
        found = np.zeros(len(chosen), SURROUNDED)
        found["id"], found["place"] = block.ids[document], place
        found["least"], found["most"] = place - last, place - first
        padded = np.pad(block.text, (LEFT, RIGHT))
        column = np.arange(LEFT + RIGHT, dtype=np.int16)
        begin, end = ((edge - place + LEFT).astype(np.int16)[:, None] for edge in (first, last + LENGTH))
        around = np.lib.stride_tricks.sliding_window_view(padded, LEFT + RIGHT)[place]
        found["text"] = around * ((column >= begin) & (column < end))
        # Of equal surroundings the smallest id speaks for the block; the others are repeats already.
        alike = np.unique(np.stack([_row_hash(found), anchor], axis=1), axis=0, return_inverse=True)[1].reshape(-1)
        least = np.full(len(chosen), LAST_ID)
        np.minimum.at(least, alike, found["id"])
        repeats = found["id"] > least[alike]
        spans = np.stack([first[repeats], last[repeats] + LENGTH], axis=1)
        rows = _packed((anchor[~repeats] % np.uint64(buckets)).astype(np.int64), found[~repeats])
        own = key[0].as_py()
        return _table(SENT, [[-1 - own, *(k for k, _ in rows)], [own] * (len(rows) + 1), [spans.tobytes(), *(d for _, d in rows)]])

    return send


def _row_hash(found: np.ndarray) -> np.ndarray:
    mixed = found["least"].astype(np.uint64) * np.uint64(256) + found["most"]
    text = np.ascontiguousarray(found["text"])
    for word in text.view("<u4").T:
        mixed = (mixed ^ word) * np.uint64(MULTIPLIER)
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _repeated_spans(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """To each block, the spans of its texts that a smaller id holds too."""
    if key[0].as_py() < 0:  # spans that a block has found by itself
        return table.select([name for name, _ in SENT])
    parts = [_unpacked(d) for d in table["_data"].to_pylist()]
    blocks = np.repeat(table["_block"].to_numpy(), [len(p) for p in parts])
    found = np.concatenate(parts)
    anchor = _anchor_hash(*np.ascontiguousarray(found["text"][:, LEFT : LEFT + ANCHOR]).view("<u8").T)
    several = np.isin(anchor, _several(anchor, found["id"]))
    found, blocks = found[several], blocks[several]
    group = np.unique(anchor[several], return_inverse=True)[1].reshape(-1)
    right, right_shared = suffix_order(group, np.ascontiguousarray(found["text"][:, LEFT:]))
    left, left_shared = suffix_order(group, np.ascontiguousarray(found["text"][:, :LEFT][:, ::-1]))
    repeated = np.zeros((len(found), LEFT + 2), bool)
    classes = np.empty((2, len(found)), np.int64)
    for before in range(LEFT + 1):  # strings that start so many bytes before the anchor
        classes[0, right] = np.cumsum(right_shared < LENGTH - before)
        classes[1, left] = np.cumsum(left_shared < before)
        here = np.flatnonzero((found["least"] <= before) & (before <= found["most"]))
        string = (classes[0, here] << 32) | classes[1, here]
        order = np.argsort(string, kind="stable")
        string, ids = string[order], found["id"][here[order]]
        starts = np.flatnonzero(np.diff(string, prepend=string[:1] - 1))
        if len(starts):
            least = np.repeat(np.minimum.reduceat(ids, starts), np.diff(starts, append=len(ids)))
            repeated[here[order], before] = ids > least
    change = np.diff(repeated.astype(np.int8), axis=1, prepend=0)
    row, least = np.nonzero(change == 1)
    most = np.nonzero(change == -1)[1] - 1
    spans = np.stack([found["place"][row] - most, found["place"][row] - least + LENGTH], axis=1)
    rows = _packed(blocks[row], spans)
    return _table(SENT, [[key[0].as_py()] * len(rows), [k for k, _ in rows], [d for _, d in rows]])


def _cut(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
    """The block's documents without the spans."""
    block = Block(table) if table.num_rows else None
    kept, removed, spans = [b""] * table.num_rows, [0] * table.num_rows, [0] * table.num_rows
    if block:
        found = np.concatenate([np.frombuffer(d, np.int64).reshape(-1, 2) for d in answers["_data"].to_pylist()] + [np.empty((0, 2), np.int64)])
        depth = np.zeros(len(block.text) + 1, np.int64)
        np.add.at(depth, found[:, 0], 1)
        np.add.at(depth, found[:, 1], -1)
        gone = np.cumsum(depth[:-1]) > 0
        for row, first, size in zip(block.order.tolist(), block.first.tolist(), block.sizes.tolist()):
            own = gone[first : first + size]
            kept[row] = block.text[first : first + size][~own].tobytes()
            removed[row] = int(own.sum())
            spans[row] = int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1))
    return pa.table(
        {"_row": table["_row"], "kept": pa.array(kept, pa.binary()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}
    )


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with what is left of its text.

    Columns: ``row`` (a struct of the document's other columns), ``kept``
    (the remaining bytes, which may hold parts of characters), ``n_removed``
    (bytes) and ``n_spans`` (unbroken runs removed). Strings are judged on the
    texts as given, never across documents. A null text counts as empty;
    texts under 50 bytes stay whole. Null ids count as larger than all
    others, and rows of equal id don't repeat each other.
    """
    content = F.coalesce(docs[text], F.lit(""))
    size = docs.select(F.sum(F.octet_length(content))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    buckets = -(-blocks // BUCKET_BLOCKS)
    dealt = docs.select(
        F.pmod(F.xxhash64(docs[id_column], content), F.lit(blocks)).alias("_block"),
        docs[id_column].cast("long").alias("_id"),
        content.alias("_text"),
        F.struct(*(docs[c] for c in docs.columns if c != text)).alias("_row"),
    )
    by_block = dealt.groupBy("_block")
    result = StructType([dealt.schema["_row"]]).add("kept", "binary").add("n_removed", "long").add("n_spans", "long")

    def arrow(grouped, function) -> DataFrame:
        return grouped.applyInArrow(function, SENT_DDL)

    shared = arrow(arrow(by_block, _send_anchors(buckets)).groupBy("_bucket"), _shared_anchors)
    surroundings = arrow(by_block.cogroup(shared.groupBy("_block")), _send_surroundings(buckets))
    spans = arrow(surroundings.groupBy("_bucket"), _repeated_spans)
    cut = by_block.cogroup(spans.groupBy("_block")).applyInArrow(_cut, result)
    return cut.withColumnRenamed("_row", "row")


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts; other columns as they were.

    A character of which a part was cut goes as a whole.
    """

    def whole_characters(kept: pa.Array) -> pa.Array:
        return pa.array([bytes_.decode(errors="ignore") for bytes_ in kept.to_pylist()], pa.string())

    cut = cut_repeats(docs, id_column, text)
    kept = F.arrow_udf(whole_characters, "string")("kept")
    return cut.select(*(kept.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


ship_by_value(__name__)
