"""Byte-level BPE: texts to token ids by a rank file, and ids back to bytes.

Pre-tokens are found without running a regular expression over the text. An
array gives every code point its class (letter, digit, white space, other),
and a small automaton over the classes says where a pre-token starts. A
character acts on the automaton as a function from state to state. Functions
compose associatively, so the states of a whole batch come from a scan: many
stretches advance side by side, and their composed functions link them. The
slices between the starts are merged once per distinct slice and remembered.
Each token keeps the byte offset where it ends, and decoding copies all
tokens of a text into place by these offsets at once.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pairprep.llm.remembered import Remembered
from pairprep.shipping import Shared, ship_by_value

#: Slices a Python process remembers, the characters scanned together, and the bytes returned together.
REMEMBERED_SLICES = 200_000
SCANNED_CHARS = 500_000
DECODED_BYTES = 1 << 20
#: Characters that one stretch of the scan advances through.
STRETCH = 128

# What a character is: a letter, a digit, another visible character, an
# apostrophe before one or before two letters of a contraction, white space
# before more white space or the text's end, the last of the white space
# before a visible character (a space or not), or the gap between two texts.
LETTER, DIGIT, OTHER, SHORT, LONG, BLANK, LAST_SPACE, LAST_BLANK, GAP = range(9)
# What the characters so far leave open: a run of one class, a space that may
# lead such a run, one or two letters of a contraction, or nothing.
IN_LETTERS, IN_DIGITS, IN_OTHER, IN_BLANK, AFTER_SPACE, ONE_LEFT, TWO_LEFT, NOTHING = range(8)

CONTRACTIONS = {SHORT: ["s", "t", "m", "d"], LONG: ["re", "ve", "ll"]}


def next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TWO_LEFT: ONE_LEFT, ONE_LEFT: NOTHING}.get(state, IN_LETTERS)
    if kind in (SHORT, LONG):
        return IN_OTHER if state in (IN_OTHER, AFTER_SPACE) else ONE_LEFT if kind == SHORT else TWO_LEFT
    return {DIGIT: IN_DIGITS, OTHER: IN_OTHER, BLANK: IN_BLANK, LAST_SPACE: AFTER_SPACE}.get(kind, NOTHING)


def starts_token(state: int, kind: int) -> bool:
    continued = {
        LETTER: (IN_LETTERS, AFTER_SPACE, ONE_LEFT, TWO_LEFT),
        DIGIT: (IN_DIGITS, AFTER_SPACE),
        BLANK: (IN_BLANK,),
        LAST_SPACE: (),
        LAST_BLANK: (),
    }
    return state not in continued.get(kind, (IN_OTHER, AFTER_SPACE))


def composed_functions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that sequences of characters can be, the single characters' first, and their products."""
    functions = [tuple(next_state(s, kind) for s in range(8)) for kind in range(9)]
    number = {f: i for i, f in reversed([*enumerate(functions)])}
    first = 0
    while first < len(functions):  # append a character to every function found
        for kind in range(9):
            f = tuple(functions[kind][s] for s in functions[first])
            if f not in number:
                number[f] = len(functions)
                functions.append(f)
        first += 1
    table = np.array(functions, np.uint8)
    products = np.array([[number[tuple(g[s] for s in f)] for g in functions[:9]] for f in functions], np.uint16)
    return table, products


def token_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each character, by the scan."""
    functions, products = composed_functions_once()
    rows = -(-len(kinds) // STRETCH)
    padded = np.full(rows * STRETCH, GAP, np.uint8)
    padded[: len(kinds)] = kinds
    steps = np.ascontiguousarray(padded.reshape(rows, STRETCH).T)
    so_far = np.empty(steps.shape, np.uint16)
    so_far[0] = steps[0]
    for k in range(1, STRETCH):
        so_far[k] = products[so_far[k - 1], steps[k]]
    state, entered = NOTHING, np.empty(rows, np.uint8)
    for row, whole in enumerate(functions[so_far[-1]].tolist()):
        entered[row] = state
        state = whole[state]
    after = functions[so_far, entered].T.reshape(-1)
    before = np.concatenate(([NOTHING], after[: len(kinds) - 1]))
    return STARTS[before, kinds]


def composed_functions_once() -> tuple[np.ndarray, np.ndarray]:
    if not _composed:
        _composed.extend(composed_functions())
    return _composed[0], _composed[1]


_composed: list[np.ndarray] = []
STARTS = np.array([[starts_token(state, kind) for kind in range(9)] for state in range(8)])


class ByteBpe:
    """The tables that encoding and decoding need, from a rank file's text.

    The two run in processes of their own, so those of encoding are only made when it starts.
    """

    def __init__(self, definition: str):
        self.definition = definition
        ranks = self.ranks()
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.blob = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.blob_start = np.cumsum(self.lengths) - self.lengths

    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(str.split, self.definition.splitlines())}

    @cached_property
    def known(self) -> Remembered:
        one_slice = tiktoken.Encoding("slice", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks(), special_tokens={})
        return Remembered(lambda piece: np.array(one_slice.encode_ordinary(piece.decode()), np.int32).tobytes(), REMEMBERED_SLICES)

    @cached_property
    def classes(self) -> np.ndarray:
        return code_point_classes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; the texts are scanned together."""
        points = np.frombuffer("\0".join(texts).encode("utf-32-le"), "<u4")
        ends_of_texts = np.cumsum([len(t) + 1 for t in texts])
        kinds = self.classes[points]
        kinds[ends_of_texts[:-1] - 1] = GAP
        self._refine(points, kinds)
        starts = np.flatnonzero(token_starts(kinds) | (kinds == GAP))
        widths = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        at = np.concatenate(([0], np.cumsum(widths)))
        data = "\0".join(texts).encode()
        cuts = at[starts].tolist()
        of_text = np.searchsorted(starts, ends_of_texts - 1).tolist()
        found, first = [], 0
        for last in of_text:
            bounds = [*cuts[first:last], cuts[last] if last < len(cuts) else len(data)]
            slices = map(data.__getitem__, map(slice, bounds, bounds[1:]))
            found.append(np.frombuffer(b"".join(map(self.known.__getitem__, slices)), np.int32))
            first = last + 1  # past the gap
        return found

    def _refine(self, points: np.ndarray, kinds: np.ndarray) -> None:
        """Tell apart white space by what follows, and apostrophes that lead contractions."""
        blank = kinds == BLANK
        last = np.zeros(len(kinds), bool)
        last[:-1] = blank[:-1] & ~blank[1:] & (kinds[1:] != GAP)
        kinds[last] = np.where(points[last] == ord(" "), LAST_SPACE, LAST_BLANK)
        marks = np.flatnonzero((points == ord("'")) & (kinds == OTHER))
        follow = np.concatenate((points, [0, 0]))
        for kind, endings in CONTRACTIONS.items():
            for ending in endings:
                hit = np.all([follow[marks + 1 + k] == ord(c) for k, c in enumerate(ending)], axis=0)
                kinds[marks[hit]] = kind

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of the tokens, each copied to the place its end offset gives."""
        if not len(ids):
            return b""
        lengths = np.diff(ends, prepend=0)
        source = np.repeat(self.blob_start[ids] - (ends - lengths), lengths) + np.arange(ends[-1])
        return self.blob[source].tobytes()


def code_point_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer's own pattern library has it."""
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BLANK, r"\s+")):
        only = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        members = only.decode_bytes(only.encode_ordinary(points)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = kind
    return classes


def load_ranks(spark: SparkSession, path: str):
    """Broadcast a rank file (read here; it has the size of its vocabulary)."""
    with open(path, encoding="ascii") as file:
        return Shared(spark, ByteBpe, file.read())


def as_lists(bpe: ByteBpe, ids: list[np.ndarray]) -> pa.Array:
    """The ids of some texts and the ends of their tokens, as Arrow holds them."""
    ends = [bpe.token_ends(i).astype(np.int32) for i in ids]
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    lists = [pa.ListArray.from_arrays(offsets, np.concatenate(parts or [np.empty(0, np.int32)])) for parts in (ids, ends)]
    return pa.StructArray.from_arrays(lists, ["ids", "ends"])


def encode_bytes(shared, text: Column) -> Column:
    """``ids`` and ``ends`` (the byte offset where each token ends) of each text; both empty for null or empty.

    What is scanned together is returned at once, so a task never holds the ids of all texts it was sent.
    """

    @F.arrow_udf("struct<ids:array<int>,ends:array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared.value
        for texts in batches:
            scanned, size = [], 0
            for text in texts:
                scanned.append(text.as_py())
                size += len(scanned[-1])
                if size >= SCANNED_CHARS:
                    yield as_lists(bpe, bpe.encode(scanned))
                    scanned, size = [], 0
            if scanned:
                yield as_lists(bpe, bpe.encode(scanned))

    return encode(F.coalesce(text, F.lit("")))


def decode_bytes(shared, ids: Column, ends: Column) -> Column:
    """The bytes that tokens of :func:`encode_bytes` stand for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, ends in batches:
            offsets, tokens, places = ids.offsets.to_numpy(), ids.values.to_numpy(), ends.values.to_numpy()
            texts, size = [], 0
            for a, b in zip(offsets, offsets[1:]):
                texts.append(shared.value.decode(tokens[a:b], places[a:b].astype(np.int64)))
                size += len(texts[-1])
                if size >= DECODED_BYTES:
                    yield pa.array(texts, pa.binary())
                    texts, size = [], 0
            if texts:
                yield pa.array(texts, pa.binary())

    return decode(ids, ends)


ship_by_value(__name__)
