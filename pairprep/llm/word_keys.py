"""64-bit keys of the words of a text and of runs of words, worked out for many words at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from pairprep.shipping import ship_by_value

#: Bytes of text hashed at once.
BLOCK_BYTES = 1 << 17
BASE, STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)

WHITE_SPACE = np.zeros(256, np.uint8)
WHITE_SPACE[list(b" \t\n\x0b\x0c\r")] = 1


@lru_cache(2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, modulo 2^64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(length, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * STEP
    return keys ^ (keys >> np.uint64(29))


def longer(keys: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of runs that continue those of ``keys`` by the words of ``last``."""
    return mixed(keys * STEP + last)


def word_keys(text: bytes, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and keys of the words of a text: runs of bytes whose kind is 0."""
    raw = np.frombuffer(text, np.uint8)
    edges = np.diff((kinds[raw] == 0).astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    keys, word = np.empty(len(starts), np.uint64), 0
    while word < len(starts):  # a long text is hashed in parts of whole words
        begin = starts[word]
        after = max(word + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")))
        part = raw[begin : ends[after - 1]]
        up, down = _powers(1 << max(BLOCK_BYTES, len(part)).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[: len(part)], out=sums[1:])
        first, last = starts[word:after] - begin, ends[word:after] - begin
        keys[word:after] = (sums[last] - sums[first]) * down[first]
        word = after
    return starts, ends, mixed(keys)


def shingle_sets(texts: pa.Array, length: int):
    """For each text the sorted keys of its distinct runs of ``length`` words; A-Z count as a-z.

    A text of fewer words is one run; one without words, or null, has none.
    """
    held, size = [], 0
    for text in texts:
        held.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            yield from _sets(held, length)
            held, size = [], 0
    yield from _sets(held, length)


def _sets(texts: list[bytes], length: int):
    starts, _, words = word_keys(b"\n".join(texts).lower(), WHITE_SPACE)
    runs = words
    for k in range(1, length):
        runs = longer(runs[: max(0, len(words) - k)], words[k:])
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= length or end == begin:
            yield np.unique(runs[begin : max(begin, end - length + 1)])
        else:
            whole = words[begin : begin + 1]
            for k in range(begin + 1, end):
                whole = longer(whole, words[k : k + 1])
            yield whole


ship_by_value(__name__)
