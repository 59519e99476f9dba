"""Tokens of a word-level BPE vocabulary (``</w>`` word ends), counted or encoded.

Most words of a text are tokens of their own. Which ones is proved before any
text is read: every vocabulary string with a word end is put through the
merges once, and those that come out as one token need no merging in a text.
Only the other words are merged, by the tokenizer's own model. No token spans
white space, so a text is cut at ASCII white space and each distinct chunk is
worked out once per Python process and remembered.
"""

from __future__ import annotations

import string
import sys
import weakref
from array import array

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pairprep.llm.remembered import Remembered
from pairprep.shipping import Shared, ship_by_value

#: Chunks a Python process remembers before it starts anew.
REMEMBERED_CHUNKS = 300_000
WORD_END = "</w>"
MARKS = string.punctuation.encode()


class WordTokenizer:
    """A tokenizer file's text, and in each process what was derived from it."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def __getattr__(self, name: str):
        if name not in ("tokenizer", "model", "letters", "whole", "known_ids", "known_counts"):
            raise AttributeError(name)
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.whole = whole_tokens(self.tokenizer)
        latin = filter(str.isalpha, map(chr, range(128, 256)))
        self.letters = {ord(c): "".join(self._split(c)) for c in latin if c == c.lower()}
        own = weakref.proxy(self)  # so that what is remembered goes as soon as the tokenizer does
        self.known_ids = Remembered(lambda chunk: own.chunk_ids(chunk), REMEMBERED_CHUNKS)
        self.known_counts = Remembered(lambda chunk: len(own.chunk_ids(chunk)) // 4, REMEMBERED_CHUNKS)
        return getattr(self, name)

    def _split(self, text: str) -> list[str]:
        """The words of a text in the model's alphabet, as the tokenizer cuts them."""
        normal = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _word_ids(self, word: str) -> bytes:
        return self.whole.get(word) or pack([t.id for t in self.model.tokenize(word)])

    def chunk_ids(self, chunk: bytes) -> bytes:
        word = chunk.rstrip(MARKS)
        if word.isalpha():  # most chunks: ASCII letters, and marks behind them
            ids = self._word_ids(word.lower().decode())
            return ids if len(word) == len(chunk) else ids + self._word_ids(chunk[len(word) :].decode())
        text = chunk.decode()
        if "<|" in text:  # may hold a special token
            return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        # Letters up to U+00FF with marks behind them are two words at most; others are cut by the tokenizer.
        word = text.rstrip(string.punctuation)
        marks = text[len(word) :]
        if word.isalpha() and (word.isascii() or max(word) <= "\xff"):
            word = word.lower() if word.isascii() else word.lower().translate(self.letters)
            words = (word, marks) if marks else (word,)
        elif not word:
            words = (marks,)
        else:
            words = self._split(text)
        return b"".join(map(self._word_ids, words))

    def count(self, text: str) -> int:
        return sum(map(self.known_counts.__getitem__, chunks(text)))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known_ids.__getitem__, chunks(text)))


def chunks(text: str) -> list[bytes]:
    """The parts of a text between ASCII white space; of ASCII texts in lower case, as the vocabulary is.

    Only special tokens tell upper from lower case, so texts that may hold one stay as they are.
    """
    return (text.lower() if text.isascii() and "<|" not in text else text).encode().split()


def pack(ids) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def whole_tokens(tokenizer: Tokenizer) -> dict[str, bytes]:
    """The words that the merges turn into one token, with its packed id."""
    proved = {}
    for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        word = token.removesuffix(WORD_END)
        if word and word != token:
            merged = tokenizer.model.tokenize(word)
            if len(merged) == 1 and merged[0].id == token_id:
                proved[word] = pack([token_id])
    return proved


def load_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer file (read here; it has the size of its vocabulary)."""
    with open(path, encoding="utf-8") as file:
        return Shared(spark, WordTokenizer, file.read())


def token_count(shared, text: Column) -> Column:
    """How many tokens each text has, without added special tokens; 0 for null."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.count)

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """The documents with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null or empty text has no bytes and no tokens. Strings of special
    tokens inside a text count as the tokenizer's default has it: one token
    each. Columns of these three names in the input are replaced. Repeated
    rows are counted each.
    """
    shared = load_tokenizer(docs.sparkSession, tokenizer_file)
    return (
        docs.withColumn("n_tokens", token_count(shared, docs[text]))
        .withColumn("n_bytes", F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


ship_by_value(__name__)
