"""Conversations as one training text each, with the assistant's words marked for the loss.

A turn reads ``<|turn|>role<|text|>words<|end|>``. Those marks are tokens of
their own, so no other token reaches across them. Where a role or a text
itself holds ``<|`` (with any backslashes between the two characters), one
backslash more is put in, and reading takes one out again.

The whole conversation is encoded once, with the place of every token in the
text. The spans of the assistant's texts and the tokens are both in order, so
binary search finds each span's tokens.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from pairprep.shipping import Shared, ship_by_value

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and where the texts of the learned role lie in it."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learned:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, END]
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that :func:`render` was given."""
    turns = (turn.removesuffix(END).split(TEXT) for turn in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, text in turns]


def loss_text(formatted: str, starts: np.ndarray, loss: list) -> str:
    """What the tokens under the loss mask stand for, as it was before formatting."""
    ends = np.append(starts, len(formatted))
    return "".join(unescape(formatted[ends[span["first"]] : ends[span["last"]]]) for span in loss)


class ChatTokenizer:
    """A byte-level tokenizer file's text, and in each process the tokenizer with the marks."""

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def __getattr__(self, name: str):
        if name != "tokenizer":
            raise AttributeError(name)
        self.tokenizer = Tokenizer.from_str(self.definition)
        self.tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
        return self.tokenizer

    def format(self, turns: list[dict]) -> dict:
        text, spans = render([(t["role"] or "", t["text"] or "") for t in turns])
        encoded = self.tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([a for a, _ in encoded.offsets], np.int32)
        bounds = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))
        loss = [{"first": int(a), "last": int(b)} for a, b in bounds]
        return {"formatted": text, "ids": np.array(encoded.ids, np.int32), "starts": starts, "loss": loss}


def format_conversations(
    rows: DataFrame, tokenizer_file: str, id_column: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its id, ``n_turns``, ``formatted``, ``ids``, ``starts`` and ``loss``.

    ``starts`` holds the character where each token starts, ``loss`` the
    ranges of tokens (``first`` to before ``last``) to learn from, one for
    each assistant text. Turns are ordered by number, then role and text;
    repeated rows are turns of their own. Null roles and texts count as
    empty, and rows with a null id form one conversation. The file is a
    byte-level tokenizer; it is read here and broadcast.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = Shared(rows.sparkSession, ChatTokenizer, file.read())

    @F.pandas_udf("struct<formatted:string,ids:array<int>,starts:array<int>,loss:array<struct<first:int,last:int>>>")
    def formatted(conversations: pd.Series) -> pd.DataFrame:
        columns = ["formatted", "ids", "starts", "loss"]
        return pd.DataFrame([shared.value.format(turns) for turns in conversations], columns=columns)

    turns = F.array_sort(F.collect_list(F.struct(rows[turn].alias("turn"), rows[role].alias("role"), rows[text].alias("text"))))
    return (
        rows.groupBy(rows[id_column].alias(id_column))
        .agg(turns.alias("_turns"))
        .select(id_column, F.size("_turns").cast("long").alias("n_turns"), formatted("_turns").alias("_f"))
        .select(id_column, "n_turns", "_f.*")
    )


ship_by_value(__name__)
