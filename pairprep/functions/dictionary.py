"""Whole-token abbreviation expansion with a dictionary of bounded size.

The dictionary travels with the function that looks tokens up in it, so the
time for a token does not depend on the number of keys.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(c: Column) -> Column:
    """Split at every single U+0020 space, keeping empty tokens."""
    return F.split(c, " ", -1)


def expand_tokens(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace each space-separated token that equals a key by its value.

    Matching is exact and case-sensitive on whole tokens, in one pass (an
    expansion is never expanded again). Runs of spaces survive because empty
    tokens are kept; a tab does not separate tokens. Null stays null. An
    empty mapping leaves the column unchanged.
    """
    if not mapping:
        return c
    known = dict(mapping)

    def expand(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else " ".join([known.get(t, t) for t in text.split(" ")]))

    return F.pandas_udf(expand, "string")(c)
