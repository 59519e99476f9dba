"""Fields of rejected lines that quotes or trailing separators broke."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairprep.config import HEADER_FIELDS, WHITESPACE
from pairprep.shipping import ship_by_value

ship_by_value(__name__)

# A field in double quotes, in which "" stands for one quote, or else plain text; then a separator or the end.
FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|((?!")[^;]*))(;|\Z)')


def quoted_fields(line: str) -> list[str] | None:
    """The ``;``-separated fields of a line in which a field may stand in double quotes.

    None if a quoted field never ends or is followed by anything but a
    separator. Quotes inside other fields are plain text.
    """
    fields, end = [], ";"
    at = 0
    while end:
        found = FIELD.match(line, at)
        if found is None:
            return None
        quoted, plain, end = found.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"'))
        at = found.end()
    return fields


def repaired_fields(line: str | None) -> list[str] | None:
    """The four fields of a rejected line, or None if they cannot be told apart.

    Beyond four fields, empty ones at the end are dropped.
    """
    fields = None if line is None else quoted_fields(line)
    if fields is None:
        return None
    while len(fields) > len(HEADER_FIELDS) and not fields[-1].strip(WHITESPACE):
        fields.pop()
    return fields if len(fields) == len(HEADER_FIELDS) else None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _repaired_fields_udf(lines: pd.Series) -> pd.Series:
    return lines.map(repaired_fields)


def repair_fields(line: Column | str) -> Column:
    """Column of ``repaired_fields(line)``."""
    return _repaired_fields_udf(line)
