"""Splitting a raw line into fields and naming the reason of a bad line."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairprep import config


def split_fields(line: Column, sep: str = config.SEPARATOR) -> Column:
    """Split at every literal separator; no quoting, trailing empty fields kept.

    An empty line gives one empty field and ``;;;`` gives four.
    """
    return F.split(line, re.escape(sep), -1)


def field_count(fields: Column) -> Column:
    return F.size(fields)


def error_reason(n_fields: Column) -> Column:
    """Reason text for a line with ``n_fields`` fields (null when it is 4)."""
    return (
        F.when(n_fields == 1, F.lit(config.ERROR_ONE_FIELD))
        .when(n_fields == 2, F.lit(config.ERROR_TWO_FIELDS))
        .when(n_fields == 3, F.lit(config.ERROR_THREE_FIELDS))
        .when(n_fields > 4, F.format_string(config.ERROR_TOO_MANY_FIELDS, n_fields + 1))
    )
