"""Text normalization as JVM-side expressions (inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairprep.config import WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line (CRLF files)."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.char_length(c) - 1)).otherwise(c)


def strip_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing whitespace (the 29 code points of ``WHITESPACE``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_text(c: Column | str) -> Column:
    """Lowercase every code point, then strip outer whitespace.

    Inner whitespace, punctuation and accents are kept; null stays null and
    an all-whitespace value becomes ''.
    """
    return strip_whitespace(F.lower(_col(c)))
