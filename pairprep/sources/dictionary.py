"""The abbreviation dictionary: ``key=value`` lines to a lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.config import MAX_INLINE_DICTIONARY
from pairprep.functions.text import strip_whitespace


def parse_entries(entries: DataFrame, entry: str = "entry") -> DataFrame:
    """Split each ``key=value`` entry at its one '=' and strip both sides.

    Case is kept on both sides. An entry without exactly one '=' fails the
    job when the rows are evaluated, naming the bad entry.
    """
    raw = F.col(entry)
    parts = F.split(raw, "=", -1)
    checked = F.when(
        F.size(parts) != 2,
        F.raise_error(F.concat(F.lit("dictionary entry needs exactly one '=': "), raw)),
    ).otherwise(parts)
    return entries.withColumn("_parts", checked).select(
        "*",
        strip_whitespace(F.col("_parts")[0]).alias("abbreviation"),
        strip_whitespace(F.col("_parts")[1]).alias("expansion"),
    ).drop("_parts")


def load_abbreviations(
    entries: DataFrame, entry: str = "entry", order: str = "entry_no"
) -> DataFrame:
    """Lookup table ``(abbreviation, expansion)``; the later entry wins a repeated key."""
    parsed = parse_entries(entries, entry)
    return parsed.groupBy("abbreviation").agg(
        F.max_by("expansion", F.col(order)).alias("expansion")
    )


def dictionary_mapping(
    dictionary: DataFrame, limit: int = MAX_INLINE_DICTIONARY
) -> dict[str, str] | None:
    """The dictionary as a Python mapping when it holds at most ``limit`` keys.

    At most ``limit + 1`` rows ever reach the driver; ``None`` means the
    dictionary is larger and must be applied with a join instead.
    """
    rows = dictionary.select("abbreviation", "expansion").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return {r.abbreviation: r.expansion for r in rows}
