"""Text cleaning of records: normalize every field, expand addresses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep import config
from pairprep.functions.dictionary import expand_tokens, split_tokens
from pairprep.functions.text import normalize_text
from pairprep.sources.dictionary import dictionary_mapping
from pairprep.workspace import ensure_checkpoint_dir


def normalize_columns(df: DataFrame, columns) -> DataFrame:
    """Lowercase and strip outer whitespace of the given string columns."""
    return df.withColumns({c: normalize_text(F.col(c)) for c in columns})


def clean_text(c: Column | str, mapping: Mapping[str, str] | None = None) -> Column:
    """Normalize a text column, then expand it when a non-empty mapping is given."""
    c = F.col(c) if isinstance(c, str) else c
    return expand_tokens(normalize_text(c), mapping or {})


def _expand_by_join(df: DataFrame, columns, dictionary: DataFrame) -> DataFrame:
    """Token expansion for dictionaries too large to inline into the plan.

    Tokens are exploded with their positions, left-joined to the dictionary
    and put back in order per row. Row ids are fixed by a checkpoint so that
    a recomputed task sees the same ids.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keyed = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    lookup = dictionary.select(
        F.col("abbreviation").alias("_tok"), F.col("expansion").alias("_exp")
    )
    out = keyed
    for c in columns:
        tokens = keyed.select("_row", F.posexplode(split_tokens(F.col(c))).alias("_pos", "_tok"))
        rebuilt = (
            tokens.join(lookup, "_tok", "left")
            .groupBy("_row")
            .agg(
                F.array_join(
                    F.transform(
                        F.array_sort(
                            F.collect_list(F.struct("_pos", F.coalesce("_exp", "_tok").alias("t")))
                        ),
                        lambda x: x["t"],
                    ),
                    " ",
                ).alias("_expanded")
            )
        )
        out = (
            out.join(rebuilt, "_row", "left")
            .withColumn(c, F.when(F.col(c).isNotNull(), F.col("_expanded")))
            .drop("_expanded")
        )
    return out.drop("_row")


def expand_abbreviations(
    df: DataFrame, columns, dictionary: DataFrame | Mapping[str, str]
) -> DataFrame:
    """Replace whole tokens of the given columns found in the dictionary.

    No other change is made to the text. A dictionary of bounded size is
    inlined into the plan as a map literal (no shuffle, no join); a larger
    one is applied with a join.
    """
    mapping = dictionary if isinstance(dictionary, Mapping) else dictionary_mapping(dictionary)
    if mapping is None:
        return _expand_by_join(df, columns, dictionary)
    return df.withColumns({c: expand_tokens(F.col(c), mapping) for c in columns})


def clean_records(
    records: DataFrame,
    dictionary: DataFrame | Mapping[str, str] | None,
    addresses=config.ADDRESS_FIELDS,
    cities=config.CITY_FIELDS,
) -> DataFrame:
    """Normalize all four fields; expand abbreviations in the addresses only."""
    normalized = normalize_columns(records, list(addresses) + list(cities))
    if dictionary is None:
        return normalized
    return expand_abbreviations(normalized, addresses, dictionary)
