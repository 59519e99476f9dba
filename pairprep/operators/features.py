"""Similarity features of cleaned pairs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pairprep.functions.similarity import jaro_winkler_similarity, trigram_dice_similarity
from pairprep.operators.cleaning import clean_records
from pairprep.operators.partitioning import spread_for_python


def add_similarities(
    df: DataFrame,
    source_address: str = "source_address",
    target_address: str = "target_address",
    source_city: str = "source_city",
    target_city: str = "target_city",
) -> DataFrame:
    """Append ``address_similarity`` (trigram Dice) and ``city_similarity``
    (Jaro-Winkler); every input column is kept.

    The scores run in Python workers, so rows read by too few tasks are
    spread first (see ``spread_for_python``).
    """
    return spread_for_python(df).withColumns(
        {
            "address_similarity": trigram_dice_similarity(source_address, target_address),
            "city_similarity": jaro_winkler_similarity(source_city, target_city),
        }
    )


def preprocess(records: DataFrame, dictionary: DataFrame | Mapping[str, str] | None) -> DataFrame:
    """Records to feature rows: clean all four fields, then score both pairs."""
    return add_similarities(clean_records(records, dictionary))
