"""DataFrame -> DataFrame steps of the feature job."""

from pairprep.operators.cleaning import (
    clean_records,
    clean_text,
    expand_abbreviations,
    normalize_columns,
)
from pairprep.operators.features import add_similarities, preprocess
from pairprep.operators.parsing import (
    drop_header,
    extract,
    parse_records,
    reject_records,
    tag_lines,
)
from pairprep.operators.partitioning import rebalance_lines
from pairprep.operators.quality import parse_counters, row_count_check

__all__ = [
    "add_similarities",
    "clean_records",
    "clean_text",
    "drop_header",
    "expand_abbreviations",
    "extract",
    "normalize_columns",
    "parse_counters",
    "parse_records",
    "preprocess",
    "rebalance_lines",
    "reject_records",
    "row_count_check",
    "tag_lines",
]
