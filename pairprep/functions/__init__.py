"""Column builders: every function here takes and returns ``Column``s."""

from pairprep.functions.dictionary import expand_tokens, split_tokens
from pairprep.functions.parsing import error_reason, field_count, split_fields
from pairprep.functions.similarity import (
    jaro_winkler,
    jaro_winkler_similarity,
    number_dice,
    number_dice_similarity,
    trigram_dice,
    trigram_dice_similarity,
)
from pairprep.functions.text import drop_trailing_cr, normalize_text, strip_whitespace

__all__ = [
    "drop_trailing_cr",
    "error_reason",
    "expand_tokens",
    "field_count",
    "jaro_winkler",
    "jaro_winkler_similarity",
    "normalize_text",
    "number_dice",
    "number_dice_similarity",
    "split_fields",
    "split_tokens",
    "strip_whitespace",
    "trigram_dice",
    "trigram_dice_similarity",
]
