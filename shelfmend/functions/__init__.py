"""Column expressions: author match keys and subject label cleaning."""

from shelfmend.functions.labels import (
    CLEAN_STEPS,
    SEPARATORS,
    capitalize_proposal,
    clean_piece,
    split_pieces,
    strip_period_proposal,
    trim_proposal,
)
from shelfmend.functions.match_key import fold_compatibility, fold_compatibility_texts, match_key

__all__ = [
    "CLEAN_STEPS",
    "SEPARATORS",
    "capitalize_proposal",
    "clean_piece",
    "fold_compatibility",
    "fold_compatibility_texts",
    "match_key",
    "split_pieces",
    "strip_period_proposal",
    "trim_proposal",
]
