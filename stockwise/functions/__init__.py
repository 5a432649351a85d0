"""Column-expression helpers and array folds."""

from stockwise.functions.columns import (
    clean_key,
    finite_or_null,
    first_match,
    flag_is,
    fold_accents,
    has_text,
    month_key,
    normalize_key,
    rint_round,
    round9,
    safe_div,
    strip_ws,
    zero_if_bad,
)

__all__ = [
    "clean_key",
    "finite_or_null",
    "first_match",
    "flag_is",
    "fold_accents",
    "has_text",
    "month_key",
    "normalize_key",
    "rint_round",
    "round9",
    "safe_div",
    "strip_ws",
    "zero_if_bad",
]
