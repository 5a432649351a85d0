"""Column-expression helpers used across operators.

Everything here returns a ``Column`` built from built-in Spark functions,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace: Java's \s alone misses no-break and other spaces.
_WS = r"[\s\p{Z}\x{FEFF}]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col) -> Column:
    """Remove leading and trailing whitespace of any kind (Spark's trim leaves tabs)."""
    return F.regexp_replace(_c(col), rf"^{_WS}+|{_WS}+$", "")


def clean_key(col) -> Column:
    """Trimmed, upper-cased join key."""
    return F.upper(strip_ws(col))


def has_text(col) -> Column:
    """True when the value holds at least one non-whitespace character."""
    return F.coalesce(_c(col).rlike(rf"[^\s\p{{Z}}\x{{FEFF}}]"), F.lit(False))


def flag_is(col, value: str) -> Column:
    """Y/N style flag test on the trimmed upper value; NULL never matches."""
    return F.coalesce(clean_key(col) == F.lit(value), F.lit(False))


def rint_round(col, places: int) -> Column:
    """Round half to even on the binary value, as NumPy's ``round`` does."""
    if places == 0:
        return F.rint(_c(col))
    scale = float(10 ** places)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def round9(col) -> Column:
    """Remove float noise before threshold comparisons and ceilings."""
    return rint_round(col, 9)


def safe_div(num, den) -> Column:
    """NULL instead of an error on a zero divisor (ANSI mode raises)."""
    return F.try_divide(_c(num), _c(den))


def finite_or_null(col) -> Column:
    """NaN and both infinities become NULL."""
    c = _c(col)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def zero_if_bad(col) -> Column:
    """NULL, NaN and infinities become 0."""
    return F.coalesce(finite_or_null(col), F.lit(0.0))


def first_match(rules: Iterable[tuple[Column, str]], default=None) -> Column:
    """A first-match-wins rule chain producing a label."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is None:
        return expr
    return expr.otherwise(F.lit(default) if isinstance(default, str) else default)


def month_key(col) -> Column:
    """Month key of a date: its last day."""
    return F.last_day(_c(col))


# Accented letters and their plain forms, paired position by position
# (Spanish and Portuguese letters seen in catalogue text and sheet headers).
ACCENTED = "áéíóúàèìòùâêîôûäëïöüãõñçÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜÃÕÑÇ"
PLAIN = "aeiouaeiouaeiouaeiouaoncAEIOUAEIOUAEIOUAEIOUAONC"


def fold_accents(col) -> Column:
    """Replace accented letters by their plain forms."""
    return F.translate(_c(col), ACCENTED, PLAIN)


def normalize_key(col, case: str = "upper", accents: bool = False) -> Column:
    """Trimmed key in upper or lower case, optionally without accents."""
    c = strip_ws(col)
    if accents:
        c = fold_accents(c)
    return F.upper(c) if case == "upper" else F.lower(c)
