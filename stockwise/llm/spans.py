"""Marked stretches of text: kind, start and end in code points, end exclusive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]


def in_order(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[Span]:
    """Spans by start, then by their kind's place in ``kinds``."""
    return sorted(set(spans), key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def overlaps(span: Span, others: Iterable[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
