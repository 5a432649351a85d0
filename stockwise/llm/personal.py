"""Personal data in text, found by labelers that vote and a classifier trained on their votes.

Strict patterns give the base spans, which are always reported.  Looser
patterns give further candidates (names, national phone numbers, spelled-out
addresses, bank accounts, national ids).  Format, gazetteer, context and
isolation labelers vote on every candidate; expectation-maximisation
estimates how reliable they are, and a classifier trained on the resulting
probabilities decides which of the further candidates are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.linear import fit_logistic, softmax
from stockwise.llm.spans import Span, in_order, overlaps
from stockwise.llm.weak_votes import fit_votes

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "person", "spelled_email", "national_phone", "bank_account", "national_id")
LABELERS = 4
#: Expected share of true personal data among all candidates, before any vote.
PRIOR = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Common given names in the corpus languages, and forms of address.
GIVEN_NAMES = """
James John Robert Michael William David Richard Joseph Thomas Charles Mary Patricia Jennifer Linda Elizabeth
Barbara Susan Jessica Sarah Karen Emma Olivia Daniel Laura Hans Klaus Peter Wolfgang Ursula Monika Sabine
Jean Pierre Michel Nathalie Isabelle Sylvie Antonio Carlos Manuel Carmen Josefa Dolores Pilar
""".split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora Don Doña".split()
_WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_CANDIDATES = {
    "person": re.compile(
        rf"\b(?:(?:{'|'.join(TITLES)})\.? {_WORD}(?: {_WORD})?|(?:{'|'.join(GIVEN_NAMES)}) {_WORD})\b"
    ),
    "spelled_email": re.compile(
        r"(?<![\w.+-])[\w.+-]{1,64}+ ?(?:\(at\)|\[at\]) ?[\w-]++(?: ?(?:\(dot\)|\[dot\]|\.) ?[a-z]{2,})+", re.I
    ),
    "national_phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "bank_account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
}
#: Words just before a candidate that speak for personal data, and against it.
_FOR = re.compile(
    r"(?i)\b(?:e-?mail|mail|phone|tel|mobile|call|fax|contact|write to|card|visa|iban|account|ssn|address|name is"
    r"|signed|regards|sincerely|telefon|correo|courriel)\b[^\w]*(?:\w+[^\w]+)?$"
)
_AGAINST = re.compile(r"(?i)\b(?:version|isbn|issn|order|serial|part|model|figure|table|section|page)\b[^\w]*$")
#: Top-level domains in everyday use.
_DOMAINS = frozenset("com org net edu gov info io de fr es it uk eu us ca ch at be nl pt mx ar br".split())


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> list[Span]:
    """Email and IP addresses, card and international phone numbers, by strict patterns."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return in_order(found, KINDS)


def _iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _votes(kind: str, text: str, start: int, end: int) -> list[int]:
    """Format, gazetteer, context and isolation: 1 speaks for personal data, -1 against it, 0 abstains."""
    value, before = text[start:end], text[max(0, start - 40):start]
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "bank_account":
        form = 1 if _iban(value) else -1
    elif kind in ("person", "spelled_email", "email"):
        form = 0
    else:
        form = -1 if len(set(digits)) <= 2 else 1
    if kind == "person":
        words = re.split(r"\W+", value)
        known = 1 if not set(words).isdisjoint(GIVEN_NAMES) else 0
        context = 1 if words[0] in TITLES or _FOR.search(before) else -1 if _AGAINST.search(before) else 0
    else:
        known = 0
        if kind in ("email", "spelled_email"):
            known = 1 if re.split(r"\W+", value.lower())[-1] in _DOMAINS else -1
        context = 1 if _FOR.search(before) else -1 if _AGAINST.search(before) else 0
    around = text[start - 1:start] + text[end:end + 1]
    return [form, known, context, -1 if any(c.isalnum() for c in around) else 1]


def find_candidates(text: str | None) -> list[dict]:
    """Base spans and further candidates outside them, each with its votes, in text order."""
    text = text or ""
    base = base_spans(text)
    further: list[Span] = []
    lowered = text.lower()
    for kind, pattern in _CANDIDATES.items():
        if kind == "spelled_email" and "(at)" not in lowered and "[at]" not in lowered:
            continue
        for match in pattern.finditer(text):
            span = (kind, *match.span())
            if not overlaps(span, base):
                further.append(span)
    return [
        {"kind": kind, "start": start, "end": end, "votes": _votes(kind, text, start, end)}
        for kind, start, end in in_order(base + further, KINDS)
    ]


def candidate_spans(text: Column) -> Column:
    """Every candidate in a whole text with its votes; none for null."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, votes: array<int>>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([find_candidates(text.as_py()) for text in texts], pa.list_(pa.struct({
            "kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "votes": pa.list_(pa.int32()),
        })))

    return find(text)


def _features(kind: str, votes: tuple[int, ...]) -> list[float]:
    return [float(kind == k) for k in KINDS] + [float(v == side) for v in votes for side in (1, -1)]


def accepted_patterns(candidates: DataFrame, spans: str = "candidates") -> list[str]:
    """The combinations of kind and votes that the trained classifier takes for personal data.

    Only counts per combination reach the driver, at most ``9 * 3 ** 4`` rows.
    """
    counts = {
        (r.kind, tuple(r.votes)): r.n
        for r in candidates.select(F.explode(spans).alias("s"))
        .groupBy(F.col("s.kind").alias("kind"), F.col("s.votes").alias("votes")).agg(F.count("*").alias("n"))
        .collect()
    }
    if not counts:
        return []
    by_votes: dict[tuple[int, ...], int] = {}
    for (_, votes), n in counts.items():
        by_votes[votes] = by_votes.get(votes, 0) + n
    model = fit_votes(by_votes, LABELERS, prior=PRIOR)
    patterns = sorted(counts)
    x = np.array([_features(*pattern) for pattern in patterns])
    likely = np.array([model.probability(votes) for _, votes in patterns])
    weights, bias = fit_logistic(x, np.column_stack([1 - likely, likely]), np.log1p([counts[p] for p in patterns]))
    probability = softmax(x @ weights + bias)[:, 1]
    return [_key(*pattern) for pattern, p in zip(patterns, probability, strict=True) if p >= 0.5 and sum(pattern[1]) > 0]


def _key(kind: str, votes: tuple[int, ...]) -> str:
    return ":".join([kind, *map(str, votes)])


def personal_spans(candidates: DataFrame, spans: str = "candidates") -> DataFrame:
    """Add ``personal``: all base spans, and the further candidates the classifier accepts.

    Null and empty texts have none; equal texts get equal spans.  The
    candidates are read twice, so pass a written table.
    """
    accepted = accepted_patterns(candidates, spans)
    return candidates.withColumn("personal", F.filter(
        spans,
        lambda s: s["kind"].isin(*BASE_KINDS) | F.concat_ws(":", s["kind"], s["votes"].cast("array<string>")).isin(accepted),
    ))
