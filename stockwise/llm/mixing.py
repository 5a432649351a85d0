"""Mixing domains to target shares when documents belong to domains only in part.

A classifier trained on labelled documents gives each document a probability
per domain.  Its words count towards every domain in that proportion, and
non-negative rates per document are fitted by least squares, as close to one
as possible, so that the expected words per domain meet the targets.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.linear import fit_logistic, gram_frequencies, gram_scores, softmax
from stockwise.llm.tables import slices

GRAM_SIZES = (2, 3)
BUCKET_BITS = 12
#: Labelled documents per domain used to train the classifier, and the longest taken.
TRAINING_DOCUMENTS = 150
TRAINING_CHARS = 20_000
#: Weight of keeping rates near one, against meeting the targets.
RIDGE = 1e-3
#: Most rounds of the rate fit, and the relative miss at which it ends.
ROUNDS, TOLERANCE = 50, 1e-3

Model = tuple[np.ndarray, np.ndarray]


def fit_domains(labelled: DataFrame, domains: tuple[str, ...], text: str = "text", label: str = "lang") -> Model:
    """Train the domain classifier on a bounded sample of labelled texts, about equally many per domain."""
    usable = labelled.filter(F.col(label).isin(*domains) & F.length(text).between(1, TRAINING_CHARS))
    sizes = {r[label]: r["count"] for r in usable.groupBy(label).count().collect()}
    draw = F.pmod(F.xxhash64(F.col(text), F.monotonically_increasing_id()), F.lit(1_000_000)) / 1_000_000
    wanted = reduce(
        lambda rest, domain: F.when(F.col(label) == domain, TRAINING_DOCUMENTS / sizes[domain]).otherwise(rest),
        sizes, F.lit(0.0),
    )
    rows = (
        usable.filter(draw < wanted).select(F.col(text).alias("t"), F.col(label).alias("d"))
        .limit(2 * TRAINING_DOCUMENTS * len(domains)).collect()
    )
    if not rows:
        return np.zeros((1 << BUCKET_BITS, len(domains))), np.zeros(len(domains))
    x = gram_frequencies([r.t for r in rows], GRAM_SIZES, BUCKET_BITS)
    y = np.array([[float(r.d == domain) for domain in domains] for r in rows])
    return fit_logistic(x, y, decay=1e-3)


def domain_membership(text: Column, model: Model) -> Column:
    """``n_words`` and the probability of each domain for a whole text; 0 words for null."""
    weights, bias = model

    @F.arrow_udf("struct<n_words: long, domains: array<double>>")
    def classify(texts: pa.Array) -> pa.Array:
        words, domains = [], []
        for part in slices(texts):
            words += [len((value or "").split()) for value in part]
            domains += list(softmax(gram_scores(part, weights, GRAM_SIZES) + bias))
        return pa.StructArray.from_arrays(
            [pa.array(words, pa.int64()), pa.array(domains, pa.list_(pa.float64()))], ["n_words", "domains"]
        )

    return classify(text)


def fit_rates(
    members: DataFrame, shares: tuple[float, ...], membership: str = "membership", least: float = 0.0
) -> Column:
    """The rate of every document, at least ``least``, that brings the expected words per domain to the targets.

    ``shares`` are the targets' proportions; their total is the smallest that
    shrinks no domain.  The rates minimise the squared miss of the targets
    plus ``RIDGE`` times the squared distance from one, weighted by words.
    Each round moves all rates along the gradient of the misses, scaled by
    how the domains overlap, and projects them onto the bound; only sums per
    domain and pair of domains reach the driver.  ``members`` is read once a
    round, so pass a written table.
    """
    n, p = F.col(membership)["n_words"], [F.col(membership)["domains"][k] for k in range(len(shares))]
    pairs = [(i, j) for i in range(len(shares)) for j in range(i, len(shares))]

    def free_rate(pull: np.ndarray) -> Column:
        return reduce(lambda a, b: a + b, (q * float(m) for q, m in zip(p, pull, strict=True)), F.lit(1.0))

    def sums(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected words per domain, and how they respond to each domain's pull."""
        rate = free_rate(pull)
        moving = F.when(rate >= least, n).otherwise(0)
        row = members.agg(
            *(F.sum(F.greatest(rate, F.lit(float(least))) * n * q) for q in p),
            *(F.sum(moving * p[i] * p[j]) for i, j in pairs),
        ).first()
        found = np.array([value or 0.0 for value in row])
        response = np.zeros((len(shares), len(shares)))
        for (i, j), value in zip(pairs, found[len(shares):], strict=True):
            response[i, j] = response[j, i] = value
        return found[:len(shares)], response

    pull = step = np.zeros(len(shares))
    totals, response = sums(pull)
    weights = np.array(shares) / sum(shares)
    targets = weights * (totals / weights).max()
    ridge, before = RIDGE * max(targets.sum(), 1.0), np.inf
    for _ in range(ROUNDS):
        miss = targets - totals - ridge * pull
        if np.abs(miss).max() <= TOLERANCE * ridge:
            break
        if np.linalg.norm(miss) < before:
            before, step = np.linalg.norm(miss), np.linalg.solve(response + ridge * np.eye(len(shares)), miss)
            pull = pull + step
        else:
            step = step / 2
            pull = pull - step
        totals, response = sums(pull)
    return F.greatest(free_rate(pull), F.lit(float(least)))


def copies_of(rate: Column, doc_id: Column) -> Column:
    """How often to repeat a document: its rate, rounded up or down by a fixed draw per id."""
    draw = F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / (1 << 30)
    return F.floor(rate + draw).cast("int")
