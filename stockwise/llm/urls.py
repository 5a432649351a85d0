"""URL filter: path rules by host, and a classifier for urls that no rule covers."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.linear import fit_logistic, gram_frequencies, gram_scores

GRAM_SIZES = (3, 4)
BUCKET_BITS = 14

#: Most labelled urls used to train the classifier.
TRAINING_URLS = 10_000

#: Rules of the corpus: host suffix and path prefix; the longest one that fits a url decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and for urls without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the url's or a parent domain and whose path begins the url's."""

    def fits(rule: str) -> Column:
        domain, slash, prefix = rule.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + prefix)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(rule), F.lit(rule)) for rule in longest_first))


def fit_url_classifier(labelled: DataFrame, most: int = TRAINING_URLS) -> tuple[np.ndarray, np.ndarray]:
    """Weights per n-gram bucket and biases for (allow, block), from ``url`` and ``blocked`` of labelled rows.

    A table of more than ``most`` rows is sampled evenly, and both labels
    weigh the same however many rows have them.  Rows without a
    host or label are left out; without any other row every url is as
    likely to be blocked as not.
    """
    named = labelled.select(F.concat(F.lit("."), url_host(F.col("url")), url_path(F.col("url"))).alias("u"), "blocked")
    usable = named.filter(~F.col("u").rlike(r"^\.(/|$)") & F.col("blocked").isNotNull())
    rows = usable.orderBy(F.xxhash64("u"), "u", "blocked").limit(most).collect()
    if not rows:
        return np.zeros((1 << BUCKET_BITS, 2)), np.zeros(2)
    x = gram_frequencies([row.u for row in rows], GRAM_SIZES, BUCKET_BITS)
    y = np.array([[1.0 - row.blocked, float(row.blocked)] for row in rows])
    return fit_logistic(x, y, weight=(y / np.maximum(y.sum(axis=0), 1)).sum(axis=1), decay=1e-4, steps=500)


def block_probability(host: Column, path: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """The classifier's probability that a url should be blocked; a url without a host gets 0."""
    weights, bias = model

    @F.arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = [f".{h}{p}" for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        scores = gram_scores(urls, weights, GRAM_SIZES) + bias
        return pa.array(1 / (1 + np.exp(scores[:, 0] - scores[:, 1])))

    return F.when(host == "", F.lit(0.0)).otherwise(score(host, path))


def judge_urls(
    urls: DataFrame, labelled: DataFrame, url: str = "url", rules: dict[str, str] = RULES
) -> DataFrame:
    """Add ``judged``: host, path, the deciding rule, the verdict and the classifier's probability.

    ``verdict`` is the rule's where one fits and the classifier's elsewhere.
    The classifier is trained on ``labelled``, a table of ``url`` and
    ``blocked``.  Null urls and urls without a host fit no rule and are
    allowed.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    rule = matching_rule(host, path, rules)
    probability = block_probability(host, path, fit_url_classifier(labelled))
    by_rule = reduce(lambda rest, r: F.when(rule == r, F.lit(rules[r])).otherwise(rest), rules, F.lit(None))
    return urls.withColumn("judged", F.struct(
        host.alias("host"), path.alias("path"), rule.alias("rule"), by_rule.alias("by_rule"),
        probability.alias("block_probability"),
    )).withColumn("judged", F.struct(
        "judged.host", "judged.path", "judged.rule",
        F.coalesce("judged.by_rule", F.when(F.col("judged.block_probability") > 0.5, "block").otherwise("allow"))
        .alias("verdict"),
        "judged.block_probability",
    ))
