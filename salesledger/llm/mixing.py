"""Repeats documents so that the tokens of each domain reach their target share.

A document need not belong to one domain: a naive Bayes classifier over hashed words,
counted on the labelled rows, gives each document a posterior for every domain, and its
tokens count towards each domain in that proportion.  Rates, the expected copies of each
document, are then fitted by projected-gradient least squares so that the expected domain
totals meet the targets.

A rate depends on the posteriors alone, so each gradient step is an aggregate over the
distinct posteriors with their token totals, and the fitted rates are a fold of the few
step vectors that every document evaluates for itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.membership import set_aside
from salesledger.llm.storage import stored

#: Words are hashed to so many features, which bounds the classifier whatever the vocabulary.
FEATURES = 4096
#: Posteriors are kept in steps of one hundredth.
LEVELS = 100
#: Gradient steps at most; fitting ends earlier when the totals settle.
MAX_STEPS = 60


def word_features(text: Column) -> Column:
    """The feature of every word of a text."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(FEATURES)).cast("int"))


def _summed(table: Column) -> Column:
    """The sum of ``table`` over the features of a row."""
    return F.aggregate("_features", F.lit(0.0), lambda total, feature: total + F.get(table, feature))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Adds ``_tokens`` and ``_posterior``, hundredths for each of ``domains``, to ``docs``.

    ``labelled`` has ``text`` and ``domain``; rows of other domains are left out.  The
    evidence of a text is divided by the root of its length, because its words are not
    independent.  A text without words gets the domains' shares of the labelled rows.
    """
    known = labelled.where(F.col("domain").isin(domains))
    rows = (
        known.select("domain", F.explode(F.concat(word_features(F.col("text")), F.array(F.lit(-1)))).alias("feature"))
        .groupBy("domain", "feature")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()  # at most len(domains) * (FEATURES + 1) rows
    )
    counts = {domain: [0] * (FEATURES + 1) for domain in domains}
    for domain, feature, n in rows:
        counts[domain][feature] = n
    texts = sum(c[-1] for c in counts.values())
    scores = []
    for domain in domains:
        *words, own = counts[domain]
        total = sum(words) + FEATURES
        table = F.split(F.lit(",".join(f"{math.log((n + 1) / total):.6g}" for n in words)), ",").cast("array<double>")
        evidence = _summed(table)
        prior = math.log((own + 1) / (texts + len(domains)))
        scores.append(evidence / F.sqrt(F.greatest(F.size("_features"), F.lit(1))) + F.lit(prior))
    docs = docs.withColumn("_features", word_features(F.col("text"))).withColumn("_scores", F.array(*scores))
    docs = docs.withColumn("_odds", F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda s, x: s + x)
    return docs.select(
        *[F.col(c) for c in docs.columns if c not in ("_features", "_scores", "_odds")],
        F.size("_features").cast("long").alias("_tokens"),
        F.transform("_odds", lambda x: F.round(x / total * LEVELS).cast("int")).alias("_posterior"),
    )


def _rate(steps: list[list[float]], low: float, high: float | None) -> Column:
    """The rate after all ``steps``, from 1, for the posteriors of a row."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    return F.aggregate(
        taken,
        F.lit(1.0),
        lambda rate, step: F.greatest(
            F.lit(low),
            F.least(
                F.lit(high),
                rate
                - F.aggregate(
                    F.zip_with(step, "_posterior", lambda g, p: g * p / LEVELS), F.lit(0.0), lambda s, x: s + x
                ),
            ),
        ),
    )


def fitted_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    low: float = 0.0,
    high: float | None = None,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Adds ``_tokens``, ``_posterior`` and the fitted ``_rate`` to every row of ``docs``.

    ``targets`` gives each domain's share of the tokens.  The total aimed at is the smallest
    one at which no domain has to be thinned.  Rates stay between ``low`` and ``high``, by
    default twice what the scarcest domain needs.  Where the bounds or the posteriors forbid
    the targets, the totals come as near as they allow; :func:`reached_shares` tells how near.
    """
    domains = sorted(targets)
    docs = stored(domain_posteriors(docs, labelled, domains), "posteriors")
    cells = stored(docs.groupBy("_posterior").agg(F.sum("_tokens").alias("_tokens")), "posterior-cells").coalesce(1)
    steps: list[list[float]] = []
    held: list[float] = []
    wanted: list[float] = []
    while len(steps) < MAX_STEPS:
        part = F.col("_tokens") * _rate(steps, low, high) / LEVELS
        row = cells.agg(*[F.sum(part * F.get("_posterior", F.lit(i))) for i in range(len(domains))]).first()
        totals = [x or 0.0 for x in row]
        if not steps:
            held = [max(x, 1.0) for x in totals]
            shares = [targets[d] / sum(targets.values()) for d in domains]
            budget = max(x / share for x, share in zip(totals, shares, strict=True) if share)
            wanted = [budget * share for share in shares]
            high = high or 2 * max(1.0, *[y / h for y, h in zip(wanted, held, strict=True)])
        step = [(x - y) / h for x, y, h in zip(totals, wanted, held, strict=True)]
        if steps and max(abs(x - y) for x, y in zip(step, steps[-1], strict=True)) < tolerance / 10 or max(map(abs, step)) < tolerance:
            break
        steps.append(step)
    return docs.withColumn("_rate", _rate(steps, low, high))


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], seed: int = 17, **bounds: float) -> DataFrame:
    """``docs`` with each row repeated by its rate, fractions settled by a seeded hash.

    The columns are those of ``docs``.  With ``low=1`` every row stays at least once.
    """
    rows, named = set_aside(docs, "doc_id", "text")
    rated = fitted_rates(rows, labelled, targets, **bounds)
    rated = rated.where(copies(seed) > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies(seed))))
    return rated.select(*named)


def reached_shares(rated: DataFrame, targets: dict[str, float]) -> dict[str, float]:
    """The share of the tokens that each domain has at the rates of :func:`fitted_rates`."""
    tokens = F.col("_tokens") * F.col("_rate")
    found = rated.agg(*[F.sum(tokens * F.get("_posterior", F.lit(i))) for i in range(len(targets))]).first()
    total = sum(x or 0.0 for x in found)
    return {domain: (x or 0.0) / total if total else 0.0 for domain, x in zip(sorted(targets), found, strict=True)}


def copies(seed: int) -> Column:
    """How often a row with a ``_rate`` appears in the mixture."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return F.floor(F.col("_rate") + draw).cast("int")
