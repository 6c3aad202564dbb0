"""Rejects badly written documents by rules whose cutoffs are certified on labelled rows.

Rules compare ratios (symbols per word, upper-case letters, repeated lines and the like)
with cutoffs.  Levels run from lenient to strict and set all cutoffs at once.  For every
stratum, here the language, a level is certified when the exact binomial test on the good
labelled documents shows that it rejects at most ``risk`` of them.  Levels are tested in
order and testing ends at the first that fails, and the error is shared out between the
strata, so all certified levels hold together with the stated confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The cutoff of each ratio at level scale 1.
CUTOFFS = {"symbols": 0.1, "upper": 0.2, "marks": 0.1, "dup_lines": 0.2, "repeats": 0.1, "long_words": 0.1}
#: Multiples of the cutoffs, from lenient to strict.
LEVELS = (8.0, 4.0, 3.0, 2.0, 1.5, 1.0)


def ratios() -> dict[str, Column]:
    """The ratios that rules look at, from the text metrics; 0 for an empty text."""

    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))

    return {
        "symbols": per("n_symbols", "n_words"),
        "upper": per("n_upper", "word_chars"),
        "marks": per("n_marks", "n_words"),
        "dup_lines": per("n_dup_lines", "n_lines"),
        "repeats": per("n_repeat_words", "n_words"),
        "long_words": per("n_long_words", "n_words"),
    }


def severity() -> Column:
    """The largest level scale at which a rule still rejects the row."""
    return F.greatest(*[ratio / CUTOFFS[name] for name, ratio in ratios().items()])


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` of ``n`` independent events of probability ``p``."""
    if k >= n:
        return 1.0
    top = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    total = term = 1.0
    i = k
    while i > 0 and (i > n * p or term > 1e-17 * total):
        term *= i / (n - i + 1) * (1 - p) / p
        total += term
        i -= 1
    return min(1.0, math.exp(top + math.log(total)))


def certified_levels(labelled: DataFrame, risk: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """For every ``stratum``, the strictest certified ``level``, with its good rows ``n_good``.

    ``labelled`` has ``stratum``, ``quality`` and ``severity``.  A stratum with too few good
    rows to certify any level gets a null level: its rules reject nothing.
    """
    good = labelled.where("quality = 1")
    counts = good.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n_good"),
        F.array(*[F.count_if(F.col("severity") > level) for level in LEVELS]).alias("rejected"),
    )
    strata = counts.select(F.count(F.lit(1)).alias("strata"))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                level = None
                for at, k in zip(LEVELS, row["rejected"], strict=True):
                    if binomial_tail(k, row["n_good"], risk) > (1 - confidence) / row["strata"]:
                        break
                    level = at
                found.append({"stratum": row["stratum"], "n_good": row["n_good"], "level": level})
            yield pa.RecordBatch.from_pylist(
                found, schema=pa.schema([("stratum", pa.string()), ("n_good", pa.int64()), ("level", pa.float64())])
            )

    return counts.join(strata).mapInArrow(test, "stratum string, n_good long, level double")


def apply_rules(measured: DataFrame, levels: DataFrame) -> DataFrame:
    """Adds ``level`` and ``rules_kept`` to rows with ``stratum`` and the text metrics."""
    rows = measured.join(levels.select("stratum", "level"), "stratum", "left")
    return rows.withColumn("rules_kept", F.coalesce(severity() <= F.col("level"), F.lit(True)))
