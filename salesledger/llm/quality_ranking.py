"""Scores text quality by a Bradley-Terry model learned from preference pairs.

Every good labelled document is preferred to every bad one.  The model gives a document the
sum of its features' weights, and the probability that it is preferred to another is the
logistic function of the difference.  Features are ratios of the text metrics, each cut into
ranges at its own quantiles, so a weight can rise and fall along a ratio.  The cut between
good and bad is the quantile of the labelled scores that separates the labels best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.llm.storage import stored
from salesledger.llm.text_metrics import METRICS, with_metrics

#: Labelled rows that the model is fitted on at most, taken by a hash of their id.
MAX_LABELLED = 50_000
#: Preference pairs drawn from them.
PAIRS = 60_000
#: A score of at least this much predicts a good text.
CUT = 0.7


def features(metrics: dict[str, np.ndarray]) -> np.ndarray:
    """The ratios that describe a text, one row for each text."""
    m = {name: metrics[name].astype(np.float64) for name in METRICS}
    words, characters = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1)
    return np.stack(
        [
            m["n_symbols"] / words,
            m["n_marks"] / words,
            m["n_upper"] / characters,
            m["n_digits"] / characters,
            m["n_dup_lines"] / np.maximum(m["n_lines"], 1),
            m["n_repeat_words"] / words,
            m["n_long_words"] / words,
            m["n_distinct_words"] / np.sqrt(words),
            m["word_chars"] / words,
            words,
        ],
        axis=1,
    )


class PairwiseRanking:
    """Weights of feature ranges, fitted on differences between preferred and other rows."""

    def __init__(self, x: np.ndarray, label: np.ndarray, seed: int = 17) -> None:
        shares = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98])
        self.edges = np.quantile(x, shares, axis=0).T if len(x) else np.zeros((x.shape[1], len(shares)))
        self.weights = np.zeros(x.shape[1] * (len(shares) + 1))
        self.cut = 0.0
        good, bad = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
        if not len(good) or not len(bad):
            return
        ranges, draw = self._ranges(x), np.random.default_rng(seed)
        difference = ranges[draw.choice(good, PAIRS)] - ranges[draw.choice(bad, PAIRS)]
        for _ in range(12):  # Newton steps on the logistic loss of the differences
            p = 1 / (1 + np.exp(-difference @ self.weights))
            slope = difference.T @ (1 - p) / PAIRS - 1e-3 * self.weights
            curve = (difference * (p * (1 - p))[:, None]).T @ difference / PAIRS + 1e-3 * np.eye(len(self.weights))
            self.weights += np.linalg.solve(curve, slope)
        worth = ranges @ self.weights
        cuts = np.unique(np.quantile(worth, np.linspace(0, 1, 201)))
        balance = [np.mean(worth[good] >= cut) + np.mean(worth[bad] < cut) for cut in cuts]
        best = np.flatnonzero(np.isclose(balance, max(balance)))
        self.cut = float((cuts[best[0]] + cuts[best[-1]]) / 2)

    def _ranges(self, x: np.ndarray) -> np.ndarray:
        width = self.edges.shape[1] + 1
        found = np.zeros((len(x), len(self.edges) * width))
        for i, edges in enumerate(self.edges):
            found[np.arange(len(x)), i * width + np.searchsorted(edges, x[:, i])] = 1
        return found

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; the chosen quantile of the labelled scores becomes :data:`CUT`."""
        worth = self._ranges(x) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(worth, -50, 50)) * (1 - CUT) / CUT)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every row of ``docs``, from its text alone.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad) of the rows to learn from;
    rows with a null in either are left out.  Without labels of both kinds all scores are
    equal.  Null texts count as empty; every row comes back once.
    """
    measured = stored(with_metrics(docs, "doc_id"), "text-metrics")
    known = labels.where("quality is not null").select("doc_id", "quality").distinct()
    sample = measured.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), *METRICS, "quality").limit(MAX_LABELLED).toPandas()
    model = PairwiseRanking(features({name: sample[name].to_numpy() for name in METRICS}), sample["quality"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({name: batch[name].to_numpy() for name in METRICS})
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(x))], names=["doc_id", "score"])

    return measured.mapInArrow(run, docs.select("doc_id").schema.add("score", "double"))
