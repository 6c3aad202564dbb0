"""Hard negatives against a comparison with every row, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesledger.llm import hard_negatives as hn

SCHEMA = "id long, label int, vector array<float>, leaf string"


def brute(rows: list[tuple], is_anchor) -> set[tuple]:
    """All rows in order of score for each anchor, cut as the operator promises."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    usable = [r for r in usable if len(r[2]) == 8]
    found = set()
    for a, label, v in usable:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other) for i, other, w in usable if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            found |= {(a, p, k, n, -score, -other) for k, (other, n, _) in enumerate(fits, start=1)}
    return found


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    draw = np.random.default_rng(8)
    centers = draw.normal(size=(12, 8))
    made = centers[draw.integers(0, 12, 1500)] + 0.3 * draw.normal(size=(1500, 8))
    made[600:1100] = made[600]  # one vector that a third of the rows share
    made /= np.linalg.norm(made, axis=1)[:, None]
    rows = [(i, i % 4, made[i].astype(np.float32).tolist(), "x") for i in range(1500)]
    broken = [[None, *[0.1] * 7], [float("nan")] * 8, [float("inf"), *[0.1] * 7], [0.5] * 3, [], None]
    rows += [(2000 + 50 * k, 1, v, None) for k, v in enumerate(broken)] + [(None, 1, [0.1] * 8, None), (3000, None, [0.1] * 8, None)]
    return [*rows, (3050, 9, [0.3] * 8, None), (3100, 2, [0.0] * 8, None)]  # the only row of its label; a zero vector


@pytest.mark.parametrize("block", [7, 10_000])
def test_equals_a_comparison_with_every_row(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    rows = spark.createDataFrame(vectors, SCHEMA).repartition(5)
    found = hn.hard_negatives(rows, F.col("id") % 50 == 0).collect()
    expected = brute(vectors, lambda i: i % 50 == 0)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_subtrees_beyond_the_ring_are_passed_over():
    draw = np.random.default_rng(2)
    centers = 300 * draw.normal(size=(30, 8))
    rows = np.floor(centers[draw.integers(0, 30, 4000)] + 5 * draw.normal(size=(4000, 8)))
    tree = hn.SplitTree(rows[:2000])
    leaf, anchors = tree.placed(rows), rows[:50]
    scores = anchors @ rows.T
    low, high = np.quantile(scores, 0.98, axis=1), np.full(50, np.inf)
    reached = tree.reached(anchors, low, high)
    for k in range(50):
        assert reached[k, np.unique(leaf[scores[k] >= low[k]])].all()
    assert reached.mean() < 0.6


def test_an_empty_table_gives_an_empty_result(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 2 == 0).count() == 0
