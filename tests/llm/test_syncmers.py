"""Syncmer fingerprints against a plain restatement, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from salesledger.llm.syncmers import KEPT, RUN, anchors, fingerprint, likeness, shared_passages, written

PIECES = re.compile(r"[^\x20\x09-\x0D]{1,6}")


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows(spark):
    texts = [None, "", " \t\n", "one", "one two three", "a b c d e", "a b c d e f", "字" * 40, "x" * 90_000, "same " * 500]
    texts += [prose(i, 80) for i in range(20)] + [prose(3, 80)]
    # A further column whose name the operator also uses.
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, hash long")


def test_an_anchor_has_its_smallest_pair_at_an_edge(spark, rows):
    hashed = {}

    def wanted(text: str) -> list[int]:
        pieces = PIECES.findall(text or "")
        if len(pieces) <= RUN:
            return [0] if pieces else []
        pairs = [hashed[pair] for pair in zip(pieces, pieces[1:], strict=False)]
        width = RUN - 1
        return [i for i in range(len(pieces) - RUN + 1) if min(pairs[i : i + width]) in (pairs[i], pairs[i + width - 1])]

    found = rows.select("text", anchors(F.col("text")).alias("anchors")).collect()
    pairs = {pair for r in found for p in [PIECES.findall(r.text or "")] for pair in zip(p, p[1:], strict=False)}
    table = spark.createDataFrame(sorted(pairs), "a string, b string")
    hashed |= {(r.a, r.b): r.h for r in table.withColumn("h", F.xxhash64(F.xxhash64("a"), F.xxhash64("b"))).collect()}
    for r in found:
        assert [x["at"] for x in r.anchors] == wanted(r.text)


def test_likeness_is_the_share_of_common_anchors(rows):
    pairs = rows.alias("l").join(rows.alias("r"), F.expr("l.doc_id <= r.doc_id"))
    marks = [fingerprint(F.col(f"{side}.text")) for side in "lr"]
    sets = [F.array_distinct(anchors(F.col(f"{side}.text"))["hash"]).alias(side) for side in "lr"]
    for r in pairs.select("l.doc_id", F.col("r.doc_id").alias("other"), likeness(*marks).alias("near"), *sets).collect():
        a, b = set(r.l), set(r.r)
        if len(a | b) <= KEPT:
            assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert 0 <= r.near <= 1 and (r.doc_id != r.other or r.near == 1)


def test_equal_texts_have_equal_fingerprints(rows):
    found = {r.doc_id: r.mark for r in rows.select("doc_id", written(fingerprint(F.col("text"))).alias("mark")).collect()}
    assert found[13] == found[30] and len(set(found.values())) == 31 - 1 - 2
    assert found[0] == found[1] == found[2] == "" and all(len(mark) <= 16 * KEPT for mark in found.values())


def test_passages_are_found_where_they_stand(spark):
    passage = prose(90, 60)
    pairs = [(1, prose(1, 40) + " " + passage, passage + " " + prose(2, 30)), (2, prose(5, 50), prose(6, 50)), (3, None, passage), (None, passage, passage)]
    found = shared_passages(spark.createDataFrame(pairs, "pair long, a string, b string")).collect()
    assert {r.pair for r in found} == {1}
    best = max(found, key=lambda r: r.anchors)
    before, whole = len(PIECES.findall(prose(1, 40))), len(PIECES.findall(passage))
    assert best.start_a - best.start_b == before
    assert best.start_b <= 5 and whole - 10 <= best.pieces <= whole


def test_an_empty_table_gives_an_empty_result(spark):
    none = spark.createDataFrame([], "pair long, a string, b string")
    assert shared_passages(none).count() == 0 and none.select(fingerprint(F.col("a"))).count() == 0
