"""Fingerprints of texts from closed syncmers, and the passages that two texts share.

A text is read as pieces of words.  A run of :data:`RUN` pieces is an anchor when the
smallest hash among the pairs of neighbours inside it lies at one of its edges.  Nothing
around a run decides on it, so equal passages have the same anchors wherever they stand,
and one begins in every few pieces.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A piece is up to so many characters of a word, which also divides scripts without spaces.
PIECE = 6
#: Pieces in an anchor.
RUN = 5
#: Anchors that a fingerprint keeps: those with the smallest hashes.
KEPT = 64


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not again for each element inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _anchors(text: Column, made: Callable[[Column, Column], Column]) -> Column:
    """``made(hash, at)`` for every anchor of a text, in order; ``at`` is the number of pieces before it."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\x20\x09-\x0D]{{1,{PIECE}}}"), F.lit(0))

    def found(hashes: Column, pairs: Column) -> Column:
        def anchor(_: Column, i: Column) -> Column:
            edges = F.least(F.get(pairs, i), F.get(pairs, i + RUN - 2))
            inner = F.least(*[F.get(pairs, i + k) for k in range(1, RUN - 2)])
            closed = (i + RUN <= F.size(hashes)) & (edges <= inner)
            own = F.xxhash64(*[F.get(hashes, i + k) for k in range(RUN)])
            return F.when(closed | ((i == 0) & (F.size(hashes) <= RUN)), made(own, i))

        return F.filter(F.transform(hashes, anchor), lambda x: x.isNotNull())

    def paired(hashes: Column) -> Column:
        return F.transform(hashes, lambda own, i: F.xxhash64(own, F.get(hashes, i + 1)))

    return _bound(
        F.transform(pieces, lambda piece: F.xxhash64(piece)),
        lambda hashes: _bound(paired(hashes), lambda pairs: found(hashes, pairs)),
    )


def anchors(text: Column) -> Column:
    """The anchors of a text in order, as structs of ``hash`` and ``at``, the pieces before it.

    A text of fewer than ``RUN`` pieces is one anchor; one that is null or has no words has none.
    """
    return _anchors(text, lambda own, i: F.struct(own.alias("hash"), i.alias("at")))


def fingerprint(text: Column) -> Column:
    """The smallest anchor hashes of a whole text, at most ``KEPT``, in ascending order."""
    return F.slice(F.sort_array(F.array_distinct(_anchors(text, lambda own, _: own))), 1, KEPT)


def written(hashes: Column) -> Column:
    """A fingerprint as text: sixteen hexadecimal digits for each anchor."""
    return F.array_join(F.transform(hashes, lambda own: F.lpad(F.hex(own), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of anchors that two texts have in common, estimated from their fingerprints.

    It is exact while the texts have at most ``KEPT`` different anchors between them.  Two
    texts without words are alike.
    """

    def shared(smallest: Column) -> Column:
        both = F.size(F.array_intersect(smallest, F.array_intersect(a, b)))
        return F.when(F.size(smallest) > 0, both / F.size(smallest)).otherwise(F.lit(1.0))

    return _bound(F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT), shared)


def shared_passages(pairs: DataFrame) -> DataFrame:
    """The stretches that two texts have in common, found by matching the places of their anchors.

    ``pairs`` has ``pair``, a key that tells its rows apart, and the texts ``a`` and ``b``.
    Anchors that each text has once are matched; those at the same distance from each other
    in both belong to one passage.  Returns ``pair``, ``start_a`` and ``start_b`` (pieces
    before the passage), ``pieces`` (its length) and ``anchors``, how many support it.  A null
    text shares nothing, and neither do rows with a null ``pair``.
    """
    sides = [pairs.select("pair", F.lit(side).alias("side"), F.explode(anchors(F.col(side))).alias("anchor")) for side in "ab"]
    at = {side: F.when(F.col("side") == side, F.col("anchor.at")) for side in "ab"}
    matched = (
        sides[0]
        .unionByName(sides[1])
        .where(F.col("pair").isNotNull())
        .groupBy("pair", "anchor.hash")
        .agg(F.max(at["a"]).alias("a"), F.max(at["b"]).alias("b"), F.count(at["a"]).alias("in_a"), F.count(at["b"]).alias("in_b"))
        .where("in_a = 1 and in_b = 1")
    )
    return matched.groupBy("pair", (F.col("b") - F.col("a")).alias("shift")).agg(
        F.min("a").alias("start_a"),
        F.min("b").alias("start_b"),
        (F.max("a") - F.min("a") + RUN).alias("pieces"),
        F.count(F.lit(1)).alias("anchors"),
    ).drop("shift")
