"""Groups near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is its set of word shingles.  Two random permutations give the whole MinHash
signature: the first scatters the shingles over a ring, the second is read at the ring
position shifted by one more step for every coordinate.  Coordinates are taken in bands,
and documents that agree in a band meet in a bucket.

Buckets only propose; sets decide.  Copies with equal sets are collapsed first, so a text
repeated a million times is one member.  Then, in linear work, every member of a bucket is
compared with the bucket's smallest id.  Only buckets whose members are still in different
groups afterwards are compared in full, in blocks of bounded size, inside tasks that return
no more than the links that join groups.  No bucket is capped or skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.membership import rows_with, rows_without, set_aside
from salesledger.llm.storage import bound_batches, stored
from salesledger.llm.wordhash import mix, shingle_sets, text_slices, word_bounds, word_hashes

#: Bands and coordinates in each: at similarity 0.75 a pair misses every band twice in a million.
BANDS, ROWS = 48, 5
#: Members and bytes of text that one side of a comparison inside a task is meant to hold.
BLOCK, BLOCK_BYTES = 256, 16 << 20


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(texts):
        starts, ends, first = word_bounds(data, offsets)
        yield from shingle_sets(word_hashes(data, starts, ends), first, width)


def circulant_signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The smallest value of the shifted second permutation over a set, for every shift."""
    place = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    shift = (np.arange(size, dtype=np.uint32) * np.uint32(0x9E3779B1))[:, None]
    smallest = np.full(size, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(place), 4096):
        x = place[None, start : start + 4096] + shift
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(smallest, x.min(axis=1), out=smallest)
    return smallest


def _signed(width: int):
    """For Arrow batches of (doc_id, text): text and set size, 128-bit digest of the set, hash of each band."""
    odd = np.arange(1, 2 * ROWS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for found in _sets(batch["text"], width):
                sizes.append(len(found))
                digests.append((np.bitwise_xor.reduce(mix(found)), np.sum(mix(found ^ odd[0]), dtype=np.uint64)))
                if len(found):
                    signature = circulant_signature(found).reshape(BANDS, ROWS).astype(np.uint64)
                    bands.append(mix((signature * odd).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)))
                else:
                    bands.append(np.zeros(0, dtype=np.uint64))
            digest = np.array(digests, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *bands]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(digest[:, 0]),
                    pa.array(digest[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                names=["doc_id", "n_bytes", "n_shingles", "set_a", "set_b", "bands"],
            )

    return sign


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set."""
    values = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    _, column, rows = np.unique(values, return_inverse=True, return_counts=True)
    shared = rows[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        held = np.zeros((len(left) + len(right), 4096), dtype=np.float32)
        held[owner[part], column[part] - start] = 1
        total += held[: len(left)] @ held[len(left) :].T
    return total


def _links(width: int, percent: int):
    """For left and right members: the labels of groups that a link between two members joins."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        groups = table["label"].to_numpy()
        side = table["side"].to_numpy()
        sets = list(_sets(pa.concat_arrays(table["text"].chunks), width))
        left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        sizes = np.array([len(x) for x in sets], dtype=np.int64)
        both = overlaps([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
        union = sizes[left][:, None] + sizes[right][None, :] - both
        near = (100 * both >= percent * union) & (groups[left][:, None] != groups[right][None, :])
        group = {g: g for g in np.unique(groups).tolist()}

        def root(g: int) -> int:
            while group[g] != g:
                g = group[g]
            return g

        found = []
        for i, j in zip(*np.nonzero(near), strict=True):
            ends = int(groups[left[i]]), int(groups[right[j]])
            a, b = map(root, ends)
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append(ends)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return link


def _blocks(members: str, volume: str) -> Column:
    """Number of blocks for so many members with so many bytes of text."""
    return F.ceil(F.greatest(F.col(members) / BLOCK, F.col(volume) / BLOCK_BYTES)).cast("int")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths; ``component_id`` is the smallest ``doc_id`` reachable over links
    and ``kept`` marks that document.  A text of fewer than ``width`` words is one shingle.
    Null texts and texts without words have no shingles and are linked with nothing.  Rows
    with equal ``doc_id`` are one document whose texts all count; a row with a null
    ``doc_id`` is linked with nothing and kept.  An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_bytes long, n_shingles long, set_a long, set_b long, bands array<long>"
    signed = stored(docs.mapInArrow(_signed(width), schema), "signatures")
    found = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = found.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    firsts = found.join(sets.select("set_a", "set_b", F.col("first").alias("doc_id")), ["set_a", "set_b", "doc_id"], "left_semi")
    # One shuffle serves the counting of the buckets and the join with them.
    banded = firsts.select("doc_id", "n_bytes", F.explode("bands").alias("bucket")).repartition("bucket")
    buckets = banded.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("n_bytes").alias("volume"),
        F.min("doc_id").alias("center"),
        F.sum(F.xxhash64("doc_id") % (1 << 40)).alias("members"),
    )
    # Bands that gather the same members are one bucket.
    buckets = buckets.where("n > 1").groupBy("n", "volume", "center", "members").agg(F.min("bucket").alias("bucket"))
    members = stored(banded.join(buckets, "bucket").select("doc_id", "n_bytes", "bucket", "n", "volume", "center"), "buckets")
    texts = stored(rows_with(docs, members.select("doc_id").distinct(), "doc_id"), "members")

    def compared(blocks: DataFrame) -> DataFrame:
        rows = blocks.join(texts, "doc_id")
        keys = [c for c in blocks.columns if c not in ("doc_id", "label", "side")]
        return rows.groupBy(*keys).applyInArrow(_links(width, percent), "a long, b long")

    salt = F.pmod(F.xxhash64("doc_id"), _blocks("star", "star_volume")).cast("long")
    stars = members.where("doc_id != center").select("doc_id", "n_bytes", "center").distinct()
    sizes = stars.groupBy("center").agg(F.count(F.lit(1)).alias("star"), F.sum("n_bytes").alias("star_volume"))
    stars = stars.join(sizes, "center").withColumn("salt", salt)
    centers = stars.select("center", "salt").distinct().select(F.col("center").alias("doc_id"), "center", "salt", F.lit(1).alias("side"))
    stars = stars.select("doc_id", "center", "salt", F.lit(2).alias("side")).unionByName(centers)
    labels = linked_labels(stored(compared(stars.withColumn("label", F.col("doc_id"))), "links"))

    # Buckets that still hold several groups: every pair of blocks, each in a task of its own.
    told = members.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    open_buckets = told.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    told = told.join(open_buckets.select("bucket"), "bucket", "left_semi").where("n > 2")
    blocks = _blocks("n", "volume")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    told = told.select("doc_id", "label", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    told = told.select(
        "doc_id",
        "label",
        "bucket",
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
    )
    more = stored(compared(told), "links")
    groups = sets.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "set_a", "set_b", F.coalesce("label", "first").alias("component_id")
    )
    if not more.isEmpty():
        # These links join whole groups, so only the groups' labels are followed again.
        merged = linked_labels(more).select(F.col("doc_id").alias("component_id"), "label")
        groups = groups.join(merged, "component_id", "left").select(
            "set_a", "set_b", F.coalesce("label", "component_id").alias("component_id")
        )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(groups, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, and all rows that are in none, with their columns.

    Every row is a document of its own, whether or not its ``doc_id`` is null or repeated.  Of
    rows repeated with the same id and text one stays.
    """
    rows, named = set_aside(docs, "doc_id", "text")
    keyed = rows.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = stored(near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text")), "groups")
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_key"))
    kept = groups.where("kept").groupBy(F.col("doc_id").alias("_key")).agg(F.count(F.lit(1)).alias("n"))
    repeated = stored(kept.where("n > 1").select("_key"), "repeated")
    if not repeated.isEmpty():
        single = rows_with(keyed, repeated, "_key").dropDuplicates(["_key"])
        dropped = dropped.unionByName(repeated)
        return rows_without(keyed, stored(dropped, "duplicates"), "_key").unionByName(single).select(*named)
    return rows_without(keyed, stored(dropped, "duplicates"), "_key").select(*named)


def linked_labels(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``label``, the smallest id reachable over ``links`` (``a``, ``b``), for every linked id.

    In each round an id takes the smallest label among its neighbours and its own, then the
    label of that label, so long chains shrink by halves.  Rounds end when no label changes.
    """
    ways = [F.struct(F.col(x).alias("doc_id"), F.col(y).alias("other")) for x in "ab" for y in "ab"]
    ways = stored(links.select(F.explode(F.array(*ways)).alias("way")).select("way.*").distinct(), "ways")
    labels = ways.where("doc_id = other").select("doc_id", F.col("doc_id").alias("label"))
    while True:
        near = ways.join(labels.select(F.col("doc_id").alias("other"), "label"), "other")
        own = F.max(F.when(F.col("doc_id") == F.col("other"), F.col("label")))
        near = stored(near.groupBy("doc_id").agg(F.min("label").alias("label"), own.alias("previous")), "near-labels")
        parents = near.select(F.col("doc_id").alias("label"), F.col("label").alias("parent"))
        labels = stored(near.join(parents, "label").select("doc_id", F.col("parent").alias("label"), "previous"), "labels")
        if labels.where("label != previous").isEmpty():
            return labels.select("doc_id", "label")
