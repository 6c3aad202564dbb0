"""Hard negatives: for an anchor and a positive, the most similar vectors of other labels.

The vectors are searched through a tree whose nodes have several split points each; a vector
belongs to the subtree of the nearest one, so hyperplanes divide them.  A node also stores,
for every split point and every subtree, the range of distances between them.  A search asks
for scores within a window, which is a ring around the anchor.  A subtree is passed over
when its range from any split point cannot meet the ring.  All others are read down to their
leaves, so results are exact.

The tree is fitted on a bounded sample, but its ranges and leaves cover every row.  Anchors
reach the tasks in blocks of bounded size, each block with one pass over the leaves it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.llm.storage import shared_path, stored

#: Rows that the tree is fitted on at most, taken by a hash of their id.
SAMPLE = 20_000
#: Split points of a node, levels of nodes, and sampled rows that a node needs.
FAN, LEVELS, SPLIT_ROWS = 8, 3, 64
#: Anchors searched for in one pass, and those compared with a batch of rows at once.
BLOCK, COMPARED = 10_000, 256
#: Hits that a task holds before it keeps the best of each search.
HELD = 1_000_000


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and of ``b``."""
    return np.sum(a * a, axis=1)[:, None] + np.sum(b * b, axis=1) - 2 * (a @ b.T)


class SplitTree:
    """Split points and the ranges of distances from them to the subtrees beside them."""

    def __init__(self, sample: np.ndarray) -> None:
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node's number, or ~leaf
        self.leaves = 0
        self.root = self._grow(sample, 0)
        #: Least and largest squared distance of each subtree from each split point, and from 0.
        shape = (len(self.points), FAN + 1, FAN)
        self.least, self.largest = np.full(shape, np.inf), np.full(shape, -np.inf)

    def _grow(self, rows: np.ndarray, level: int) -> int:
        if level < LEVELS and len(rows) >= SPLIT_ROWS:
            # Points far from each other, chosen one by one among the first few rows.
            few = rows[: 8 * FAN]
            points, away = few[:1], _squares(few, few[:1])[:, 0]
            while len(points) < FAN and away.max() > 0:
                points = np.concatenate([points, few[away.argmax()][None]])
                away = np.minimum(away, _squares(few, points[-1:])[:, 0])
            if len(points) > 1:
                node, nearest = len(self.points), _squares(rows, points).argmin(axis=1)
                self.points.append(points)
                self.children.append([])
                self.children[node] = [self._grow(rows[nearest == j], level + 1) for j in range(len(points))]
                return node
        self.leaves += 1
        return ~(self.leaves - 1)

    def placed(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row; the ranges are widened to include them."""
        leaf, open_nodes = np.zeros(len(rows), dtype=np.int32), [(self.root, np.arange(len(rows)))]
        while open_nodes:
            node, own = open_nodes.pop()
            if node < 0:
                leaf[own] = ~node
                continue
            away = _squares(rows[own], self.points[node])
            nearest = away.argmin(axis=1)
            away = np.column_stack([away, np.sum(rows[own] ** 2, axis=1)])
            for j, child in enumerate(self.children[node]):
                inside = nearest == j
                if inside.any():
                    at = [*range(len(self.points[node])), FAN]
                    self.least[node, at, j] = np.minimum(self.least[node, at, j], away[inside].min(axis=0))
                    self.largest[node, at, j] = np.maximum(self.largest[node, at, j], away[inside].max(axis=0))
                    open_nodes.append((child, own[inside]))
        return leaf

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For every anchor the leaves that can hold a row whose score is from ``low`` to ``high``."""
        found, open_nodes = np.zeros((len(anchors), self.leaves), dtype=bool), [(self.root, np.arange(len(anchors)))]
        size = np.sum(anchors**2, axis=1)
        while open_nodes:
            node, own = open_nodes.pop()
            if node < 0:
                found[own, ~node] = True
                continue
            n = len(self.points[node])
            away = np.sqrt(np.maximum(_squares(anchors[own], self.points[node]), 0))
            for j, child in enumerate(self.children[node]):
                if self.least[node, FAN, j] == np.inf:
                    continue
                # The ring in which rows of this subtree have such scores.
                inner = np.sqrt(np.maximum(size[own] + self.least[node, FAN, j] - 2 * high[own], 0))[:, None]
                outer = np.sqrt(np.maximum(size[own] + self.largest[node, FAN, j] - 2 * low[own], 0))[:, None]
                least, largest = (np.sqrt(np.maximum(x[node, :n, j], 0)) for x in (self.least, self.largest))
                slack = 1e-6 * (1 + largest)
                meets = (away - outer <= largest + slack) & (away + outer >= least - slack) & (inner - away <= largest + slack)
                meets = meets.all(axis=1)
                if meets.any():
                    open_nodes.append((child, own[meets]))
        return found


class Asked(NamedTuple):
    """A block of anchors with the windows of scores that each searches."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # anchors x windows
    high: np.ndarray
    reached: np.ndarray  # anchors x leaves


def _matrix(lists: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))


def _first(hits: list[np.ndarray], count: int) -> np.ndarray:
    """Of hits (anchor, window, score, row id) the ``count`` best of every anchor and window."""
    found = np.concatenate([np.zeros((4, 0), dtype=np.int64), *hits], axis=1)
    found = found[:, np.lexsort((found[3], -found[2], found[1], found[0]))]
    start = np.ones(found.shape[1], dtype=bool)
    start[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    first = np.flatnonzero(start)
    return found[:, np.arange(found.shape[1]) - np.repeat(first, np.diff(np.append(first, found.shape[1]))) < count]


def _compared(batch: pa.RecordBatch, asked: Asked, same_label: bool, count: int) -> Iterator[np.ndarray]:
    """The hits of every anchor among the rows of a batch, leaf by leaf; the ``count`` best are among them."""
    leaves = batch["leaf"].to_numpy()
    for leaf in np.unique(leaves):
        anchors = np.flatnonzero(asked.reached[:, leaf])
        if not len(anchors):
            continue
        own = batch.filter(pa.array(leaves == leaf))
        ids, labels, rows = own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"])
        for at in np.split(anchors, range(COMPARED, len(anchors), COMPARED)):
            scores = asked.vectors[at] @ rows.T
            fits = ((asked.labels[at][:, None] == labels) == same_label) & (asked.ids[at][:, None] != ids)
            for window in range(asked.low.shape[1]):
                inside = fits & (scores >= asked.low[at, window, None]) & (scores <= asked.high[at, window, None])
                if len(own) > count:
                    told = np.where(inside, scores, -np.inf)
                    inside &= scores >= np.partition(told, -count, axis=1)[:, -count, None]
                anchor, row = np.nonzero(inside)
                if len(anchor):
                    yield np.stack([asked.ids[at[anchor]], np.full(len(row), window), scores[anchor, row].astype(np.int64), ids[row]])


def _hits(index: DataFrame, tree: SplitTree, asked: DataFrame, same_label: bool, count: int, at_home: bool) -> DataFrame:
    """The ``count`` best rows of every window in all leaves, or only in each anchor's own."""
    spark, path = index.sparkSession, shared_path(index, "hits")
    blocks = max(1, -(-asked.count() // BLOCK))
    schema = "anchor long, window long, score long, id long"
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        vectors, low, high = (_matrix(rows[name]) for name in ("vector", "low", "high"))
        if at_home:
            reached = rows["leaf"].to_numpy()[:, None] == np.arange(tree.leaves)
        else:
            reached = tree.reached(vectors, low.min(axis=1), high.max(axis=1))
        sent = spark.sparkContext.broadcast(Asked(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors, low, high, reached))

        def run(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            hits: list[np.ndarray] = []
            for batch in batches:
                for found in _compared(batch, sent.value, same_label, count):
                    hits.append(found)
                    if sum(x.shape[1] for x in hits) > HELD:
                        hits = [_first(hits, count)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _first(hits, count))), names=["anchor", "window", "score", "id"])

        leaves = np.flatnonzero(reached.any(axis=0)).tolist()
        index.where(F.col("leaf").isin(leaves)).mapInArrow(run, schema).write.mode("append").parquet(path)
        sent.destroy()
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    ranked = spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count)


def _searched(index: DataFrame, tree: SplitTree, asked: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``anchor``, ``window``, ``rank``, ``score`` and ``id`` of the ``count`` best rows in every window.

    ``asked`` has rows of the index with the arrays ``low`` and ``high``.  The hits in an
    anchor's own leaf tell how good those in the others must be at least.
    """
    near = _hits(index, tree, asked, same_label, count, at_home=True).where(F.col("rank") == count)
    near = near.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("near"))
    raised = F.transform("low", lambda low, i: F.greatest(low, F.try_element_at("near", i.cast("long")).cast("double")))
    told = asked.join(near, "id", "left").withColumn("low", F.when(F.col("near").isNull(), F.col("low")).otherwise(raised))
    return _hits(index, tree, stored(told.drop("near"), "raised"), same_label, count, at_home=False)


def vector_index(rows: DataFrame, scale: int = 256) -> tuple[DataFrame, SplitTree]:
    """Every usable row of ``rows`` with its leaf, and the tree.

    ``rows`` has ``id``, ``label`` and ``vector``.  Components become ``floor(scale * x)``, so
    that scores are whole numbers and exact below 2**53.  Rows with a null, with a component
    that is null or not finite, or with another length than most vectors take no part.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector")
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & usable)
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.where(F.size("vector") == length).select("id", "label", whole.alias("vector"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    tree = SplitTree(_matrix(sample["vector"]))
    sent = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(sent.value.placed(_matrix(batch["vector"]))))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SplitTree.__new__(SplitTree)
        own.__dict__ |= sent.value.__dict__ | {"least": sent.value.least.copy(), "largest": sent.value.largest.copy()}
        for batch in batches:
            own.placed(_matrix(batch["vector"]))
        cells = np.flatnonzero(np.isfinite(own.least))
        found = [cells, own.least.reshape(-1)[cells], own.largest.reshape(-1)[cells]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["cell", "least", "largest"])

    placed = rows.mapInArrow(place, "id long, label long, vector array<long>, leaf int")
    index = stored(placed.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id"), "vector-index")
    cells = index.select("vector").mapInArrow(measure, "cell long, least double, largest double")
    # One row for each pair of a split point and a subtree.
    ranges = cells.groupBy("cell").agg(F.min("least").alias("least"), F.max("largest").alias("largest")).toArrow()
    tree.least.reshape(-1)[ranges["cell"].to_numpy()] = ranges["least"].to_numpy()
    tree.largest.reshape(-1)[ranges["cell"].to_numpy()] = ranges["largest"].to_numpy()
    return index, tree


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, band: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the most similar rows of other labels within a band of scores.

    ``rows`` is read as in :func:`vector_index`, and ``is_anchor`` chooses the anchors by ``id``.
    A score is the inner product with the anchor; higher ones come first, ties by smaller id.
    The positives are the first other rows of the anchor's label.  A negative scores between
    ``band`` hundredths of its positive's score; below 0 no score does.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows that share an anchor's id are no partners of it, and the
    least of them is the anchor; rows that repeat another id each count.  An empty table gives an empty result.
    """
    index, tree = vector_index(rows, scale)
    anchors = index.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector", "leaf")).alias("row")).select("id", "row.*")
    anywhere = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", float("-inf")), ("high", float("inf")))]
    near = _searched(index, tree, stored(anchors.select("*", *anywhere), "anchors"), True, positives)
    near = stored(near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Windows beyond an anchor's last positive are empty.
    held = F.map_from_entries(F.collect_list(F.struct("place", "positive_score")))
    score = [F.try_element_at("scores", F.lit(place)) for place in range(1, positives + 1)]
    low = F.array(*[F.coalesce(F.ceil(x * band[0] / 100).cast("double"), F.lit(float("inf"))) for x in score]).alias("low")
    high = F.array(*[F.coalesce(F.floor(x * band[1] / 100).cast("double"), F.lit(float("-inf"))) for x in score]).alias("high")
    asked = anchors.join(near.groupBy(F.col("anchor").alias("id")).agg(held.alias("scores")), "id")
    found = _searched(index, tree, stored(asked.select(*anchors.columns, low, high), "anchors"), False, negatives)
    found = found.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(near, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
