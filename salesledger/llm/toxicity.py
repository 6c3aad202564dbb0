"""A convolutional text classifier for toxicity, trained in numpy and applied by Spark.

A word's vector is the sum of three hashed embeddings: the word and its first four and five
bytes, so unseen endings of known stems are recognised.  Filters of several widths slide
over the words, each filter's largest response in the text is kept, and a logistic layer
turns the responses into a score.  Scores are shifted for each language so that one cut
serves them all; the language is told from function words in the text itself.  Texts without
any form a group of their own, whose cut is the one that fits all languages together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesledger.llm.membership import set_aside
from salesledger.llm.storage import bound_batches, stored
from salesledger.llm.wordhash import text_slices, word_bounds, word_hashes

#: Labelled texts of each kind that the model is trained on at most, taken by a hash of their id.
MAX_LABELLED = 3_000
#: Most bytes of text that the labelled texts of each kind have together.
MAX_LABELLED_BYTES = 128 << 20
#: A score of at least this much predicts a toxic text.
CUT = 0.7
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
#: Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the and of to is that with for was this it",
    "de": "der die das und ist nicht ein eine den dem von mit",
    "fr": "le la les et des une est dans du que qui pour",
    "es": "el los las y del una es en por con se su",
}


def _word_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Three embedding rows for every word."""
    cuts = [ends, np.minimum(starts + 4, ends), np.minimum(starts + 5, ends)]
    ids = [(word_hashes(data, starts, end) + np.uint64(i)) % np.uint64(BUCKETS // 4) for i, end in enumerate(cuts)]
    return np.stack(ids, axis=1).astype(np.int64) + np.array([0, 1, 2]) * (BUCKETS // 4)


def _language_words() -> dict[int, int]:
    found = {}
    for k, words in enumerate(FUNCTION_WORDS.values()):
        data = np.frombuffer(words.encode(), dtype=np.uint8)
        starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
        found |= dict.fromkeys(word_hashes(data, starts, ends).tolist(), k)
    return found


def _sliced(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of texts: the word ids, each text's first word and each text's language."""
    known = _language_words()
    hashes = np.array(sorted(known), dtype=np.uint64)
    kinds = np.array([known[h] for h in sorted(known)])
    for _, _, data, offsets in text_slices(texts):
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
        hits = np.flatnonzero(hashes[at] == words)
        text = np.searchsorted(first, hits, side="right") - 1
        votes = np.zeros((len(first) - 1, len(FUNCTION_WORDS)), dtype=np.int64)
        np.add.at(votes, (text, kinds[at[hits]]), 1)
        yield _word_ids(data, starts, ends), first, np.where(votes.any(axis=1), votes.argmax(axis=1), len(FUNCTION_WORDS))


class ToxicityNetwork:
    """Hashed embeddings, convolutions, max pooling and a logistic layer."""

    def __init__(self, texts: pa.Array, label: np.ndarray, passes: int = 3, seed: int = 17) -> None:
        draw = np.random.default_rng(seed)
        self.embedding = draw.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
        self.filters = {w: draw.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.output = np.full(FILTERS * len(WIDTHS), 0.3, dtype=np.float32)
        self.bias = np.float32(-1)
        self.shift = np.zeros(len(FUNCTION_WORDS) + 1)
        if len(np.unique(label)) < 2:
            return
        docs = [ids[a:b] for ids, first, _ in _sliced(texts) for a, b in zip(first[:-1], first[1:], strict=True)]
        self._start(docs, label)
        for i in range(passes):
            for k in draw.permutation(len(docs)):
                if len(docs[k]):
                    self._learn(docs[k], label[k], np.float32(0.03 / (1 + i)))
        scores, languages = self.responses(texts)
        everywhere = self.shift[-1] = self._cut(scores, label)
        for k in range(len(FUNCTION_WORDS)):
            own = languages == k
            enough = min(np.sum(label[own] == 0), np.sum(label[own] == 1)) >= 20
            self.shift[k] = self._cut(scores[own], label[own]) if enough else everywhere

    def _start(self, docs: list[np.ndarray], label: np.ndarray) -> None:
        """The first embedding dimension starts from how much oftener toxic texts hold a bucket."""
        held = np.zeros((2, BUCKETS))
        for ids, kind in zip(docs, label, strict=True):
            held[int(kind)][np.unique(ids)] += 1
        expected = held.sum(axis=0) * np.mean(label == 1)
        self.embedding[:, 0] = 1.5 * np.log((held[1] + 3) / (expected + 3))
        for w in WIDTHS:
            self.filters[w][0, 0] = np.abs(self.filters[w][0, 0]) + 0.3

    def _learn(self, ids: np.ndarray, label: float, rate: np.float32) -> None:
        x = np.concatenate([self.embedding[ids].sum(axis=1), np.zeros((max(WIDTHS) - 1, SIZE), np.float32)])
        pooled, places = [], []
        for w in WIDTHS:
            z = sum(x[j : j + len(ids)] @ self.filters[w][j] for j in range(w))
            places.append(z.argmax(axis=0))
            pooled.append(np.maximum(z.max(axis=0), 0))
        pooled = np.concatenate(pooled)
        error = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -30, 30))) - np.float32(label)
        if abs(error) < 0.01:
            return
        slope = np.clip(error * self.output * (pooled > 0), -1, 1)
        self.output -= rate * error * np.minimum(pooled, 5)
        self.bias -= rate * error
        for k, w in enumerate(WIDTHS):
            own = slope[k * FILTERS : (k + 1) * FILTERS]
            for j in range(w):
                at = places[k] + j
                inside = at < len(ids)
                change = own[:, None] * self.filters[w][j].T
                self.filters[w][j] -= rate * (own[:, None] * np.clip(x[at], -3, 3)).T
                np.add.at(self.embedding, ids[at[inside]].reshape(-1), np.repeat(-rate * change[inside], ids.shape[1], axis=0))

    @staticmethod
    def _cut(scores: np.ndarray, label: np.ndarray) -> float:
        """The middle of the range of cuts that separate the labels best."""
        order = np.sort(scores)
        middles = (order[1:] + order[:-1]) / 2
        toxic, clean = np.sort(scores[label == 1]), np.sort(scores[label == 0])
        balance = np.searchsorted(clean, middles) / len(clean) - np.searchsorted(toxic, middles) / len(toxic)
        best = np.flatnonzero(np.isclose(balance, balance.max()))
        return float((order[best[0]] + order[best[-1] + 1]) / 2)

    def responses(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The network's output before the logistic function, and the language, of every text."""
        outputs, languages = [], []
        tables = {(w, j): self.embedding @ self.filters[w][j] for w in WIDTHS for j in range(w)}
        for ids, first, language in _sliced(texts):
            n, filled = len(ids), np.flatnonzero(np.diff(first))
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            pooled = np.zeros((len(first) - 1, len(self.output)), dtype=np.float32)
            for k, w in enumerate(WIDTHS):
                z = np.zeros((n, FILTERS), dtype=np.float32)
                for j in range(min(w, n)):
                    response = tables[w, j][ids[j:, 0]] + tables[w, j][ids[j:, 1]] + tables[w, j][ids[j:, 2]]
                    z[: n - j] += response * (text[j:] == text[: n - j])[:, None]
                if n:
                    best = np.maximum.reduceat(z, first[:-1][filled], axis=0)
                    pooled[filled, k * FILTERS : (k + 1) * FILTERS] = np.maximum(best, 0)
            outputs.append(pooled @ self.output + self.bias)
            languages.append(language)
        return np.concatenate([np.zeros(0), *outputs]), np.concatenate([np.zeros(0, int), *languages])

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1; each language's cut becomes :data:`CUT`."""
        outputs, languages = self.responses(texts)
        return 1 / (1 + np.exp(-np.clip(outputs - self.shift[languages], -50, 50)) * (1 - CUT) / CUT)


def trained_network(docs: DataFrame, labels: DataFrame) -> ToxicityNetwork:
    """Train on a bounded sample of the rows of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks.

    The sample holds at most :data:`MAX_LABELLED` ids of each kind, and of these as many as
    have :data:`MAX_LABELLED_BYTES` of text together.
    """
    samples = []
    for kind in (0, 1):
        known = labels.where(F.col("toxic") == kind).select("doc_id").distinct()
        chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
        samples.append(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("toxic", F.lit(kind)))
    sample = stored(samples[0].unionByName(samples[1]), "labelled")
    in_order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(in_order)
    within = sample.select("doc_id", "toxic", size.alias("size")).where(F.col("size") <= MAX_LABELLED_BYTES)
    rows = sample.join(F.broadcast(within), ["doc_id", "toxic"], "left_semi").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = pa.concat_arrays(rows["text"].chunks) if len(rows) else pa.array([], pa.string())
    return ToxicityNetwork(texts, rows["toxic"].to_numpy())


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``_toxicity``, a score from 0 to 1 taken from the text alone.

    ``labels`` holds the rows to learn from; rows with a null are left out.  Without labels
    of both kinds all scores are equal.  Null texts count as empty; every row comes back
    once with its columns.
    """
    bound_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(trained_network(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.value.score(batch["text"]).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "_toxicity"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("_toxicity", DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below :data:`CUT`, with their columns."""
    rows, named = set_aside(docs, "doc_id", "text")
    return toxicity_scores(rows, labels).where(F.col("_toxicity") < CUT).select(*named)
