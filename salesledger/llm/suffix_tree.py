"""Scores texts with a probabilistic suffix tree learned from the whole corpus.

The tree reads a text as words in lower case, then an end.  Its states are the words before
a word, up to :data:`CONTEXT_WORDS` of them.  A word sequence is retained when the corpus has
it a fixed number of times and significantly oftener than the shorter context predicts, so
the tree grows with the corpus.  Distributions are smoothed with those of the shorter
context, and those of single words with a second tree that spells them.

The spelling tree's symbols are bytes and its contexts the last few of them.  It gives words
that the corpus lacks their chance.  Its contexts need a minimum share of the corpus, so it
has at most ``MAX_CONTEXT / MIN_SHARE`` states and can be broadcast.

The most frequent words and sequences, a bounded number, are broadcast too.  The long tail
stays in a Spark table, and each text is joined with the part of it that it needs.

For comparison, :func:`language_scores` also gives each text's score under smoothed word
counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.storage import bound_batches, stored
from salesledger.llm.wordhash import SPACE, mix, text_slices, word_bounds, word_hashes

#: Symbols in the longest context, and the share of all symbols that a context needs.
MAX_CONTEXT, MIN_SHARE = 5, 2e-6
#: Words in the longest context, and the occurrences that a word sequence needs.
CONTEXT_WORDS, MIN_COUNT = 2, 20
#: Twice the log likelihood ratio above which a sequence diverges from the shorter context.
DIVERGENCE = 10
#: Bits for each sequence, and most bits of all, of the filter that spares needless lookups.
BITS_PER_KEY, MOST_BITS = 16, 1 << 28
#: Words and sequences that are broadcast at most, about 40 bytes each; the most frequent ones.
HEAD_STATES = 1_000_000
#: The hash that stands for the end of a text.
END_WORD = np.uint64(0x5851F42D4C957F2D)

#: Symbols are bytes in lower case: 0 ends a text, and all white space is one space.
_BLANK = 0x20
_CODE = np.arange(256, dtype=np.uint8)
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]
_CODE[SPACE] = _BLANK


def symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts, each after ``MAX_CONTEXT`` ends, and the place where each text starts."""
    raw, at = data.tobytes(), offsets.tolist()
    gap = b" " + b"\0" * MAX_CONTEXT
    joined = np.frombuffer(gap[1:] + gap.join([raw[a:b].replace(b"\0", b"\x01") for a, b in zip(at[:-1], at[1:], strict=True)]) + gap, np.uint8)
    codes = _CODE.take(joined)
    keep = codes != _BLANK
    keep[1:] |= (codes[:-1] != _BLANK) & (codes[:-1] != 0)  # the first white space after a word
    codes = codes[keep]
    ends = np.flatnonzero(codes == 0)
    return codes, ends[MAX_CONTEXT - 1 :: MAX_CONTEXT] + 1


def _runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Every symbol with the ``MAX_CONTEXT`` before it, packed with the newest in the lowest bits."""
    codes = codes.astype(np.uint64)
    packed = np.zeros(len(codes) - MAX_CONTEXT, dtype=np.uint64)
    for back in range(MAX_CONTEXT + 1):
        packed |= codes[MAX_CONTEXT - back : len(codes) - back] << np.uint64(8 * back)
    keep = np.ones(len(packed) + MAX_CONTEXT, dtype=bool)
    for i in range(1, MAX_CONTEXT):  # of the ends that close a text, the first is scored
        keep[starts[1:] - i] = False
    return packed[keep[MAX_CONTEXT:]]


def _merged(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    value, count = np.concatenate(values), np.concatenate(counts)
    order = np.argsort(value)
    value, count = value[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.zeros(0, int)
    return value[first], np.add.reduceat(count, first) if len(value) else count


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each partition, how often every word and every symbol run occurs."""
    held = {kind: ([np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]) for kind in ("word", "run")}
    for batch in batches:
        for _, _, data, offsets in text_slices(batch["text"]):
            starts, ends, _ = word_bounds(data, offsets)
            words = np.append(word_hashes(data, starts, ends), np.repeat(END_WORD, len(offsets) - 1))
            for kind, found in (("word", words), ("run", _runs(*symbols(data, offsets)))):
                values, counts = held[kind]
                value, n = np.unique(found, return_counts=True)
                values.append(value)
                counts.append(n)
                if sum(map(len, values[1:])) > len(values[0]) + 1_000_000:
                    value, n = _merged(values, counts)
                    held[kind] = [value], [n]
    for kind, (values, counts) in held.items():
        value, n = _merged(values, counts)
        for i in range(0, len(value), 100_000):
            part = slice(i, i + 100_000)
            size = len(value[part])
            columns = [pa.array(np.full(size, kind == "word")), pa.array(value[part].view(np.int64)), pa.array(n[part])]
            yield pa.RecordBatch.from_arrays(columns, names=["is_word", "value", "n"])


def _counts(training: DataFrame) -> DataFrame:
    """``is_word``, ``value`` and ``n``: the words and symbol runs of all texts with their counts."""
    counted = training.select("text").mapInArrow(_counted, "is_word boolean, value long, n long")
    return stored(counted.groupBy("is_word", "value").agg(F.sum("n").alias("n")), "counts")


class SuffixTree:
    """Retained contexts as a table of steps back in the text, and each one's log distribution.

    State 0 is no state and 1 the empty context; longer contexts have higher numbers.  The
    table has a column for every byte value that the corpus holds and one for all others,
    of which it can tell nothing apart.
    """

    def __init__(self, levels: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """``levels``: for each context length from 0, the contexts, next symbols and counts."""
        self.column, unseen = np.zeros(256, dtype=np.int32), 256
        chances = np.full((2, 1), 1, dtype=np.float32)
        shorter, numbers = np.zeros(1, dtype=np.int64), np.ones(1, dtype=np.int64)
        steps = []
        for length, (context, symbol, n) in enumerate(levels):
            if length == 0:
                root = np.bincount(symbol, weights=n, minlength=256)
                seen = np.flatnonzero(root)
                unseen = 256 - len(seen)
                self.column[:] = len(seen)
                self.column[seen] = np.arange(len(seen))
                each = (np.append(root[seen], 0) + 0.5 * np.append(np.ones(len(seen)), unseen)) / (root.sum() + 128)
                chances = np.stack([each, each]).astype(np.float32)
                continue
            order = np.argsort(context, kind="stable")
            context, symbol, n = context[order], symbol[order], n[order]
            contexts, first = np.unique(context, return_index=True)
            first = np.append(first, len(context))
            kept = [np.zeros(0, dtype=np.int64)]
            for start in range(0, len(contexts), 8192):
                own = contexts[start : start + 8192]
                rows = slice(first[start], first[start + len(own)])
                counts = np.zeros((len(own), chances.shape[1]), dtype=np.float32)
                counts[np.searchsorted(own, context[rows]), self.column[symbol[rows]]] = n[rows]
                tail = own & ((1 << (8 * (length - 1))) - 1)
                at = np.minimum(np.searchsorted(shorter, tail), len(shorter) - 1)
                parent = np.where(shorter[at] == tail, numbers[at], 0)
                above, total = chances[parent], counts.sum(axis=1, keepdims=True)
                kinds = np.count_nonzero(counts, axis=1)[:, None]
                divergence = 2 * np.sum(counts * np.log(np.where(counts > 0, counts / total / above, 1)), axis=1)
                keep = (parent > 0) & (divergence > 3 * kinds[:, 0] + 10)
                kept.append(own[keep])
                steps.append((parent[keep], self.column[own[keep] >> (8 * (length - 1))]))
                chances = np.concatenate([chances, ((counts + kinds * above) / (total + kinds))[keep].astype(np.float32)])
            shorter = np.concatenate(kept)
            numbers = np.arange(len(chances) - len(shorter), len(chances))
            if not len(shorter):
                break
        chances[:, -1] /= max(unseen, 1)
        self.log10 = np.log10(np.maximum(chances, 1e-30))
        self.back = np.zeros(chances.shape, dtype=np.int32)
        if steps:
            parents, oldest = (np.concatenate(x) for x in zip(*steps, strict=True))
            self.back[parents, oldest] = np.arange(2, len(chances))

    def score(self, data: np.ndarray, offsets: np.ndarray, block: int = 1 << 15) -> np.ndarray:
        """The log10 probability of every word and end of the texts, in order."""
        back, chances, width = self.back.reshape(-1), self.log10.reshape(-1), self.back.shape[1]
        codes, starts = symbols(data, offsets)
        sums = np.zeros(len(codes) - MAX_CONTEXT + 1)
        for start in range(0, len(codes) - MAX_CONTEXT, block):  # small enough for the processor's cache
            part = self.column.take(codes[start : start + block + MAX_CONTEXT])
            at = state = np.ones(len(part) - MAX_CONTEXT, dtype=np.int32)
            for i in range(MAX_CONTEXT - 1, -1, -1):
                at = back.take(at * width + part[i : i + len(at)])
                state = np.maximum(state, at)
            sums[start + 1 : start + 1 + len(at)] = chances.take(state * width + part[MAX_CONTEXT:])
        np.cumsum(sums, out=sums)
        closing = codes == _BLANK
        closing[starts[1:] - MAX_CONTEXT] = True
        last = np.flatnonzero(closing)
        first = np.append(starts[0], last[:-1] + 1)
        ends = np.flatnonzero(codes[last] == 0)
        first[ends[:-1] + 1] = starts[1:-1]
        return sums[last - MAX_CONTEXT + 1] - sums[first - MAX_CONTEXT]


def fitted_tree(runs: DataFrame) -> SuffixTree:
    """Learn the tree from the counts of symbol runs, ``value`` and ``n``."""
    length = F.explode(F.sequence(F.lit(0), F.lit(MAX_CONTEXT))).alias("length")
    runs = runs.select(length, "value", "n").withColumn(
        "value", F.col("value").bitwiseAND(F.expr("shiftleft(1L, 8 * (length + 1)) - 1"))
    )
    runs = runs.groupBy("length", "value").agg(F.sum("n").alias("n"))
    following = F.struct(F.col("value").bitwiseAND(F.lit(255)).alias("symbol"), "n")
    contexts = runs.groupBy("length", F.shiftright("value", 8).alias("context")).agg(
        F.collect_list(following).alias("next"), F.sum("n").alias("total")
    )
    contexts = stored(contexts, "contexts")
    everything = contexts.where("length = 0").agg(F.sum("total")).first()[0] or 0
    kept = contexts.where(F.col("total") >= max(MIN_SHARE * everything, 20))

    def level(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = kept.where(F.col("length") == length).select("context", F.explode("next").alias("next"))
        found = rows.select("context", F.col("next.symbol").cast("int").alias("symbol"), "next.n").toArrow()
        return tuple(column.to_numpy() for column in found.columns)

    return SuffixTree(map(level, range(MAX_CONTEXT + 1)))


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An end, then every text's words and end; each one's place in its text; each text's first."""
    starts, ends, first = word_bounds(data, offsets)
    tokens = np.append(END_WORD, np.insert(word_hashes(data, starts, ends), first[1:], END_WORD))
    begin = first + np.arange(len(first)) + 1
    place = np.arange(len(tokens)) - np.append(0, np.repeat(begin[:-1], np.diff(begin)))
    return tokens, place, begin


def _longer(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Keys of the sequences one token longer than those of ``keys``, by their last token."""
    return np.append(np.uint64(0), mix(keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:]))


class _Filter:
    """Tells which keys are surely not among the values of a table, in bounded memory."""

    def __init__(self, values: DataFrame, bits_per_key: int = BITS_PER_KEY) -> None:
        size = 1 << 15
        wanted = bits_per_key * values.count()
        while size < min(wanted, MOST_BITS):
            size *= 2
        place = F.col("value").bitwiseAND(F.lit(size - 1)) + 1
        rows = values.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)))
        self.bits = np.zeros(size // 8, dtype=np.uint8)
        for bucket, bits in rows.toLocalIterator():
            self.bits[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, dtype=np.uint8)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _counted_sequences(training: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """``value``, ``context``, ``shorter`` and ``n`` of the sequences of ``length`` tokens.

    ``known`` has the sequences one token shorter that occur often enough; a longer one can
    only do so if both that it holds are among them.  Most candidates are rare, so they are
    counted by their key alone.  The others are then read with their parts, and only where
    the text has the least mark among those that hold the sequence, so about once each.
    """
    context = training.sparkSession.sparkContext
    often = context.broadcast(_Filter(known))

    def candidates(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        for _, _, data, offsets in text_slices(texts):
            tokens, place, begin = _tokens(data, offsets)
            marks = mix(np.add.reduceat(tokens, begin[:-1])) & np.uint64(0xFFFF)
            marks = np.append(np.uint64(0), np.repeat(marks, np.diff(begin)))
            keys = tokens
            for _ in range(length - 2):
                keys = _longer(keys, tokens)
            known = often.value.may_have(keys)
            at = np.flatnonzero(known[1:] & known[:-1] & (place[1:] >= length - 2)) + 1
            yield _longer(keys, tokens)[at], keys[at - 1], keys[at], marks[at]

    def sent(names: list[str], *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(columns[0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[i : i + 100_000].view(np.int64)) for x in columns], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> Iterator[pa.RecordBatch]:
            if held:
                own, marks = (np.concatenate(x) for x in zip(*held, strict=True))
                order = np.argsort(own)
                own, marks = own[order], marks[order]
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                yield from sent(["value", "n", "mark"], own[first], np.diff(np.append(first, len(own))), np.minimum.reduceat(marks, first))

        for batch in batches:
            for own, _, _, marks in candidates(batch["text"]):
                if len(own):
                    held.append((own, marks))
                if sum(len(x) for x, _ in held) > 1_000_000:
                    yield from counted()
                    held.clear()
        yield from counted()

    counted = training.select("text").mapInArrow(count, "value long, n long, mark long")
    counted = counted.groupBy("value").agg(F.sum("n").alias("n"), F.min("mark").alias("mark")).where(F.col("n") >= MIN_COUNT)
    counted = stored(counted, "sequences")
    # With the mark mixed into its value, a sequence is found in few texts.
    marked = counted.select(F.col("value").bitwiseXOR(F.shiftleft("mark", 8)).alias("value"))
    chosen = context.broadcast((_Filter(counted), _Filter(marked, 4 * BITS_PER_KEY)))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted, marked = chosen.value
        done = np.zeros(1 << 20, dtype=np.uint64)  # keys sent lately, so that few are sent again
        for batch in batches:
            for own, before, after, marks in candidates(batch["text"]):
                place = own & np.uint64(len(done) - 1)
                fits = marked.may_have(own ^ (marks << np.uint64(8))) & counted.may_have(own)
                at = np.flatnonzero(fits & (done[place] != own))
                at = at[np.unique(own[at], return_index=True)[1]]
                done[place[at]] = own[at]
                yield from sent(["value", "context", "shorter"], own[at], before[at], after[at])

    split = training.select("text").mapInArrow(parts, "value long, context long, shorter long").dropDuplicates(["value"])
    return counted.drop("mark").join(split, "value")


def word_states(training: DataFrame, counts: DataFrame, total: int) -> tuple[DataFrame, DataFrame]:
    """All words and retained sequences, and the sequences alone.

    ``n`` is how often the corpus has one, ``own`` its count given its context (0 where the
    shorter context predicts it as well) and ``after`` the sum of ``own`` over the sequences
    that continue it.  ``own`` is one less than ``n``, which leaves a chance to other words.
    """
    known = counts.where(F.col("n") >= MIN_COUNT).select("value", "n", (F.col("n") / F.lit(float(max(total, 1)))).alias("chance"))
    found = []
    for length in range(2, CONTEXT_WORDS + 2):
        rows = _counted_sequences(training, known, length)
        rows = rows.join(known.select(F.col("value").alias("context"), F.col("n").alias("n_context")), "context")
        rows = rows.join(known.select(F.col("value").alias("shorter"), "chance"), "shorter")
        expected = F.col("n_context") * F.col("chance")
        divergence = 2 * (F.col("n") * F.log(F.col("n") / expected) - F.col("n") + expected)
        told = (F.col("n") > expected) & (divergence > DIVERGENCE)
        rows = rows.select(
            "value",
            "context",
            "n",
            F.when(told, F.col("n") / F.col("n_context")).otherwise(F.col("chance")).alias("chance"),
            F.when(told, F.col("n") - 1).otherwise(0).alias("own"),
        )
        known = stored(rows, "word-states")
        found.append(known)
    sequences = found[0]
    for more in found[1:]:
        sequences = sequences.unionByName(more)
    after = sequences.groupBy(F.col("context").alias("value")).agg(F.sum("own").alias("after")).where("after > 0")
    filled = F.coalesce("after", F.lit(0)).alias("after")
    sequences = sequences.join(after, "value", "left").select("value", "n", "own", filled).where("own > 0 or after > 0")
    sequences = stored(sequences, "word-states")
    words = counts.join(after, "value", "left").select("value", "n", F.lit(0).cast("long").alias("own"), filled)
    return stored(words.unionByName(sequences), "word-states"), sequences


class _States:
    """``n``, ``own`` and ``after`` by the hash of a word or sequence."""

    def __init__(self, values: np.ndarray, rows: np.ndarray) -> None:
        order = np.argsort(values)
        # The last row stands for the end of the table and is all zeros.
        self.values = np.append(values[order], np.uint64(2**64 - 1))
        self.rows = np.concatenate([rows[order], np.zeros((1, 3), dtype=np.int64)])
        # Hashes are spread evenly, so their first bits lead to within a few rows.
        bits = len(values).bit_length()
        self.shift = np.uint64(64 - bits) if bits else np.uint64(63)
        prefixes = np.arange(max(2, 1 << bits), dtype=np.uint64) << self.shift
        self.starts = np.searchsorted(self.values, prefixes).astype(np.int32)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each key, and whether it is the key's own."""
        at = self.starts[keys >> self.shift]
        found = self.values[at]
        behind = np.flatnonzero(found < keys)
        while len(behind):
            at[behind] += 1
            found[behind] = self.values[at[behind]]
            behind = behind[found[behind] < keys[behind]]
        return at, found == keys

    def look(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The columns of each key, zeros where the table lacks it, and which it has."""
        at, has = self.places(keys)
        return self.rows[np.where(has, at, len(self.values) - 1)].T, has


def _frequent(states: DataFrame) -> Column:
    """Tells the most frequent states, at most ``HEAD_STATES`` besides the end of a text."""
    step = F.floor(8 * F.log2("n")).alias("step")  # at most 512 of them
    cut, taken = math.inf, 0
    for lower, n in sorted(map(tuple, states.groupBy(step).agg(F.count(F.lit(1))).collect()), reverse=True):
        taken += n
        if taken > HEAD_STATES:
            break
        cut = lower
    return (F.floor(8 * F.log2("n")) >= F.lit(float(cut))) | (F.col("value") == int(END_WORD.view(np.int64)))


def language_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores every row of ``docs`` by the tree and by the word counts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in
    ``training``), ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.
    The base gives a token ``(count + 1) / (tokens + distinct tokens + 1)``.  A null text is
    empty: one end.  Repeated rows all come back; with nothing to learn from, the tree is a
    uniform distribution.
    """
    bound_batches(docs.sparkSession)
    everything = _counts(training)
    counts = everything.where("is_word").select("value", "n")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    states, sequences = word_states(training, counts, total)
    in_head = _frequent(states)
    value, *head = [x.to_numpy() for x in states.where(in_head).select("value", "n", "own", "after").toArrow().columns]
    context = docs.sparkSession.sparkContext
    common = context.broadcast((_States(value.view(np.uint64), np.stack(head, axis=1)), _Filter(sequences)))
    spelling = context.broadcast(fitted_tree(everything.where("not is_word")))

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, filed = common.value
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"]):
                tokens, place, begin = _tokens(data, offsets)
                text = np.append(0, np.repeat(np.arange(end - start), np.diff(begin)))
                keys, row_keys = tokens, batch["row_key"].slice(start, end - start).to_numpy()
                for length in range(1, CONTEXT_WORDS + 2):
                    if length > 1:
                        keys = _longer(keys, tokens)
                        at = np.flatnonzero(filed.may_have(keys) & (place >= length - 2))
                    else:
                        at = np.arange(1, len(keys))
                    at = at[~frequent.places(keys[at])[1]]
                    yield pa.RecordBatch.from_arrays([pa.array(row_keys[text[at]]), pa.array(keys[at].view(np.int64))], names=["row_key", "value"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, filed = common.value
        spelled_share = max(distinct, 1)
        for batch in batches:
            for start, end, data, offsets in text_slices(batch["text"]):
                value, packed = (batch[name].slice(start, end - start).flatten().to_numpy() for name in ("values", "packed"))
                n = packed >> 32
                tail = _States(value.view(np.uint64), np.stack([n, (packed & 1) * (n - 1), (packed & 0xFFFFFFFF) >> 1], axis=1))

                def look(keys: np.ndarray, tail: _States = tail) -> np.ndarray:
                    found, has = frequent.look(keys)
                    found[:, ~has] = tail.look(keys[~has])[0]
                    return found

                tokens, place, begin = _tokens(data, offsets)
                n, _, after = look(tokens)
                spelled = np.append(0, spelling.value.score(data, offsets))
                log = np.where(n > 0, np.log10(np.maximum(n, 1) + spelled_share * 10**spelled), np.log10(spelled_share) + spelled)
                log -= np.log10(total + spelled_share)
                keys, n_context = tokens, n
                for length in range(2, CONTEXT_WORDS + 2):
                    keys = _longer(keys, tokens)
                    at = np.flatnonzero(filed.may_have(keys) & (place >= length - 2))
                    at = at[at > 0]
                    longer = np.zeros((3, len(keys)), dtype=np.int64)
                    longer[:, at] = look(keys[at])
                    at = np.flatnonzero((after[:-1] > 0) & (place[1:] >= length - 2)) + 1
                    own, rest = longer[1, at], n_context[at - 1] - after[at - 1]
                    smoothed = np.where(own > 0, np.log10(np.maximum(own, 1) + rest * 10 ** log[at]), np.log10(rest) + log[at])
                    log[at] = smoothed - np.log10(n_context[at - 1])
                    n_context, after = longer[0], longer[2]
                per_text = np.add.reduceat(np.stack([log, np.log10(n + 1), n > 0]), begin[:-1], axis=1)
                size = np.diff(begin)
                found = {
                    "doc_id": batch["doc_id"].slice(start, end - start),
                    "n_tokens": pa.array(size),
                    "n_known": pa.array(per_text[2].astype(np.int64)),
                    "train_tokens": pa.array(np.full(len(size), total)),
                    "base_score": pa.array(per_text[1] - size * np.log10(total + distinct + 1)),
                    "score": pa.array(per_text[0]),
                }
                yield pa.RecordBatch.from_arrays(list(found.values()), names=list(found))

    # Rows with the same key only share the states that they are given.
    docs = docs.select("doc_id", "text", F.hash("doc_id", "text").alias("row_key"))
    wanted = docs.select("row_key", "text").mapInArrow(needed, "row_key int, value long")
    # Counts of the tail are small: one number holds n, after and whether own is n - 1 or 0.
    packed = F.shiftleft("n", 32) + 2 * F.col("after") + (F.col("own") > 0).cast("long")
    tail = wanted.join(states.where(~in_head).select("value", packed.alias("packed")), "value")
    tail = tail.groupBy("row_key").agg(F.collect_list("value").alias("values"), F.collect_list("packed").alias("packed"))
    schema = docs.select("doc_id").schema
    for name, kind in {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}.items():
        schema = schema.add(name, kind)
    return docs.join(tail, "row_key", "left").select("doc_id", "text", "values", "packed").mapInArrow(score, schema)
