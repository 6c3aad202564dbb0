"""Finds documents that contain passages of a benchmark, even with some words replaced.

Texts are words in lower case without punctuation.  Fixed masks read some positions of a
window of words and skip the others, so a window still gives the same hash when a skipped
word differs.  Masked hashes of the benchmark are joined with those of the documents, and
around every hit the two texts are compared word by word: a leak is a stretch in which
most words agree, or a whole window without a difference.  Items too short for a mask are
found by the hash of all their words, and items of a few words only where they are a whole
text, since any text may hold such a phrase.

The benchmark's hashes are broadcast in blocks of proven size, so the documents are never
shuffled, and a larger benchmark costs more passes rather than more memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.llm.membership import rows_without, set_aside
from salesledger.llm.storage import stored

#: Which positions of a window count; each mask forgives other substitutions.
MASKS = ("11011001101", "10110110011", "11100101101", "10001111110", "10111101001")
SPAN = len(MASKS[0])
#: Items of fewer words are found only as whole texts.
SHORTEST = 4
#: Masked hashes of the benchmark that are broadcast at once, about 100 bytes each.
BLOCK_ROWS = 500_000


def word_hash_list(text: Column) -> Column:
    """Hashes of the words of a text, in order."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _masked(words: str, start: Column) -> Column:
    """The hash of the window at ``start`` under every mask."""
    return F.array(
        *[
            F.xxhash64(F.lit(m), *[F.get(F.col(words), start + i) for i, bit in enumerate(mask) if bit == "1"])
            for m, mask in enumerate(MASKS)
        ]
    )


def _whole(words: str, start: Column, length: int) -> Column:
    """The hash of the ``length`` words from ``start`` on."""
    return F.xxhash64(F.lit(-length), *[F.get(F.col(words), start + i) for i in range(length)])


def _windows(rows: DataFrame, words: str, at: str, lengths: list[int] | None = None) -> DataFrame:
    """Every window's masked hashes, and the hashes of the runs of ``lengths`` words."""
    shortest = min([SPAN, *(lengths or [])])
    places = F.when(F.size(words) >= shortest, F.sequence(F.lit(0), F.size(words) - shortest))
    rows = rows.withColumn(at, F.explode(places))
    hashes = _masked(words, F.col(at))
    if lengths:
        # A short item's words are all of the text; a null matches nothing.
        fits = [F.lit(True) if length >= SHORTEST else F.size(words) == length for length in lengths]
        whole = [F.when(fit, _whole(words, F.col(at), length)) for fit, length in zip(fits, lengths, strict=True)]
        hashes = F.concat(hashes, F.array(*whole))
    return rows.withColumn("masked", F.explode(hashes))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, stretch: int = 20, agree: float = 0.8) -> DataFrame:
    """``row_key``, ``items`` and ``agreement`` for every distinct row of ``docs`` that leaks.

    ``row_key`` is :func:`row_key` of the row, ``items`` the sorted ids of the benchmark
    items found and ``agreement`` the largest share of equal words.  A hit counts when, in
    the ``stretch`` words of the item around it (the whole item if it is shorter), at
    least ``agree`` of the words agree, or when as many words as a mask spans agree without
    a gap; ``agreement`` is the share in the stretch in both cases.  An item of fewer words
    than a mask spans is found where all its words stand in order, and one of fewer than
    ``SHORTEST`` words only in a text that has no others.  Null or empty texts leak
    nothing.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").alias("item"), word_hash_list(F.col("text")).alias("item_words")
    )
    short = items.where(F.size("item_words").between(1, SPAN - 1))
    lengths = sorted(n for (n,) in short.select(F.size("item_words")).distinct().collect())
    masks = _windows(items, "item_words", "item_at")
    for length in lengths:
        own = short.where(F.size("item_words") == length).withColumn("item_at", F.lit(0))
        masks = masks.unionByName(own.withColumn("masked", _whole("item_words", F.lit(0), length)))
    start = F.greatest(F.lit(0), F.least(F.col("item_at") - (stretch - SPAN) // 2, F.size("item_words") - stretch))
    masks = stored(
        masks.select("item", "item_at", "masked", start.alias("start"), F.slice("item_words", start + 1, stretch).alias("part")),
        "benchmark-masks",
    )
    blocks = max(1, -(-masks.count() // BLOCK_ROWS))
    windows = _windows(docs.select(row_key(), word_hash_list(F.col("text")).alias("words")), "words", "at", lengths)
    first = F.col("at") - F.col("item_at") + F.col("start")
    # A hit takes along the words compared, not all of its document: a long text has many hits.
    hits = [
        windows.join(F.broadcast(masks.where(F.pmod("masked", F.lit(blocks)) == block)), "masked").select(
            "row_key",
            "item",
            "part",
            (F.col("item_at") - F.col("start")).alias("hit_at"),
            F.least(first, F.lit(0)).alias("missing"),
            F.slice("words", F.greatest(first, F.lit(0)) + 1, stretch).alias("here"),
        )
        for block in range(blocks)
    ]
    place = F.col("missing") + F.col("hit_at")
    equal = F.size(F.filter("part", lambda word, i: F.get("here", F.col("missing") + i) == word))
    run = F.slice("here", place + 1, SPAN) == F.slice("part", F.col("hit_at") + 1, SPAN)
    found = [hit.select("row_key", "item", (equal / F.size("part")).alias("share"), run.alias("run")) for hit in hits]
    # The shares are filtered after grouping: as a condition of the join, their lambda
    # would keep the join, and so every window, out of generated code.
    leaks = (F.col("share") >= agree) | F.col("run")
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set(F.when(leaks, F.col("item")))).alias("items"),
            F.max(F.when(leaks, F.col("share"))).alias("agreement"),
        )
        .where(F.col("agreement").isNotNull())
    )


def row_key() -> Column:
    """Tells rows apart by ``doc_id`` and text; never null."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, whether it is ``leaked``, the ``items`` and their ``agreement``."""
    leaks = benchmark_leaks(docs, benchmark)
    return docs.select("doc_id", row_key()).join(leaks, "row_key", "left").select(
        "doc_id",
        F.col("items").isNotNull().alias("leaked"),
        F.coalesce("items", F.array().cast(leaks.schema["items"].dataType)).alias("items"),
        F.coalesce("agreement", F.lit(0.0)).alias("agreement"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with their columns."""
    leaks = stored(benchmark_leaks(docs, benchmark).select(F.col("row_key").alias("_row_key")), "leaks")
    rows, named = set_aside(docs, "doc_id", "text")
    return rows_without(rows.withColumn("_row_key", row_key()), leaks, "_row_key").select(*named)
