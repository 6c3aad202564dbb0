"""Counts that describe how a text is written, computed for whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesledger.llm.wordhash import SPACE, text_slices, window_hashes, word_bounds, word_hashes

SYMBOLS = "#*$%&|<>"
METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_distinct_words",
    "n_long_words",
)


def _kind(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(characters.encode())] = 1
    return table


_CHARACTER = np.ones(256, dtype=np.int64)
_CHARACTER[0x80:0xC0] = 0  # later bytes of a character
_CHARACTER[SPACE] = 0
_KINDS = {
    "word_chars": _CHARACTER,
    "n_symbols": _kind(SYMBOLS),
    "n_upper": _kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "n_digits": _kind("0123456789"),
    "n_marks": _kind("!?"),
}


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\x0b\f\r")]
    return len(lines) - len(set(lines))


def _repeated_words(windows: np.ndarray, width: int) -> int:
    """Words covered by windows that occur more than once."""
    order = np.sort(windows)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return 0
    repeats = np.isin(windows, twice)
    edge = np.zeros(len(windows) + width, dtype=np.int64)
    edge[: len(windows)] += repeats
    edge[width:] -= repeats
    return int(np.count_nonzero(np.cumsum(edge)[: len(windows) + width - 1]))


def measure(texts: pa.Array, width: int = 5) -> dict[str, np.ndarray]:
    """Every metric for every text; a null text is empty.

    Words are runs without white space, counted in code points.  ``n_dup_lines`` are lines
    with a word that equal an earlier line; ``n_repeat_words`` are words inside windows of
    ``width`` words that occur at least twice in the text, the first time included.
    """
    found: dict[str, list[np.ndarray]] = {name: [] for name in METRICS}
    for _, _, data, offsets in text_slices(texts):
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends, fold_case=False)
        windows = window_hashes(words, width)
        for name, table in _KINDS.items():
            found[name].append(_sums(table[data], offsets))
        found["n_words"].append(np.diff(first))
        found["n_lines"].append(_sums(data == 0x0A, offsets) + 1)
        found["n_long_words"].append(_sums(ends - starts > 25, first))
        raw, at = data.tobytes(), offsets.tolist()
        found["n_dup_lines"].append(np.array([_repeated_lines(raw[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]))
        spans = list(zip(first[:-1].tolist(), first[1:].tolist(), strict=True))
        found["n_distinct_words"].append(np.array([len(np.unique(words[a:b])) for a, b in spans]))
        found["n_repeat_words"].append(
            np.array([_repeated_words(windows[a : b - width + 1], width) if b - a > width else 0 for a, b in spans])
        )
    return {k: np.concatenate([np.zeros(0, np.int64), *v]).astype(np.int64) for k, v in found.items()}


def with_metrics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` and the metrics of its ``text``, in one pass."""
    schema = docs.select(*keep).schema
    for name in METRICS:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metrics = measure(batch["text"])
            columns = [batch[name] for name in keep] + [pa.array(metrics[name]) for name in METRICS]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, *METRICS])

    return docs.select(*keep, "text").mapInArrow(run, schema)
