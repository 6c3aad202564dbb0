"""Writes token ids as compressed byte planes and reads them back.

Documents are put in order of ``doc_id`` and encoded; their ids follow one another, each
document closed by an end id.  The ids of some whole documents form a chunk, a chunk is cut
into blocks of a fixed number of ids, and each block is stored as four byte planes: all
lowest bytes, then all second bytes and so on.  The high planes hardly vary, so zstandard
all but removes them.

A dataset is a folder with two tables.  ``chunks`` holds the planes with the documents of
each chunk; ``index`` holds the position of each chunk in the whole sequence of ids, so a
reader can go to any id without decoding what comes before.  Spark writes both, so a lost
task is written again and never leaves half a chunk.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesledger.llm.storage import bound_batches

BLOCK_IDS = 1 << 16
#: A chunk is closed by the document that brings it to so many ids.
CHUNK_IDS = 1 << 19
#: Encoded words that a Python worker remembers, about 200 bytes each.
REMEMBERED_WORDS = 300_000
#: Marks that often follow a word.
MARKS = b".,;:!?"
#: Lower-case letters that have one form only.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
is_plain = re.compile(f"[{LETTERS}]+").fullmatch

CHUNK_SCHEMA = "part int, chunk int, n_ids long, doc_id array<long>, n_tokens array<long>, planes array<binary>"

_encoders: dict[tuple[str, bool], Callable[[list[bytes]], list[bytes]]] = {}


def to_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> list[bytes]:
    """The compressed byte planes of every block of ``ids``, four for each."""
    packer = zstandard.ZstdCompressor(level=3)
    blocks = [ids[i : i + block_ids].astype("<u4") for i in range(0, len(ids), block_ids)]
    return [packer.compress(plane.tobytes()) for block in blocks for plane in block.view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`to_planes` stored."""
    unpacker = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(unpacker.decompress(plane), dtype=np.uint8) for plane in planes]
    blocks = [np.stack(raw[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate([np.zeros(0, dtype="<u4"), *blocks])


def stored_ids(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def letter_pieces(tokenizer: Tokenizer) -> dict[int, str]:
    """What the model gets for each of :data:`LETTERS`; empty if it isn't given them one by one."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}

    def piece(text: str) -> str:
        return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text)))

    pieces = {ord(letter): piece(letter) for letter in LETTERS}
    joined = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(LETTERS))
    return pieces if [part for part, _ in joined] == ["".join(pieces.values())] else {}


class Remembered(dict):
    """The results of a function by its argument, each worked out when first asked for."""

    def __init__(self, work_out: Callable[[bytes], bytes]):
        self.work_out = work_out

    def __missing__(self, key: bytes) -> bytes:
        found = self[key] = self.work_out(key)
        return found


def encoder(tokenizer_file: str, by_word: bool) -> Callable[[list[bytes]], list[bytes]]:
    """Encodes UTF-8 texts to little-endian 32-bit ids; kept for the next task of the worker.

    With ``by_word``, texts are cut at white space and every different word is encoded
    once, which gives the same ids for tokenizers that drop white space.
    """
    if (tokenizer_file, by_word) in _encoders:
        return _encoders[tokenizer_file, by_word]
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def whole(texts: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch_fast([x.decode() for x in texts], add_special_tokens=False)
        return [stored_ids(x.ids) for x in found]

    letters = [bytes([i]) for i in range(ord("A"), ord("Z") + 1)]
    any_case = whole(letters) == whole([x.lower() for x in letters])
    # Where letters reach the model one by one and marks after them are cut off, most new
    # words skip the costly steps before the model, and "word," costs no more than "word".
    pieces = letter_pieces(tokenizer)
    tokenize = tokenizer.model.tokenize
    direct = any_case and pieces and whole([b"ab.,"]) == [b"".join(whole([b"ab", b".,"]))]

    def word_ids(word: bytes) -> bytes:
        body = word.rstrip(MARKS)
        if not direct or not is_plain(text := body.decode()):
            return whole([word])[0]
        if len(body) < len(word):
            return known[body] + known[word[len(body) :]]
        return stored_ids([x.id for x in tokenize(text.translate(pieces))])

    known = Remembered(word_ids)

    def worded(texts: list[bytes]) -> list[bytes]:
        # In bytes, lower() and split() change and cut at ASCII characters only.
        found = [b"".join(map(known.__getitem__, (text.lower() if any_case else text).split())) for text in texts]
        if len(known) > REMEMBERED_WORDS:  # the words met first are the frequent ones
            for word in list(known)[REMEMBERED_WORDS // 2 :]:
                del known[word]
        return found

    return _encoders.setdefault((tokenizer_file, by_word), worded if by_word else whole)


def _chunks(tokenizer_file: str, end_id: int, by_word: bool):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer_file, by_word), TaskContext.get().partitionId()
        schema = pa.schema(
            [("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("doc_id", pa.list_(pa.int64()))]
            + [("n_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]
        )
        docs, held, size, chunk = [], [], 0, 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            row = {"part": part, "chunk": chunk, "n_ids": len(ids), "doc_id": docs, "n_tokens": [len(x) // 4 for x in held]}
            return pa.RecordBatch.from_pylist([row | {"planes": to_planes(ids)}], schema=schema)

        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                texts = rows["text"].cast(pa.binary()).to_pylist()
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), encode([x or b"" for x in texts]), strict=True):
                    docs.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= CHUNK_IDS:
                        yield packed()
                        docs, held, size, chunk = [], [], 0, chunk + 1
        if docs:
            yield packed()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False) -> None:
    """Encode every row of ``docs`` and write the dataset ``path``, which must not exist.

    A null text has no ids but its end id.  Rows with equal ``doc_id`` follow one another in
    the order of their texts; null ids come first.  An empty table gives a dataset without ids.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    chunks = ordered.mapInArrow(_chunks(tokenizer_file, end_id, by_word), CHUNK_SCHEMA)
    chunks.write.option("compression", "none").parquet(f"{path}/chunks")
    sizes = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks").select("part", "chunk", "n_ids")
    # One row for each part: as many as there were tasks.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("earlier", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).join(parts, "part")
    starts.select("part", "chunk", (F.col("part_start") + F.col("earlier")).alias("start"), "n_ids").write.parquet(f"{path}/index")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes = from_planes(row["planes"]), np.array(row["n_tokens"], dtype=np.int64)
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * n, pa.int32()),
                    pa.array([row["chunk"]] * n, pa.int32()),
                    pa.array(row["doc_id"], pa.int64()),
                    pa.array(ends - sizes),
                    pa.array(sizes),
                    pa.array(sums, pa.int64()),
                ],
                names=["part", "chunk", "doc_id", "offset", "n_tokens", "ids_crc32"],
            )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, decoded from the files."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks").select("part", "chunk", "doc_id", "n_tokens", "planes")
    index = spark.read.schema("part int, chunk int, start long, n_ids long").parquet(f"{path}/index")
    schema = "part int, chunk int, doc_id long, offset long, n_tokens long, ids_crc32 long"
    return (
        chunks.mapInArrow(_documents, schema)
        .join(index, ["part", "chunk"])
        .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )
