"""Removes lines that recur across many documents, such as menus, notices and licences.

A line is known by its key: the line without white space at its ends and with A-Z in
lower case.  Keys are hashed once per document, so counting a key over the corpus counts
documents and Spark sums the counts before it shuffles; a line found in every document
costs one row per task.  Only the hashes of recurring lines travel back to the documents,
which drop those lines by position and keep the others as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that share the copies of one line.
SPREAD = 32

WHITE_SPACE = " \t\n\x0b\f\r"


def folded(text: Column) -> Column:
    """A text with A-Z in lower case and all other characters still told apart.

    Only for comparing and hashing: the UTF-8 bytes are read as Latin-1, so the fast
    built-in ``lower`` applies.  It also maps some lead bytes of longer characters to
    others, but never two characters to one, as their numbers of bytes differ.
    """
    return F.lower(F.decode(text.cast("binary"), "ISO-8859-1"))


def line_hash(line: Column) -> Column:
    """96 bits of hash of a line's key, with the key's length."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    key = folded(line)
    return F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b"), F.length(line).alias("length"))


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` of every row of ``docs``.

    A line goes when its key has at least ``min_length`` characters and occurs in at least
    ``min_documents`` rows.  A null or empty text is one empty line.  Every row counts as a
    document, repeated rows included, and comes back once, whatever its ``doc_id`` is; the
    result of an empty table is empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    lines = F.split("text", "\n", -1)
    per_text = docs.select("row_key", F.explode(F.array_distinct(F.transform(lines, line_hash))).alias("line")).where(
        F.col("line.length") >= min_length
    )
    common = per_text.groupBy("line").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_documents)
    # The copies of a line meet it in several tasks; few lines are common, so it costs little.
    common = common.select("line", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    spread = per_text.withColumn("part", F.pmod("row_key", F.lit(SPREAD)).cast("int"))
    found = spread.join(common, ["line", "part"], "left_semi").groupBy("row_key").agg(F.collect_set("line").alias("common"))
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains(F.col("common"), line_hash(line)))
    )
    return (
        docs.join(found, "row_key", "left")
        .withColumn("lines", lines)
        .withColumn("kept", kept)
        .select(
            "doc_id",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join("kept", "\n").alias("text"),
        )
    )
