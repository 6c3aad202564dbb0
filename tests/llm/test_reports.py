"""The corpus operators applied to a folder of tables, and the pipeline, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from salesledger.llm import reports

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("bdfgklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(n))


BENCHMARK = prose(7777, 30)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Documents with repeated rows, null ids, copies, a leak, toxic texts and clashing column names."""
    rows = [(i, prose(i) + (" blargvile" if i % 5 == 0 else ""), "en") for i in range(300)]
    rows += [(400 + i, rows[i][1], "en") for i in range(1, 4)]  # copies under other ids
    rows += [(501, prose(501), "de"), (501, prose(501), "de"), (501, prose(502), "de")]  # a repeated row, and its id again
    rows += [(None, prose(601), "fr"), (None, prose(601), "fr"), (None, prose(2) + "", None)]
    rows += [(700, f"{prose(700)} {BENCHMARK} {prose(701)}", "en"), (701, None, None), (702, "", "en"), (703, "*** ### " * 30 + "\nx\nx", "en")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents = [(*r, "web", 1, 2, 3) for r in rows]
    names = "doc_id long, text string, lang string, source string, _tokens int, _bits int, _key int"
    spark.createDataFrame(documents, names).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 7 != 0), int(i % 5 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_keeps_one_of_each_clean_document(spark, corpus):
    docs = reports.read(spark, corpus, "documents")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == reports.read(spark, corpus, "documents").columns
        seen[name] = [(r.doc_id, r.text) for r in docs.collect()]
    clean, single = seen["toxicity"], seen["near duplicates"]
    assert not any("blargvile" in (text or "") for _, text in clean)
    assert {i for i, _ in clean} >= {1, 2, 3, 4, 501, 700, 701, 702, None}
    texts = [text for _, text in single if text]
    assert len(texts) == len(set(texts)) and set(texts) == {text for _, text in clean if text}
    assert [i for i, _ in seen["benchmark decontamination"]].count(700) == 0
    assert {i for i, _ in seen["benchmark decontamination"]} == {i for i, _ in single} - {700}
    assert set(seen["language mixture"]) == set(seen["benchmark decontamination"])
    result = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in result.collect()} == {i for i, _ in seen["language mixture"]}


def test_counts_and_checksums_of_every_document(spark, corpus):
    rows = reports.read(spark, corpus, "documents").select("doc_id", "text").collect()
    single = {r.doc_id: r.text or "" for r in rows if r.doc_id is not None and r.doc_id != 501}
    for r in reports.rule_verdicts(spark, corpus).collect():
        if r.doc_id in single:
            text = single[r.doc_id]
            lines = [line for line in text.split("\n") if WORD.search(line)]
            words = WORD.findall(text)
            assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
            assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
            assert r.n_dup_lines == len(lines) - len(set(lines))
            assert r.base_failed == (len(words) < 10 or 100 * r.n_repeat_words > 20 * len(words)) and not (r.base_failed and r.kept)
    shards = reports.corpus_shards(spark, corpus).collect()
    assert len(shards) == len(rows)
    for r in shards:
        if r.doc_id in single:
            raw = single[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))


def test_token_checksums_are_those_of_the_ids(spark, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in reports.read(spark, corpus, "documents").collect() if r.doc_id not in (None, 501)}
    for r in reports.token_file_digest(spark, corpus).collect():
        if r.doc_id in texts:
            ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
            assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


@pytest.mark.parametrize(("report", "folds", "held"), [("quality_predictions", 4, 2), ("toxicity_predictions", 3, 1)])
def test_predictions_follow_folds_and_cutoff(spark, corpus, report, folds, held):
    found = getattr(reports, report)(spark, corpus).collect()
    assert len(found) == reports.read(spark, corpus, "documents").count()
    for r in found:
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
