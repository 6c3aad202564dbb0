"""The corpus operators against brute-force versions on small tables made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesledger.llm import near_duplicates
from salesledger.llm.decontamination import leak_report, without_leaks
from salesledger.llm.line_dedup import drop_common_lines
from salesledger.llm.membership import rows_with, rows_without
from salesledger.llm.mixing import fitted_rates, mixed, reached_shares
from salesledger.llm.near_duplicates import linked_labels, near_duplicate_groups
from salesledger.llm.quality_ranking import PairwiseRanking, quality_scores
from salesledger.llm.quality_rules import binomial_tail, certified_levels
from salesledger.llm.sharding import interleaved_shards
from salesledger.llm.suffix_tree import language_scores
from salesledger.llm.text_metrics import measure
from salesledger.llm.token_files import encoder, from_planes, read_documents, to_planes, write_token_files
from salesledger.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, lang string, source string, n long, value string, bucket long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["an", "be", "ci", "do", "er", "fo"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, near copies, common lines, nulls and other odd rows."""
    found = [(i, " ".join(_prose(i, 60)) + "\nA common line.\n" + " ".join(_prose(1000 + i, 30))) for i in range(40)]
    found += [(100 + i, found[i][1]) for i in range(5)]
    for i in range(8):
        words = found[i][1].split(" ")
        words[10 * (i % 3)] = "changed"
        found.append((200 + i, " ".join(words)))
    found += [(300, None), (301, ""), (302, " \t\n"), (303, "one two"), (304, "ONE two"), (305, "\u00c9cole  a common LINE. ")]
    found += [(306, "\n a common line.\t\n\n"), (307, "word " * 30_000), (308, "x" * 50_000), (303, "one two")]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if (i or 0) % 3 else None, "s0" if (i or 0) % 4 else None, 1, "v", 2) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _low(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize(("rows", "size"), [(256, 16 << 20), (3, 16 << 20), (256, 1_500)])
def test_near_duplicates_equal_all_pairs(docs, texts, empty, monkeypatch, rows, size):
    monkeypatch.setattr(near_duplicates, "BLOCK", rows)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", size)
    sets = {}
    for i, text in texts:
        words = WORD.findall(_low(text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    assert near_duplicate_groups(empty).count() == 0


def test_labels_follow_links_in_few_jobs(spark):
    """Spark's driver keeps the plans and tasks of every job, so each round adds to its memory."""
    chain = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(10, 300)]
    links = spark.createDataFrame([*chain, (900, 5), (900, 7), (900, 5)], "a long, b long")
    spark.sparkContext.setJobGroup("labels", "labels of linked ids")
    labels = linked_labels(links)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("labels"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, labels.collect())) == [(5, 5), (7, 5), *((i, 10) for i in range(10, 301)), (900, 5)]
    assert 0 < jobs <= 120


def test_common_lines_are_dropped(docs, texts, empty):
    def key(line: str) -> str:
        return _low(line.strip(" \t\n\x0b\x0c\r"))

    counts = Counter(k for _, text in texts for k in {key(line) for line in (text or "").split("\n")})
    expected = Counter()
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or counts[key(line)] < 10]
        expected[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert Counter(map(tuple, drop_common_lines(docs).collect())) == expected
    assert drop_common_lines(empty).count() == 0


def test_shards_are_even_and_hold_the_mixture(spark, docs, texts, empty):
    rows = interleaved_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert sum(sizes.values()) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, k) for s in range(4) for k in range(sizes[s])]
    large = spark.range(4000).selectExpr("id as doc_id", "'t' as text", "if(id % 10 = 0, 'rare', 'hot') as source")
    rare = Counter(r.shard for r in interleaved_shards(large, 8).collect() if r.source == "rare")
    assert all(abs(n - 50) <= 1 for n in rare.values())
    assert interleaved_shards(empty, 4).count() == 0


def test_leaks_are_found_despite_substitutions(spark, docs, texts):
    item = _prose(77, 40)
    items = [(1, " ".join(item)), (2, None), (3, "short one"), (4, "Who won, and when?"), (5, "?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    changed = [("other" if k % 9 == 4 else w) for k, w in enumerate(item)]
    planted = [(900, " ".join(_prose(5, 50) + item)), (901, "X " + ", ".join(changed)), (902, " ".join(item[:12]))]
    planted += [(903, "so who won and when"), (904, "who won and"), (905, " ".join(item[20:30])), (906, "Short one"), (907, "one short")]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(planted, "doc_id long, text string"))
    found = {r.doc_id: r["items"] for r in leak_report(rows, benchmark).collect() if r.leaked}
    assert found == {900: [1], 901: [1], 902: [1], 903: [4], 906: [3]}
    assert without_leaks(rows, benchmark).count() == len(texts) + 3


def test_a_long_text_may_hold_an_item_many_times(spark):
    """Each of the 45,000 hits takes along a few words, not the 9,000 of the text."""
    item = " ".join(_prose(78, 30))
    rows = spark.createDataFrame([(1, f"{item} " * 300), (2, " ".join(_prose(79, 30)))], "doc_id long, text string")
    found = leak_report(rows, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r["items"], r.agreement) for r in found} == {1: ([7], 1.0), 2: ([], 0.0)}


def test_a_phrase_of_few_words_leaks_only_as_a_whole_text(spark, docs, texts):
    benchmark = spark.createDataFrame([(1, "A"), (2, "common line"), (3, "one two")], "item_id long, text string")
    assert {r.doc_id: r["items"] for r in leak_report(docs, benchmark).collect() if r.leaked} == {303: [3], 304: [3]}


@pytest.mark.parametrize(("length", "changed"), [(12, 2), (15, 3), (20, 4)])
def test_most_short_copies_are_found_with_changed_words(spark, length, changed):
    """All or many ways to change a fifth of the words of made-up items, against counting equal words."""
    item, draw = _prose(31, length), random.Random(length)
    ways = list(combinations(range(length), changed))
    ways = ways if len(ways) < 500 else draw.sample(ways, 500)
    copies = [(i, " ".join(["before", *["new" if k in way else w for k, w in enumerate(item)], "after"])) for i, way in enumerate(ways)]
    worse = [(1000 + i, text.replace(item[[k for k in range(length) if k not in ways[i]][3]], "more", 1)) for i, text in copies]
    rows = spark.createDataFrame(copies + worse, "doc_id long, text string")
    found = [r.doc_id for r in leak_report(rows, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect() if r.leaked]

    def told(text: str) -> bool:
        words = text.split()
        shares = [np.mean([a == b for a, b in zip(words[at:], item, strict=False)]) for at in range(3)]
        runs = "".join(str(int(a == b)) for a, b in zip(words[1:], item, strict=False))
        return max(shares) >= 0.8 or "1" * 11 in runs

    assert all(told(text) for i, text in copies + worse if i in found)
    assert sum(i < 1000 for i in found) >= 0.9 * len([1 for _, text in copies if told(text)])


def test_encoding_by_word_gives_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up to hold marks, apostrophes, marker strings and letters that change with case or composition.
    texts = ["Don't, stop... 'tis it's.", "A.B.,c ÉCOLE, x1. 12, ,, . !?a?", "<|endoftext|>. ab<|startoftext|>,", "\x0b a\x00b. ab\u0301. a.\u0301 K. İ,", ""]
    raw = [text.encode() for text in texts]
    assert encoder(path, True)(raw) == encoder(path, False)(raw)


def test_token_files_round_trip(spark, docs, texts, empty, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = np.random.default_rng(1).integers(0, 2**32, 200_001, dtype=np.uint32)
    assert np.array_equal(from_planes(to_planes(ids)), ids)
    write_token_files(docs, f"{tmp_path}/files", path, end_id=2, by_word=True)
    rows = sorted(read_documents(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(i for i, _ in texts)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    sizes = Counter((i, len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in texts)
    assert Counter((r.doc_id, r.n_tokens) for r in rows) == sizes
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    write_token_files(empty, f"{tmp_path}/none", path, end_id=2)
    assert read_documents(spark, f"{tmp_path}/none").count() == 0


def test_mixture_meets_targets_and_keeps_every_row(spark, empty):
    words = {"en": "the and of to", "de": "der die und das"}
    rows = [(i, f"{words[lang]} {i} " * 20, lang) for i in range(600) for lang in [("en", "de")[i % 4 == 0]]]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "en")], "doc_id long, text string, lang string")
    labelled = docs.selectExpr("text", "lang as domain")
    targets = {"en": 0.6, "de": 0.4}
    rated = fitted_rates(docs, labelled, targets, low=1.0).selectExpr(
        "sum(_tokens * _rate * _posterior[0]) / sum(_tokens * _rate * 100)"
    )
    assert abs(rated.first()[0] - 0.4) < 0.01
    result = mixed(docs, labelled, targets, low=1.0)
    assert result.columns == docs.columns and result.select("doc_id").distinct().count() == 602
    assert mixed(empty, empty.selectExpr("text", "lang as domain"), targets).count() == 0


def test_scarce_domains_reach_large_targets(spark):
    """Made-up texts of which a tenth are German."""
    words = {"en": "the and of to", "de": "der die und das"}
    rows = [(i, f"{words[lang]} {i} " * 20, lang, "x", "y") for i in range(600) for lang in [("en", "de")[i % 10 == 0]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _tokens string, _features string")
    labelled, targets = docs.selectExpr("text", "lang as domain"), {"en": 0.2, "de": 0.8}
    reached = reached_shares(fitted_rates(docs.select("doc_id", "text"), labelled, targets, low=1.0), targets)
    assert abs(reached["de"] - 0.8) < 0.02
    result = mixed(docs, labelled, targets, low=1.0)
    assert result.columns == docs.columns and result.select("doc_id").distinct().count() == 600
    assert abs(result.where("lang = 'de'").count() / result.count() - 0.8) < 0.04
    assert reached_shares(fitted_rates(docs.select("doc_id", "text"), labelled, targets, low=1.0, high=4.0), targets)["de"] < 0.5


def test_text_metrics(texts):
    found = measure(pa.array([t for _, t in texts]))
    for k, (_, text) in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        assert (found["n_words"][k], found["word_chars"][k]) == (len(words), sum(map(len, words)))
        assert found["n_repeat_words"][k] == len(covered)


def test_levels_are_certified_only_with_enough_good_rows(spark):
    exact = sum(math.comb(50, i) * 0.1**i * 0.9 ** (50 - i) for i in range(4))
    assert abs(binomial_tail(3, 50, 0.1) - exact) < 1e-12
    rows = [("a", 1, 0.5)] * 400 + [("a", 1, 2.5)] * 60 + [("b", 1, 0.0)] * 10 + [("a", 0, 9.0)] * 50
    found = certified_levels(spark.createDataFrame(rows, "stratum string, quality int, severity double"))
    assert {r.stratum: r.level for r in found.collect()} == {"a": 3.0, "b": None}


def test_language_scores_equal_direct_counts(docs, texts, empty):
    counts = Counter(w for _, t in texts for w in [*WORD.findall(_low(t or "")), None])
    total, distinct = sum(counts.values()), len(counts)
    rows = language_scores(docs, docs).collect()
    assert len(rows) == len(texts) and all(r.score < 0 and r.train_tokens == total for r in rows)
    found = {r.doc_id: r for r in rows}
    for i, text in texts:
        words = [*WORD.findall(_low(text or "")), None]
        expected = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), len(words))
        assert found[i].base_score == pytest.approx(expected)
    assert language_scores(empty, empty).count() == 0
    assert language_scores(docs, empty).count() == len(texts)


def test_language_scores_tell_texts_of_any_script_from_noise(spark):
    """Made-up Greek and Japanese texts; the noise has the same letters in random order."""
    draw = random.Random(4)
    for words in (["καλη", "μερα", "θαλασσα", "ουρανος"], ["さくら", "やま", "かわ", "そら"]):
        rows = [(i, " ".join(draw.choices(words, k=30))) for i in range(300)]
        noise = "".join(draw.sample(rows[0][1], len(rows[0][1])))
        learned = spark.createDataFrame(rows, "doc_id long, text string")
        found = language_scores(spark.createDataFrame([rows[0], (-1, noise)], learned.schema), learned).collect()
        score = {r.doc_id: r.score for r in found}
        assert score[0] > score[-1] / 3


@pytest.mark.parametrize("head_states", [1_000_000, 2])
def test_word_sequences_are_learned_whatever_their_share(spark, monkeypatch, head_states):
    """Made-up texts: a rare pair of words always stands in the same order."""
    monkeypatch.setattr("salesledger.llm.suffix_tree.HEAD_STATES", head_states)
    rows = [(i, " ".join([*_prose(i, 300), "northern", "lights", *_prose(900 + i, 300)])) for i in range(60)]
    learned = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "northern lights"), (2, "lights northern")], learned.schema)
    found = {r.doc_id: r for r in language_scores(asked, learned).collect()}
    assert found[1].base_score == pytest.approx(found[2].base_score)
    assert found[1].score > found[2].score + 2


def test_classifiers_on_held_out_rows(spark, docs, texts, empty):
    """Made-up labels: texts with a certain stem are toxic, texts full of symbols are bad."""
    rows = []
    for i in range(600):
        words = _prose(5000 + i, 40)
        if i % 3 == 0:
            words[i % 40] = "blarg" + words[0]
        rows.append((i, " ".join(w + "***" * (i % 4 == 0) for w in words), int(i % 3 == 0), int(i % 4 != 0)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    labels = made.where("doc_id < 400").select("doc_id", "toxic", "quality")
    kinds = {i: (toxic, quality) for i, _, toxic, quality in rows if i >= 400}
    toxic = {r.doc_id: r._toxicity >= 0.7 for r in toxicity_scores(made.select("doc_id", "text"), labels).collect()}
    good = {r.doc_id: r.score >= 0.7 for r in quality_scores(made, labels).collect()}
    assert np.mean([toxic[i] == k[0] for i, k in kinds.items()]) > 0.9
    assert np.mean([good[i] == k[1] for i, k in kinds.items()]) > 0.95
    none = labels.limit(0)
    assert toxicity_scores(docs, none).count() == quality_scores(docs, none).count() == len(texts)
    assert toxicity_scores(empty, labels).count() == quality_scores(empty, labels).count() == 0


@pytest.mark.parametrize("bad", [0.02, 0.5, 0.9])
def test_quality_cut_follows_the_share_of_bad_rows(bad):
    """Made-up features of which the first tells good from bad."""
    x = np.random.default_rng(3).random((2000, 10))
    label = (x[:, 0] >= np.quantile(x[:, 0], bad)).astype(int)
    predicted = PairwiseRanking(x, label).score(x) >= 0.7
    assert np.mean(predicted[label == 0]) < 0.1 and np.mean(predicted[label == 1]) > 0.9


def test_membership_splits_rows_exactly(spark):
    rows = spark.range(5000).selectExpr("if(id = 0, null, id) as k", "'x' as _range2")
    rows = rows.selectExpr("*", "1 as _bits", "2 as _range", "3 as _maybe")
    keys = spark.range(0, 9000, 7).selectExpr("id as k")
    assert rows_with(rows, keys, "k").count() == 714
    assert rows_without(rows, keys, "k").count() == 5000 - 714
