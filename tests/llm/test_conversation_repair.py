"""Conversation repair against a search through all repairs, on turns made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from salesledger.llm.conversation_repair import BLOCK, block_table, cheapest_edits, repair_plans, repaired_turns

PATTERN = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, key string, edits string"


def search(turns: str) -> tuple[str, int]:
    """The cheapest edits by trying them in order of cost, then of their letters."""
    open_, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(open_)
        if at == len(turns) and PATTERN.fullmatch(roles):
            return edits, cost
        # What the pattern still allows depends on the last role and on whether there is one.
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        options = [("I", 2, at, role) for role in "ua"]
        if at < len(turns):
            turn = turns[at]
            options.append(("D", 3, at + 1, ""))
            if turn != "-":
                extra = int(turn.isupper())
                options += [("K", extra, at + 1, turn.lower())] + [("R", 2 + extra, at + 1, role) for role in "ua"]
        for letter, more, to, role in options:
            if re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(open_, (cost + more, edits + letter, to, roles + role))


def test_edits_equal_a_search_through_all_repairs():
    draw = random.Random(5)
    cases = ["", "-", "s", "u", "a", "ss", "sua", "uaua", "auau", "o", "OOO", "-" * 7]
    cases += ["".join(draw.choices("suaoSUAO-", [1, 6, 6, 1, 1, 2, 2, 1, 2], k=draw.randint(1, 14))) for _ in range(1500)]
    for turns in cases:
        assert cheapest_edits(turns) == search(turns), turns


def test_few_cost_vectors_serve_all_blocks():
    assert len(block_table()) < 100 * 10**BLOCK
    edits, cost = cheapest_edits("ua" * 50_000 + "u")
    assert (edits, cost) == ("K" * 100_001 + "I", 2)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!")]
    rows += [(2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 5, "assistant", "So"), (2, 6, "user", " \n")]
    rows += [(3, None, None, None), (4, None, "user", "A."), (4, 3, "assistant", "B. \t"), (4, 4, "assistant", "B. \t")]
    rows += [(5, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)]  # a third of all rows and more
    rows += [(None, 1, "user", "x" * 100_000 + ".")]
    return spark.createDataFrame([(*r, "other", "columns") for r in rows], SCHEMA).repartition(4)


def test_plans_and_repaired_messages(turns):
    plans = repair_plans(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[2] == (4, 1, 1, 1, 2 - 1, 7, "KDKD")
    assert found[3] == (0, 1, 0, 0, 0, 3, "D")
    assert found[4] == (0, 0, 1, 0, 1, 3, "KKD")
    assert found[5] == (0, 0, 0, 0, 0, 0, "K" * 3000)
    assert found[None] == (0, 0, 0, 0, 0, 2, "KI")
    messages = {}
    for r in repaired_turns(turns, plans).collect():
        assert r.place == len(messages.setdefault(r.conv_id, []))
        messages[r.conv_id].append((r.role, r.text))
    assert set(messages) == {1, 2, 4, 5, None}
    assert messages[2] == [("user", "Why?"), ("assistant", "So")]
    assert messages[5] == [(("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)]
    assert messages[None] == [("user", "x" * 100_000 + "."), ("assistant", "")]


def test_an_empty_table_gives_an_empty_result(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_plans(none).count() == 0 and repaired_turns(none, repair_plans(none)).count() == 0
