"""Repairs the structure of conversations with the fewest edits: roles that don't take turns, blank,
repeated and cut-off messages.

A repaired conversation has an optional system message and then one or more pairs of a user's
and an assistant's message, or nothing at all.  The cheapest edits follow from the least cost
of finishing in each state of that pattern, computed from the last turn to the first.  Only
few such cost vectors differ in more than a constant.  So for every vector and every block of
:data:`BLOCK` turns the vector before the block is computed once, and conversations are
read by looking blocks up.  The edits are then traced from the first turn on, with each block
expanded backward from the vector behind it, so of equally cheap repairs the same one is found
whatever the blocks are.

Decisions need one byte of each turn.  The texts are shuffled once and streamed in order, so
memory doesn't grow with the texts of a conversation, however many turns it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby, islice, product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns in a block.
BLOCK = 3
#: Costs of the edits; keeping or changing the role of a cut-off message costs ``CUT_OFF`` more.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1

#: States of the pattern: nothing yet, after system, after user, after assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: The role that an inserted or changed message gets in each state.
_WANTED = ("user", "user", "assistant", "user")
_ALLOWED = {"su", "ua", "au"}

#: A turn is written as the initial of its role, in upper case when cut off; other roles are ``o``.
_GONE, _NOTHING = "-", "."  # a turn that must be deleted; filling of the first block
_TURNS = "suaoSUAO" + _GONE + _NOTHING

Costs = tuple[int, ...]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[q, _WANTED[q][0]]]) for q, c in enumerate(costs)]
    return tuple(costs)


_END = _with_inserts([0, 99, 99, 0])


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of the edits that use up a turn, in order of their letters."""
    yield "D", DELETE, state
    if turn != _GONE:
        extra = CUT_OFF * turn.isupper()
        if (kept := _NEXT.get((state, turn.lower()))) is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, _NEXT[state, _WANTED[state][0]]


def _before(turn: str, after: Costs) -> Costs:
    """The least costs of finishing before a turn, given those after it."""
    if turn == _NOTHING:
        return after
    return _with_inserts([min(cost + after[q] for _, cost, q in _edits(turn, state)) for state in range(4)])


@cache
def block_table() -> dict[tuple[Costs, str], tuple[Costs, int]]:
    """For every cost vector that can occur and every block: the vector before it and its constant.

    Vectors are normalised: their least cost is 0.
    """
    table, fresh = {}, [_END]
    known = set(fresh)
    blocks = ["".join(x) for x in product(_TURNS, repeat=BLOCK)]
    while fresh:
        after = fresh.pop()
        for block in blocks:
            costs = after
            for turn in reversed(block):
                costs = _before(turn, costs)
            least = min(costs)
            normal = tuple(c - least for c in costs)
            table[after, block] = normal, least
            if normal not in known:
                known.add(normal)
                fresh.append(normal)
    return table


@cache
def _traced(block: str, after: Costs, state: int) -> tuple[str, int]:
    """The letters of a block's edits from ``state`` on, and the state behind it."""
    costs = [after]
    for turn in reversed(block):
        costs.append(_before(turn, costs[-1]))
    letters = []
    for i, turn in enumerate(block):
        own, later = costs[BLOCK - i], costs[BLOCK - i - 1]
        while turn != _NOTHING:
            options = list(_edits(turn, state))
            options.insert(1, ("I", INSERT, _NEXT[state, _WANTED[state][0]]))
            letter, _, state = next(x for x in options if own[state] == x[1] + (own if x[0] == "I" else later)[x[2]])
            letters.append(letter)
            if letter != "I":
                break
    return "".join(letters), state


def cheapest_edits(turns: str) -> tuple[str, int]:
    """The edits of the cheapest repair, the least string of those equally cheap, and their cost.

    ``D`` deletes a turn, ``K`` keeps it, ``R`` changes its role and ``I`` inserts a message.
    """
    table, turns = block_table(), _NOTHING * (-len(turns) % BLOCK) + turns
    blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]
    behind, cost = [_END], 0
    for block in reversed(blocks):
        costs, least = table[behind[-1], block]
        behind.append(costs)
        cost += least
    cost += behind.pop()[_START]
    state, letters = _START, []
    for block in blocks:
        found, state = _traced(block, behind.pop(), state)
        letters.append(found)
    letters.append("I" * (_END[state] // INSERT))
    return "".join(letters), cost


WHITE_SPACE = " \t\n\x0b\f\r"
#: The order of the turns in a conversation.
ORDER = ("turn", "role", "key")


def _read(turns: DataFrame) -> DataFrame:
    """The turns with a key of their content; a null role or text is one space."""
    ids = [F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")]
    turns = turns.select(*ids, *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return turns.withColumn("key", F.struct(F.xxhash64("role", "text").alias("a"), F.hash("text", "role").alias("b")))


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """The rows of each conversation, streamed, from batches in which they follow one another."""
    rows = chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns], strict=True) for batch in batches)
    return groupby(rows, key=lambda row: row[0])


def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows packed into batches of bounded size."""
    for first in rows:
        columns = zip(first, *islice(rows, 999), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema.types, strict=True)], schema=schema)


def _plan(rows: Iterator[tuple]) -> tuple:
    """The counts and edits of one conversation, from its turns in order."""
    turns, counts, illegal, numbers, least, last, before = [], dict.fromkeys(("blank", "duplicate", "truncated", None), 0), 0, 0, None, None, None
    for _, turn, initial, fault in rows:
        counts[fault] += 1
        illegal += before is not None and before + initial not in _ALLOWED
        before = initial
        if turn is not None and turn != last:
            numbers, last, least = numbers + 1, turn, turn if least is None else least
        letter = initial if initial in ("s", "u", "a") else "o"
        turns.append(_GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    edits, cost = cheapest_edits("".join(turns))
    return last - least + 1 - numbers if numbers else 0, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, edits


def repair_plans(turns: DataFrame) -> DataFrame:
    """Every conversation's faults and the edits that repair it at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by number, null
    first, and those with equal numbers by role and a hash of their content.  A message is
    blank when it has nothing but white space, a duplicate when its role and text were there
    earlier, and truncated when its last other character isn't one of ``.!?``; the first of
    these faults counts.  Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles don't follow each
    other), ``cost`` and ``edits``, as :func:`cheapest_edits` writes them.  A null role or text
    counts as one space, and null ``conv_id`` are one conversation.  An empty table gives an
    empty result.
    """
    rows = _read(turns)
    body = F.btrim("text", F.lit(WHITE_SPACE))
    rows = rows.select("conv_id", *ORDER, (body == "").alias("blank"), F.right(body, F.lit(1)).isin(*".!?").alias("ended"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy("turn")) > 1
    fault = F.when(F.col("blank"), "blank").when(earlier, "duplicate").when(~F.col("ended"), "truncated")
    rows = rows.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([*[(name, pa.int64()) for name in names], ("edits", pa.string())])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(((conv_id, *_plan(own)) for conv_id, own in conversations(batches)), schema)

    rows = rows.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    return rows.mapInArrow(plan, ", ".join(f"{name} long" for name in names) + ", edits string")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The messages of a repaired conversation; the first row has its edits."""
    conv_id, _, edits = next(rows)
    state, place = _START, 0
    for letter in edits:
        _, role, text = (conv_id, "", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        role = role if letter == "K" else _WANTED[state]
        yield conv_id, place, letter, role, text
        state, place = _NEXT[state, role[0]], place + 1


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of all conversations after their edits.

    ``plans`` is the result of :func:`repair_plans` for the same ``turns``.  Returns ``conv_id``,
    ``place`` from 0, ``edit`` (``K``, ``R`` or ``I``), ``role`` and ``text``.  The messages of a
    conversation follow one another, in order, in one partition of the result.
    """
    rows = _read(turns).withColumn("edited", F.lit(True))
    edits = plans.select("conv_id", F.col("edits").alias("text"), F.lit(False).alias("edited"))
    rows = edits.unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "edited", *ORDER)
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(chain.from_iterable(_repaired(own) for _, own in conversations(batches)), schema)

    return rows.select("conv_id", "role", "text").mapInArrow(apply, "conv_id long, place long, edit string, role string, text string")
