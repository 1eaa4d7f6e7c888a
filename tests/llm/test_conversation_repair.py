"""Conversation repair against a search over all edits, on small made-up chats."""

import hashlib
import heapq
import random
import re

import pytest

from ledgerline.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, step string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def _faults(turns):
    seen = set()
    for _, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
        yield ("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))


def _cheapest(turns):
    """Cost, edits and turns of the best repair, by trying the cheapest and least edits first."""
    faults, queue, done = list(_faults(turns)), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, result = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, result
        if (at, last) in done:
            continue
        done.add((at, last))
        inserted = NEXT[last][-1]
        heapq.heappush(queue, (cost + 2, edits + "I", at, inserted, (*result, (inserted, ""))))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last, result))
            if faults[at] in (None, "truncated"):
                cost += faults[at] is not None
                heapq.heappush(queue, (cost + 2, edits + "R", at + 1, inserted, (*result, (inserted, text))))
                if role and role[0] in NEXT[last]:
                    heapq.heappush(queue, (cost, edits + "K", at + 1, role[0], (*result, (role[0], text))))


def _expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
    faults, (cost, edits, result) = list(_faults(turns)), _cheapest(turns)
    first = [(role or "?")[0] for _, role, _ in turns]
    numbers = {t for t, *_ in turns if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(first, first[1:])), cost, edits,
            hashlib.sha256("\n".join(f"{NAMES[r]}:{t}" for r, t in result).encode()).hexdigest())


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: every role, NULLs, blanks, repeated and unfinished turns, gaps, ties and exact copies of rows."""
    random.seed(11)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "Fine. \t", "x" * 70 + ".", "y" * 70 + "!"]
    rows = []
    for chat in [*range(150), None]:
        for turn in range(random.randrange(1, 14)):
            rows += [(chat, random.choice([turn, turn, turn, turn + 3, None]), random.choice(roles), random.choice(texts), "kept")] \
                * random.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("block", [1, 3, 4096])
def test_repairs_are_the_cheapest(spark, chats, block, monkeypatch):
    """Also when conversations are longer than a block, so that stored checkpoints are needed."""
    repair = conversation_repair.repair_conversations
    monkeypatch.setattr(conversation_repair, "repair_conversations", lambda turns: repair(turns, block=block))
    table = spark.createDataFrame(chats, SCHEMA).repartition(5)
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(table, table).collect()}
    grouped = {}
    for chat, *turn, _ in chats:
        grouped.setdefault(chat, []).append(tuple(turn))
    assert found == {chat: _expected(turns) for chat, turns in grouped.items()}


def test_edits_carry_whole_turns(spark, chats):
    """Every turn is in exactly one edit with all its columns; inserted ones have none."""
    edits = conversation_repair.repair_conversations(spark.createDataFrame(chats, SCHEMA)).collect()
    assert sorted(map(repr, chats)) == sorted(repr(tuple(e.source)) for e in edits if e.edit != "I")
    assert all(e.source is None and e.role in ("user", "assistant") for e in edits if e.edit == "I")
    assert all((e.role is None) == (e.edit == "D") for e in edits)


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_conversations(empty).count() == 0
    ids = spark.createDataFrame([(7,), (7,), (None,)], "conv_id long")
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert sorted(map(repr, (tuple(r) for r in conversation_repair.repair_report(empty, ids).collect()))) == sorted(
        [repr((7, *nothing)), repr((None, *nothing))])
