"""The conversation trie against a plain dictionary of all beginnings, on small made-up chats."""

import collections
import hashlib
import random

import pytest

from ledgerline.llm.conversation_trie import build_trie, trie_report

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _expected(chats):
    """Every node by its turns: smallest id, depth, parent's id, counts, bytes saved and digest of ends."""
    members, totals, found = collections.defaultdict(list), {}, []
    for chat, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(chat)
    for turns in sorted(members, key=len, reverse=True):
        children = [c for c in members if c and c[:-1] == turns]
        saved = (len(members[turns]) - 1) * len(turns[-1][1].encode()) if turns else 0
        totals[turns] = sum(totals[c][0] for c in children) or 1, sum(totals[c][1] for c in children) + saved
        ends = ",".join(str(c) for c in sorted(members[turns]) if chats[c] == turns)
        found.append((min(members[turns]), len(turns), min(members[turns[:-1]]) if turns else None, len(members[turns]),
                      len(children), *totals[turns], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: many share a first turn, a dozen are copies, some have NULLs or ties, one is long."""
    random.seed(13)
    rows = []
    for chat in range(120):
        for turn in range(random.randrange(1, 6)):
            text = "hello" if turn == 0 and chat % 3 else random.choice(["été", "no", "", None])
            rows.append((chat, random.choice([turn, None]), random.choice(["user", "assistant", None]), text, "x"))
    rows += [(chat, turn, "user", f"copy {turn}", "x") for chat in range(200, 212) for turn in range(4)]
    rows += [(300, turn, "user", "again", "x") for turn in range(300)]
    return rows + [rows[0], (None, 1, "user", "no conversation", "x")]


@pytest.mark.parametrize("limit", [1, 5, 100_000])
def test_nodes_match_brute_force(spark, rows, limit):
    """From every shared beginning being a head to one container for all."""
    chats = {7000: (), **{r[0]: [] for r in rows if r[0] is not None}}
    for chat, turn, role, text, _ in rows:
        if chat is not None:
            chats[chat].append(((turn is not None, turn or 0), role or "", text or ""))
    chats = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in chats.items()}
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = table.select("conv_id").unionByName(spark.createDataFrame([(7000,)], "conv_id long"))
    assert sorted((tuple(r) for r in trie_report(table, ids, limit).collect()), key=repr) == _expected(chats)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    trie = build_trie(empty, empty)
    assert trie.nodes.count() == 0 and trie.ends.count() == 0
