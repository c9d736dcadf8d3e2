"""Conversation repair against an exhaustive search, on chats made up for the test."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from eventfuse.llm import conversations
from eventfuse.llm.conversations import judge_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, block string, key string, plan string"


def chats() -> list[tuple]:
    """Invented chats with missing, blank, repeated and cut-off turns, NULLs and unknown roles."""
    rng = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Hello.", "Why?", "Because!  ", "no end", " \n", "", None, "One. Two"]
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 12)):
            # Numbers far apart put one chat into several blocks.
            at = None if rng.random() < 0.05 else turn * (700 if conv and conv % 3 == 0 else 1)
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.6 else rng.choice(roles)
            text = f"Turn {turn}." if rng.random() < 0.5 else rng.choice(texts)
            rows += [(conv, at, role, text, "clash", "clash", "clash")] * (2 if rng.random() < 0.1 else 1)
    return rows


def cheapest(turns: list[tuple]) -> tuple:
    """(cost, edits, repaired turns, faults) by searching all edits of `turns`: (role, text) in order."""
    faults, seen = [], set()
    for role, text in turns:
        visible = (text or "").strip(" \t\n\r\v\f")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, before, out = heapq.heappop(heap)
        if at == len(turns) and before in ("", "a"):
            return cost, edits, [(r, t) for r, t in out], faults
        if (at, before) in done:
            continue
        done.add((at, before))
        role = "assistant" if before == "u" else "user"
        heapq.heappush(heap, (cost + 2, edits + "I", at, role[0], (*out, (role, ""))))
        if at < len(turns):
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, before, out))
            if faults[at] in ("", "truncated"):
                own, text = turns[at]
                more = cost + (faults[at] == "truncated")
                if own and own[0] in (role[0], *("s" * (before == ""))):
                    heapq.heappush(heap, (more, edits + "K", at + 1, own[0], (*out, (own, text))))
                heapq.heappush(heap, (more + 2, edits + "R", at + 1, role[0], (*out, (role, text))))


def test_repair_is_the_cheapest(spark):
    rows = chats()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    judged = judge_conversations(turns).cache()
    found = {r["conv_id"]: r for r in judged.collect()}
    left = {}
    for r in repaired_turns(turns, judged).collect():
        left.setdefault(r["conv_id"], []).append((r["block"] is not None, r["block"] or 0, r["place"], r["role"], r["text"]))
    keys = {(r["role"], r["text"]): bytes(r["k"]) for r in turns.select("role", "text", conversations._key().alias("k")).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", keys[r[2:4]]))
        cost, edits, repaired, faults = cheapest([r[2:4] for r in own])
        got = found[conv]
        assert (got["cost"], "".join(b["edits"] for b in got["blocks"])) == (cost, edits)
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {r[1] for r in own} - {None}
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = zip([(r[2] or "?")[0] for r in own], [(r[2] or "?")[0] for r in own[1:]], strict=False)
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in pairs)
        assert [t[3:] for t in sorted(left.get(conv, []), key=lambda t: t[:3])] == repaired
    judged.unpersist()


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert judge_conversations(turns).count() == 0
    assert repaired_turns(turns, judge_conversations(turns)).count() == 0


@pytest.mark.parametrize("piece", [1, 7, 4096])
def test_long_runs_are_unrolled_in_pieces(piece, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", piece)
    user, gone = "E", "G"  # a sound user turn, and a blank one
    cost, edits = conversations.Repairer().repair(user * 300 + gone * 50)
    assert len(edits) - edits.count("I") == 350
    # Of two users in a row, one becomes the assistant.
    assert cost == 150 * 2 + 50 * 3


def test_faults_are_told_by_whole_texts(spark):
    long = "word " * 200_000
    turns = spark.createDataFrame([(1, 0, "user", long + "a."), (1, 1, "assistant", long + "b")], "conv_id long, turn long, role string, text string")
    got = judge_conversations(turns).select("duplicate", "truncated", F.col("blocks.edits")[0].alias("edits")).first()
    assert tuple(got) == (0, 1, "KK")
