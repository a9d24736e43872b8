"""Repaired conversations against a search over all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from innsight.llm.conversations import conversation_digests, least_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string, codes long"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def all_repairs(codes):
    """Cost, audit and output roles of every way to edit the turns, with up to two insertions at a place."""
    inserts = [(3 * n, "I" * n, "".join(p)) for n in range(3) for p in product("ua", repeat=n)]
    ways = inserts
    for code in codes:
        edits = [(4, "D", "")]
        if not code.isdigit():
            extra = 3 if code.isupper() else 0
            edits += [(extra, "K", code.lower()), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        ways = [(a + b + c, x + y + z, p + q + r) for a, x, p in ways for b, y, q in edits for c, z, r in inserts]
    return ways


def test_least_repair_against_all_edits():
    cases = ["", *"suaxSUAX1234", *("".join(p) for p in product("suaUA2", repeat=2)), "uua", "aau", "sas", "UxA", "a2u"]
    for codes in cases:
        want = min((cost, audit) for cost, audit, roles in all_repairs(codes) if SOUND.match(roles))
        assert least_repair(codes) == want, codes


def walk(turns):
    """Report and repaired conversation, turn by turn."""
    turns = sorted(((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns))
    codes, seen, counts = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in turns:
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        codes += (str("suax".index(initial) + 1) if fault in ("blank", "duplicate")
                  else initial.upper() if fault else initial)
    cost, audit = least_repair(codes)
    rest, out = list(turns), []
    for edit in audit:
        want = "assistant" if out and out[-1][0][0] == "u" else "user"
        if edit == "I":
            out.append((want, ""))
            continue
        _, _, role, text = rest.pop(0)
        if edit != "D":
            out.append((want if edit == "R" else role, text))
    numbers = {n for known, n, _, _ in turns if known}
    pairs = [a[2][:1] + b[2][:1] for a, b in zip(turns, turns[1:])]
    return {**counts, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "cost": cost,
            "audit": audit, "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()}


def made_up(rng):
    texts = ["Hello there.", "How are you?", "Fine", " ", "", None, "No way!\t\n", "cut o", "Ünïcode.", "end.\n "]
    return [(rng.choice([None, *range(12)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
             rng.choice(texts) if rng.random() < .4 else f"Text {rng.random()}.") for _ in range(rng.randint(1, 9))]


def test_repair_against_a_walk(spark, monkeypatch):
    monkeypatch.setattr("innsight.llm.conversations.BLOCK", 4)
    rng = random.Random(8)
    conversations = {i: made_up(rng) for i in range(150)}
    conversations[500] = [(1, "user", "Same again.")] * 40 + [(2, "assistant", "Yes.")]
    conversations[501] = [(i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 301) if i % 7]
    conversations[None] = [(1, "user", "Nobody's turn?"), (2, "user", "Nor this.")]
    rows = [(i, *t, "x", 1) for i, turns in conversations.items() for t in turns]
    rng.shuffle(rows)
    got = {r["conv_id"]: r.asDict() for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(conversations)
    for i, turns in conversations.items():
        assert {k: v for k, v in got[i].items() if k != "conv_id"} == walk(turns), i


def test_no_turns(spark):
    repaired, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.collect() == [] and report.collect() == []
