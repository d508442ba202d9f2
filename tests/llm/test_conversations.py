"""Conversation repair against a search that keeps every equally cheap repair. All turns are made up."""

import hashlib
import random
import re

from spillway.llm.conversations import repairs, summaries

AFTER = {"s": 1, "u": 2, "a": 3}
ALLOWED = {0: "su", 1: "u", 2: "a", 3: "u"}
NAMES = {"u": "user", "a": "assistant"}


def merge(layer, state, cost, ways):
    old = layer.get(state)
    if old is None or cost < old[0]:
        layer[state] = cost, ways
    elif cost == old[0]:
        layer[state] = cost, old[1] | ways


def with_inserts(layer):
    """All states that up to three inserted turns reach."""
    for _ in range(3):
        for state, (cost, ways) in list(layer.items()):
            for role in ALLOWED[state].replace("s", ""):
                merge(layer, AFTER[role], cost + 3, {(edits + "I", (*kept, f"{NAMES[role]}:")) for edits, kept in ways})
    return layer


def expected(rows):
    """The summary of one conversation, rows (turn, role, text) being in order."""
    layer, seen, faults = {0: (0, {("", ())})}, set(), []
    for _, role, text in rows:
        blank, repeated = not text.strip(" \t\n\v\f\r"), (role, text) in seen
        late = 0 if re.search(r"[.!?]\s*\Z", text) else 3
        faults.append("blank" if blank else "duplicate" if repeated else "truncated" if late else None)
        seen.add((role, text))
        following = {}
        for state, (cost, ways) in with_inserts(layer).items():
            merge(following, state, cost + 4, {(edits + "D", kept) for edits, kept in ways})
            if blank or repeated:
                continue
            for new in ALLOWED[state]:
                if role[:1] == new:
                    merge(following, AFTER[new], cost + late, {(edits + "K", (*kept, f"{role}:{text}")) for edits, kept in ways})
                if new in NAMES:
                    merge(following, AFTER[new], cost + late + 3, {(edits + "R", (*kept, f"{NAMES[new]}:{text}")) for edits, kept in ways})
        layer = following
    ends = [v for state, v in with_inserts(layer).items() if state in (0, 3)]
    cost = min(c for c, _ in ends)
    audit, kept = min(way for c, ways in ends if c == cost for way in ways)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def results(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    return {r[0]: tuple(r)[1:] for r in summaries(repairs(df)).collect()}


def test_repairs_are_the_cheapest_and_first_by_initials(spark):
    rng = random.Random(7)
    roles = ["system", "user", "assistant", "user", "assistant", "tool"]
    texts = ["", " \n", "a.", "b!", "c?", "cut off", "long cut off", "d. \n"]
    rows = [(c, t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{t}.", "x") for c in range(700) for t in range(rng.randint(1, 9))]
    got = results(spark, rows)
    by = {}
    for c, t, role, text, _ in rows:
        by.setdefault(c, []).append((t, role, text))
    assert got == {c: expected(turns) for c, turns in by.items()}


def test_odd_turns(spark):
    rows = [(1, None, None, None, None), (1, None, "user", "Hi.", None), (1, 5, "assistant", "Yes.", None), (1, 5, "assistant", "Yes.", None),
            (None, 2, "user", "Alone.", None)]
    got = results(spark, rows)
    assert got[1] == expected([(None, "", ""), (None, "user", "Hi."), (5, "assistant", "Yes."), (5, "assistant", "Yes.")])
    assert got[None] == expected([(2, "user", "Alone.")])
    assert results(spark, []) == {}


def test_long_conversation_of_repeated_turns(spark):
    turns = [(0, "user", "Why?")] + [(i, "user", "Why?") for i in range(1, 30_000)] + [(30_000, "assistant", "So.")]
    got = results(spark, [(1, *t, None) for t in turns])[1]
    assert got[:7] == (0, 0, 29_999, 0, 29_999, 4 * 29_999, "K" + "D" * 29_999 + "K")
