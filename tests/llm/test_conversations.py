"""Repaired conversations against a search through all repairs. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from gamelake.llm import conversations

ROLES = ["system", "user", "assistant", "tool", None]
TEXTS = ["Fine.", "Good!", "Cut off", " \n", None, "", "Done. \n", "Why?"]


def _faults(rows):
    seen, found = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        found.append(fault)
    return found


def _cheapest(rows, faults):
    """Cost, edits and turns of the best repair, by trying every one up to a cost that deleting all never exceeds."""
    best = (3 * len(rows), "D" * len(rows), [])

    def search(i, cost, edits, turns, new):
        nonlocal best
        if (cost, edits) > best[:2] and cost >= best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(t[0][:1] or "?" for t in turns)):
            best = min(best, (cost, edits, turns))
        if new < 2:
            for role in ("user", "assistant"):
                search(i, cost + 2, edits + "I", [*turns, (role, "")], new + 1)
        if i < len(rows):
            role, text = rows[i]
            search(i + 1, cost + 3, edits + "D", turns, 0)
            if faults[i] not in ("blank", "duplicate"):
                kept = cost + (faults[i] == "truncated")
                search(i + 1, kept, edits + "K", [*turns, (role, text)], 0)
                for other in ("user", "assistant"):
                    search(i + 1, kept + 2, edits + "R", [*turns, (other, text)], 0)

    search(0, 0, "", [], 0)
    return best


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(1)
    rows = [(c, rng.choice([None, *range(9)]), rng.choices(ROLES, [1, 5, 5, 1, 1])[0], rng.choices(TEXTS, [9, 5, 3, 1, 1, 1, 3, 3])[0], 1) for c in range(150) for _ in range(rng.randrange(1, 6))]
    rows += [(None, 3, "user", "No conversation.", 1), (None, 1, "assistant", "Yes.", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")
    by = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by[conv].append((-1 if turn is None else turn, " " if role is None else role, " " if text is None else text))
    got = {r["conv_id"]: r for r in conversations.repair_summaries(table).collect()}
    assert got.keys() == by.keys()
    for conv, found in by.items():
        found.sort(key=lambda r: (r[0], r[1].encode(), r[2].encode()))
        turns = [t for t, *_ in found if t >= 0]
        own = [r[1:] for r in found]
        faults = _faults(own)
        cost, edits, repaired = _cheapest(own, faults)
        initials = [r[0][:1] for r in own]
        want = (
            conv,
            max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost,
            edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest(),
        )
        assert tuple(got[conv]) == want, own


def test_state_carries_across_batches_of_a_long_conversation(spark):
    # All turns are the user's, so every second one is given to the assistant; the odd one gets an answer.
    rows = spark.range(25_001).selectExpr("7 AS conv_id", "id AS turn", "'user' AS role", "concat('Turn ', id, '.') AS text")
    found = conversations.repair_summaries(rows).first()
    assert (found["cost"], found["illegal"], found["gaps"]) == (25_002, 25_000, 0)
    assert found["audit"] == "KI" + "KR" * 12_500
    kept = conversations.edited_turns(rows).where("edit <> 'D'").orderBy("place").count()
    assert kept == 25_002
    nothing = conversations.repair_summaries(rows.limit(0))
    assert nothing.count() == 0 and nothing.schema["conv_id"].dataType == rows.schema["conv_id"].dataType
