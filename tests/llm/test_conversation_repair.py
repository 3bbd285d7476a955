"""Conversation repair against every possible way to edit a short conversation. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from seriesmatch.llm.conversation_repair import repair_conversations, repair_plans, transcript_digests

ROLES = {"s": "system", "u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int, letters string"


def faults(turns):
    """The fault of every turn, in order."""
    found, seen = [], set()
    for role, text in turns:
        visible = (text or "").strip(" \t\n\v\f\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "none")
        seen.add((role, text))
    return found


def every_repair(turns):
    """Cost, edits and result of all ways to edit the turns, with up to two insertions in a row."""
    inserts = [()] + [(a,) for a in "ua"] + list(itertools.product("ua", repeat=2))
    choices = []
    for (role, text), fault in zip(turns, faults(turns)):
        ways = [(4, "D", None)]
        if fault in ("none", "truncated"):
            extra = 3 * (fault == "truncated")
            ways += [(extra, "K", (role, text)), (3 + extra, "R", ("user", text)), (3 + extra, "R", ("assistant", text))]
        choices.append(ways)
    for ways in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            cost, edits, result = 0, "", []
            for extra, way in itertools.zip_longest(added, ways):
                edits += "I" * len(extra)
                cost += 3 * len(extra)
                result += [(ROLES[r], "") for r in extra]
                if way:
                    cost, edits = cost + way[0], edits + way[1]
                    result += [way[2]] if way[2] else []
            if re.fullmatch("(s?(ua)+)?", "".join((r or " ")[0] for r, _ in result)):
                yield cost, edits, result


def test_cheapest_edits_of_all_short_conversations(spark):
    rng = random.Random(5)
    pool = [(r, t) for r in ("system", "user", "assistant", "tool", None) for t in ("Fine.", "cut", " ", None)]
    made = [[rng.choice(pool) for _ in range(rng.randint(1, 3))] for _ in range(60)]
    made += [[("user", "Hi."), ("user", "Hi.")], [("assistant", "Yes.")], [("system", "Be kind.")]]
    rows = [(k, place, role, text, "x", 1, "y") for k, turns in enumerate(made) for place, (role, text) in enumerate(turns)]
    plans, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    digests = {r.conv_id: r.sha256 for r in transcript_digests(repaired).collect()}
    found = {r.conv_id: r for r in plans.collect()}
    assert len(found) == len(made)
    for k, turns in enumerate(made):
        cost, edits, result = min(every_repair(turns), key=lambda way: way[:2])
        names = faults(turns)
        initials = [(r or " ")[0] for r, _ in turns]
        row = found[k]
        assert (row.cost, row.audit) == (cost, edits), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(names.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) and row.gaps == 0
        lines = "\n".join(f"{r}:{t}" for r, t in result)
        assert digests.get(k) == (hashlib.sha256(lines.encode()).hexdigest() if result else None)


@pytest.mark.parametrize("uses", [2, 5])
def test_rules_do_not_change_a_plan(uses):
    rng = np.random.default_rng(uses)
    sequences = [rng.choice([1, 2, 2, 1, 0, 5, 6, 9, 13], rng.integers(1, 60)) for _ in range(80)] + [np.full(500, 1), np.tile([1, 2], 700)]
    assert repair_plans(sequences, uses) == repair_plans(sequences, 10**9)


def test_odd_turns(spark):
    rows = [(1, None, "user", "Late?"), (1, 3, "user", "One."), (1, 9000, "assistant", "Two."), (1, 9000, "assistant", "Two."),
            (2, None, None, None), (3, -2, "user", "long " * 50_000 + "."), (3, 1, "", "No role.")]
    plans, repaired = repair_conversations(spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA))
    found = {r.conv_id: r for r in plans.collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].audit) == (8996, 1, "KIKKD")
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].cost) == (0, 1, "D", 4)
    assert (found[3].gaps, found[3].audit) == (2, "KR")
    texts = [(r.conv_id, r.place, r.role) for r in repaired.orderBy("conv_id", "place").collect()]
    assert texts == [(1, 1, "user"), (1, 2, "assistant"), (1, 3, "user"), (1, 4, "assistant"), (3, 1, "user"), (3, 2, "assistant")]


def test_no_turns(spark):
    plans, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert plans.count() == repaired.count() == transcript_digests(repaired).count() == 0
