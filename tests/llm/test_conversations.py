"""Repairs of small made-up conversations, against a search through all of them."""

from __future__ import annotations

import heapq
import random

from ledgerflow.llm.conversations import apply_audit, repair_conversations

SENTENCES = ["Yes.", "No!", "Why?", "It stops in", "", " \n", "Fine.\t"]


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and then least audit, by Dijkstra's search over (rows read, turns written)."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("delete" if not body or (role, text) in seen else "" if body[-1] in ".!?" else "cut")
        seen.add((role, text))
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, last = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit
        after = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for new in set(after) & set("ua"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, new))
        if at < len(rows):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last))
            extra = 5 if faults[at] == "cut" else 0
            if faults[at] != "delete":
                if rows[at][0][:1] and rows[at][0][0] in after:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, rows[at][0][0]))
                for new in set(after) & set("ua"):
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, new))
    raise AssertionError


def test_repairs_equal_a_full_search(spark):
    rng = random.Random(7)
    talks = {
        i: [(rng.choice(["system", "user", "assistant", "tool"]), rng.choice(SENTENCES)) for _ in range(rng.randint(1, 9))]
        for i in range(400)
    }
    talks[400] = [(role, f"Line {i}.") for i in range(1500) for role in ("user", "assistant")][:-1]
    rows = [(i, n, role, text, "other") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string"))
    found = {r.conv_id: r for r in found.collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        assert (found[i].cost, found[i].audit) == cheapest(talk)
        assert [tuple(t) for t in found[i].repaired] == apply_audit(talk, found[i].audit)
        initials = "".join(role[0] for role, _ in found[i].repaired)
        assert initials.removeprefix("s") == "ua" * (len(initials) // 2) and initials != "s"


def test_faults_nulls_and_repeated_rows(spark):
    rows = [
        (1, None, "system", "Be kind."),
        (1, 3, "user", "Hello?"),
        (1, 3, "user", "Hello?"),
        (1, 6, "assistant", "I am"),
        (None, None, None, None),
        (2, None, "user", "Only a question?"),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.asDict(recursive=True) for r in repair_conversations(table).collect()}
    assert found[1] == {
        "conv_id": 1, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 6, "audit": "RRDD",
        "repaired": [{"role": "user", "text": "Be kind."}, {"role": "assistant", "text": "Hello?"}],
    }
    assert (found[None]["blank"], found[None]["audit"], found[None]["repaired"]) == (1, "D", [])
    assert (found[2]["gaps"], found[2]["cost"], found[2]["audit"]) == (0, 2, "D")
    assert repair_conversations(table.limit(0)).collect() == []
