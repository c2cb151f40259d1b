"""Repair the structure of chat conversations at the least cost.

A repaired conversation is empty, or has an optional system turn and then pairs of user
and assistant. Its rows are kept, deleted or given another role, and empty turns are
inserted, each edit at its cost (``EDIT_COSTS``).

What the repair depends on is a conversation's signature: one letter for each row, by role
and fault. All signatures are read from their ends and sorted, so those that end alike
share the nodes of one automaton (a DAWG of suffixes). The cost to go and the best next
edit are computed once for each node and grammar state, for all conversations that pass it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.hot_keys import join_by_frequency
from ledgerflow.operators.work_tables import written

#: Delete, Insert, Keep and Rerole. Of equally cheap repairs, the one whose initials come first wins.
EDIT_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
#: What a row costs that ends in the middle of a sentence and is not deleted.
TRUNCATED_COST = 5
WHITE_SPACE = " \t\n\v\f\r"
#: Grammar states are named by the last turn's role: none yet, system, user or assistant.
STATES = ["", "s", "u", "a"]
#: The role that a new or rewritten turn takes in each state.
WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: The letter of rows that must be deleted; other letters are a role's initial, in upper case if the row is truncated.
_DELETED = "x"
_PAIRS = {"su", "ua", "au"}
_TURNS = "array<struct<turn: bigint, role: string, text: string>>"
_REPAIRED = "array<struct<role: string, text: string>>"

Node = dict[str, tuple[int, str]]


def _inserted(node: Node) -> Node:
    """The node with inserted turns, wherever these are cheaper than what it offers."""
    for _ in STATES:
        for state, best in node.items():
            node[state] = min(best, (EDIT_COSTS["I"] + node[WANTED[state]][0], "I"))
    return node


def end_node() -> Node:
    never = (1 << 60, "")
    return _inserted({state: (0, "") if state in ("", "a") else never for state in STATES})


def node_before(letter: str, following: Node) -> Node:
    """The automaton node of a suffix that begins with ``letter``: cost to go and best edit for each state."""
    node = {state: (EDIT_COSTS["D"] + following[state][0], "D") for state in STATES}
    if letter != _DELETED:
        role, extra = letter.lower(), TRUNCATED_COST if letter.isupper() else 0
        for state, best in node.items():
            wanted = WANTED[state]
            options = [best, (EDIT_COSTS["R"] + extra + following[wanted][0], "R")]
            if role == wanted or (role, state) == ("s", ""):
                options.append((EDIT_COSTS["K"] + extra + following[role][0], "K"))
            node[state] = min(options)
    return _inserted(node)


def _best_audit(nodes: list[Node], signature: str) -> str:
    """The edits along the path from the whole signature to its end; ``nodes`` begins with the end."""
    edits, state, at = [], "", 0
    while edit := nodes[len(signature) - at][state][1]:
        edits.append(edit)
        if edit in "IR":
            state = WANTED[state]
        elif edit == "K":
            state = signature[at].lower()
        at += edit != "I"
    return "".join(edits)


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of signatures that arrive sorted by their reversed letters.

    Only the nodes of the latest signature are held: a suffix that it doesn't share is not met again.
    """
    nodes, last = [end_node()], ""
    for batch in batches:
        found = []
        for letters in batch.column("reversed").to_pylist():
            shared = 0
            while shared < min(len(last), len(letters)) and last[shared] == letters[shared]:
                shared += 1
            del nodes[shared + 1 :]
            for letter in letters[shared:]:
                nodes.append(node_before(letter, nodes[-1]))
            last = letters
            found.append((nodes[-1][""][0], _best_audit(nodes, letters[::-1])))
        cost, audit = zip(*found) if found else ((), ())
        yield pa.record_batch(
            [batch.column("signature"), batch.column("n"), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
            ["signature", "n", "cost", "audit"],
        )


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the faults of each conversation and write its signature."""
    for batch in batches:
        found = []
        for turns in batch.column("turns").to_pylist():
            seen, letters, initials = set(), [], []
            blank = duplicate = truncated = 0
            for turn in turns:
                role, text = turn["role"] or "", turn["text"] or ""
                initial, body = role[:1], text.rstrip(WHITE_SPACE)
                letter = initial if initial and initial in "sua" else "o"
                if not body:
                    blank += 1
                    letter = _DELETED
                elif (role, text) in seen:
                    duplicate += 1
                    letter = _DELETED
                elif body[-1] not in ".!?":
                    truncated += 1
                    letter = letter.upper()
                seen.add((role, text))
                letters.append(letter)
                initials.append(initial)
            illegal = sum(a + b not in _PAIRS for a, b in zip(initials, initials[1:]))
            numbers = {turn["turn"] for turn in turns} - {None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            found.append((gaps, blank, duplicate, truncated, illegal, "".join(letters)))
        names = ["gaps", "blank", "duplicate", "truncated", "illegal"]
        columns = [pa.array([row[k] for row in found], pa.int64()) for k in range(len(names))]
        yield pa.record_batch(
            [*batch.columns, *columns, pa.array([row[-1] for row in found], pa.string())],
            [*batch.schema.names, *names, "signature"],
        )


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    repaired, state, rows = [], "", iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[WANTED[state]]
        repaired.append((role, text))
        state = role[0]
    return repaired


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for turns, audit in zip(batch.column("turns").to_pylist(), batch.column("audit").to_pylist()):
            rows = apply_audit([(t["role"] or "", t["text"] or "") for t in turns], audit)
            found.append([{"role": role, "text": text} for role, text in rows])
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        kept = [name for name in batch.schema.names if name not in ("turns", "signature")]
        yield pa.record_batch([*map(batch.column, kept), pa.array(found, kind)], [*kept, "repaired"])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conv_id of ``rows`` (conv_id, turn, role, text; other columns are ignored).

    Rows are taken by turn, nulls first, then by role and text. Null roles and texts count as
    empty, and null ids are one conversation. A row's first fault counts: ``blank`` (white
    space only) and ``duplicate`` (role and text as in an earlier row) rows are always deleted,
    ``truncated`` ones (no sentence end) cost more. ``gaps`` are missing turn
    numbers and ``illegal`` neighbours whose roles may not follow each other, both before the repair. ``cost`` and ``audit``
    (initials of the edits) describe the cheapest repair, ``repaired`` holds its turns. An
    empty table gives no rows. A conversation is one value of the result, so it has to fit into a task.
    """
    kind = dict(rows.dtypes)["conv_id"]
    turn = F.struct(F.col("turn").cast("long").alias("turn"), "role", "text")
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    faults = "gaps long, blank long, duplicate long, truncated long, illegal long"
    signed = written(turns.mapInArrow(_signed, f"conv_id {kind}, turns {_TURNS}, {faults}, signature string"), "signatures")
    signatures = signed.groupBy("signature").agg(F.count("*").alias("n")).withColumn("reversed", F.reverse("signature"))
    signatures = signatures.repartitionByRange("reversed").sortWithinPartitions("reversed")
    audits = written(signatures.mapInArrow(_audited, "signature string, n long, cost long, audit string"), "audits")
    joined = join_by_frequency(signed, audits, "signature", "n")
    return joined.select("conv_id", "turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit").mapInArrow(
        _repaired, f"conv_id {kind}, {faults}, cost long, audit string, repaired {_REPAIRED}"
    )
