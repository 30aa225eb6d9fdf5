"""Conversation repair against a plain search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from wardflow.llm import conversations
from wardflow.llm.conversations import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def plain_repair(rows):
    """The least (cost, letters) over all edits, by search; at most two inserts in a row can help."""
    faults = plain_faults(rows)

    @cache
    def best(at, roles, inserts):
        """``roles`` is what matters of the roles so far: '', 's', 'u' or 'a'."""
        ways = []
        if at == len(rows) and roles in ("", "a"):
            ways.append((0, ""))
        follow = lambda role: role == ("a" if roles == "u" else "u") or (role == "s" and roles == "")

        def way(price, letter, then):
            ways.append((price + then[0], letter + then[1]))

        if inserts < 3:
            for role in "ua":
                if follow(role):
                    way(5, "I", best(at, role, inserts + 1))
        if at < len(rows):
            way(2, "D", best(at + 1, roles, 0))
            if faults[at] not in ("blank", "duplicate"):
                price = 5 if faults[at] else 0
                if follow(rows[at][1][:1]):
                    way(price, "K", best(at + 1, rows[at][1][:1], 0))
                for role in "ua":
                    if follow(role):
                        way(price + 1, "R", best(at + 1, role, 0))
        return min(ways, default=(10**6, ""))

    return best(0, "", 0)


def plain_audit(rows):
    """All columns of the audit but the id, for rows of (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, initials = plain_faults(rows), [role[:1] for _, role, _ in rows]
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, letters = plain_repair(rows)
    left, repaired, before = iter(rows), [], ""
    for letter in letters:
        _, role, text = next(left) if letter != "I" else (None, "", "")
        if letter != "D":
            if letter != "K":
                role = "assistant" if before == "u" else "user"
            repaired.append(f"{role}:{text}")
            before = role[:1]
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in repaired))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, letters, hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def test_random_conversations_match_the_plain_search(spark):
    rng = random.Random(3)
    texts = ["Hello.", "Yes!", "No?", "and then", "", " \n\t", "Ünd so.", "What \x0b", "a. ", " "]
    roles = ["user", "assistant", "system", "tool", "user", "assistant", ""]
    data = {number: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
                     for _ in range(rng.randint(1, 9))] for number in range(400)}
    rows = [(number, *row) for number, turns in data.items() for row in turns]
    rng.shuffle(rows)
    got = {r[0]: tuple(r[1:]) for r in audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {number: plain_audit(turns) for number, turns in data.items()}


def test_given_conversations_match_the_plain_search(spark, sf001):
    table = spark.read.parquet(f"{sf001}/conversations.parquet").filter("turn % 5 != 3")
    data = {}
    for row in table.collect():
        data.setdefault(row.conv_id, []).append((row.turn, row.role, row.text))
    got = {r[0]: tuple(r[1:]) for r in audit_conversations(table).collect()}
    assert got == {number: plain_audit(turns) for number, turns in data.items()}


@pytest.mark.parametrize("spill", [7, 1 << 22])
def test_long_conversations_need_no_more_memory(monkeypatch, spill):
    """The bytes read back from disk give the same repair; roles are such that no edit is settled early."""
    monkeypatch.setattr(conversations, "SPILL_BYTES", spill)
    rng = random.Random(4)
    roles = [rng.choice(["user", "assistant", "tool", "tool"]) for _ in range(150)]
    rows = [(number, role, f"{number}.") for number, role in enumerate(roles)]
    edits = conversations.Edits()
    for _, role, _ in reversed(rows):
        edits.look_back(role[:1], None)
    steps = [step for row in rows for step in edits.apply(*row)] + list(edits.finish())
    assert (edits.cost, "".join(step.edit for step in steps)) == plain_repair(rows)


def test_repaired_turns_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, None, "Well."), (1, 3, "user", None), (1, None, "system", "Be kind."),
            (None, 5, "assistant", "Who?"), (2, 1, "user", ""), (3, 1, "user", "x" * 300_000 + "."), (3, 2, "assistant", "y.")]
    table = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA + ", place string")
    got = sorted(map(tuple, repair_conversations(table).collect()))
    assert [(*r[:5], len(r[5])) for r in got] == [
        (1, 1, "K", None, "system", 8), (1, 2, "K", 0, "user", 3), (1, 3, "R", 2, "assistant", 5),
        (3, 1, "K", 1, "user", 300_001), (3, 2, "K", 2, "assistant", 2)]
    assert repair_conversations(table.limit(0)).count() == 0


def test_named_conversations_without_rows_are_reported(spark):
    ids = spark.createDataFrame([(7,), (7,), (None,), (8,)], "conv_id long")
    rows = spark.createDataFrame([(8, 0, "user", "Hi.")], SCHEMA)
    got = {r.conv_id: r for r in audit_conversations(rows, ids).collect()}
    assert set(got) == {None, 7, 8}
    assert tuple(got[7])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got[8].audit == "D"
