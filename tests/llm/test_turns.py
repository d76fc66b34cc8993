"""Repair of conversations against all cheap edits; all turns are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest

from prospectlens.llm import turns

INITIALS, FAULTS = ("s", "u", "a", "x", ""), ("", "", "", "truncated", "duplicate", "blank")


def cheapest(rows: list[turns.Row]) -> tuple[int, str]:
    """Cost and letters of the best edits, by trying all of them up to four insertions in a row."""
    best = (math.inf, "")
    gaps = [range(3)] * (len(rows) + 1)
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and r.fault in ("blank", "duplicate") for e, r in zip(edits, rows, strict=True)):
            continue
        for inserted in itertools.product(*gaps):
            letters = "I" * inserted[0] + "".join(e + "I" * n for e, n in zip(edits, inserted[1:], strict=True))
            cost = sum(turns.COST[e] for e in letters)
            cost += sum(turns.BROKEN_OFF for e, r in zip(edits, rows, strict=True) if e != "D" and r.fault == "truncated")
            if (cost, letters) >= best:
                continue
            roles, place = [""], 0
            for letter in letters:
                kept = {"I": "ua", "R": "ua", "D": None}.get(letter, rows[place].initial if place < len(rows) else "")
                place += letter != "I"
                if kept is not None:
                    roles = [r + k for r in roles for k in (kept or "?")]
            if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                best = (cost, letters)
    return best


def test_repairs_are_the_cheapest_and_first():
    chance = random.Random(3)
    ends = {"": 0.0, "s": math.inf, "u": math.inf, "a": 0.0}
    for _ in range(150):
        rows = [turns.Row(chance.choice(INITIALS), chance.choice(FAULTS), 1) for _ in range(chance.randrange(5))]
        lattice = turns.Lattice(rows, ends, last=True)
        assert (lattice.prices[0][""], lattice.first_path("")[0]) == cheapest(rows)


CHAT = "conv_id long, turn long, role string, text string, cost string"


def repaired(spark, rows, partitions: int = 8):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        summary, left = turns.repair_conversations(spark.createDataFrame(rows, CHAT))
        found = {row.conv_id: row.asDict() for row in summary.collect()}
        lines = [(r.conv_id, r.role, r.text, r.edit) for r in left.orderBy("conv_id", "position").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])
    return found, lines


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hello!", ""), (1, 2, "assistant", "Hi.", ""),
        (2, 0, "user", "Hello?", ""), (2, 0, "user", "Hello?", ""), (2, 3, "assistant", "I thi", ""),
        (3, None, None, None, ""), (3, 4, "user", " \n", ""),
        (None, 1, "user", "No conversation.", ""),
    ]
    found, lines = repaired(spark, rows)
    assert found[1] == dict(conv_id=1, gaps=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit="KKK")
    assert found[2] == dict(conv_id=2, gaps=2, blank=0, duplicate=1, truncated=1, illegal=1, cost=7, audit="KDK")
    assert found[3] == dict(conv_id=3, gaps=0, blank=2, duplicate=0, truncated=0, illegal=1, cost=8, audit="DD")
    assert set(found) == {1, 2, 3}
    assert [line for line in lines if line[0] == 2] == [(2, "user", "Hello?", "K"), (2, "assistant", "I thi", "K")]


def test_a_conversation_over_many_pieces_is_repaired_as_one(spark):
    chance = random.Random(8)
    rows = [(7, t, chance.choice(["user", "assistant", "system", "user"]), f"Turn {t}.", "") for t in range(400)]
    rows += [(7, 399, *rows[399][2:])] * 50
    found, lines = repaired(spark, rows, partitions=13)
    ends = {"": 0.0, "s": math.inf, "u": math.inf, "a": 0.0}
    whole = [turns.Row(role[0], "", 1) for _, _, role, _, _ in rows[:400]] + [turns.Row(rows[-1][2][0], "duplicate", 50)]
    lattice = turns.Lattice(whole, ends, last=True)
    assert found[7]["cost"] == lattice.prices[0][""]
    assert found[7]["audit"] == lattice.first_path("")[0]
    assert found[7]["duplicate"] == 50
    assert re.fullmatch("s?(ua)+", "".join(role[0] for _, role, _, _ in lines))


@pytest.mark.parametrize("rows", [[], [(None, 1, "user", "Alone.", "")]])
def test_tables_without_conversations(spark, rows):
    assert repaired(spark, rows) == ({}, [])
