"""Repair of conversations at the least cost, as shortest paths found by an auction.

A conversation should be an optional system message followed by pairs of a user's and an assistant's turn. Its rows can
be kept, given another role or deleted, and empty turns can be inserted, each at a price. A node of the lattice is a
place between two rows together with the last role so far; an edit is an arc, and the cheapest repair a shortest path.

The auction keeps a price per node, never above the true distance to the end. A path starts at a node and is extended
over the arc that looks cheapest; where every arc costs more than the node's price, the price rises and the path shrinks
by that node. A path that reaches a node of known distance settles all nodes on it. With all prices final, the arcs that
cost exactly the difference of their prices make up the shortest paths, and the first of them in order of their letters
is read off from the start.

Conversations of any length are cut into pieces at the bounds of a sort. A piece is solved for each role that may come
before it and each that it may end with, which is all that its neighbours need to know about it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectlens.session import materialize

DELETE, INSERT, KEEP, RENAME = "DIKR"
#: What edits cost; a kept row that breaks off costs BROKEN_OFF more.
COST = {DELETE: 4, INSERT: 3, KEEP: 0, RENAME: 3}
BROKEN_OFF = 3
#: The last role so far: none, system, user or assistant, by initial; and the turn that has to come next.
STATES = ("", "s", "u", "a")
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: What a conversation may end with, and pairs of neighbours that may occur.
COMPLETE = ("", "a")
LEGAL = {"su", "ua", "au"}
#: White space that makes a text blank.
BLANKS = " \t\n\v\f\r"


class Row(NamedTuple):
    """A row as the solver sees it: the initial of its role, its fault, and how many equal rows it stands for."""

    initial: str
    fault: str
    copies: int


class Arc(NamedTuple):
    letters: str
    cost: float
    place: int
    state: str


class Lattice:
    """The edits of one piece of a conversation.

    ``ends`` is what it costs to finish from each state behind the piece. Only the last piece inserts turns behind its
    last row; others leave that to the next one.
    """

    def __init__(self, rows: list[Row], ends: dict[str, float], last: bool):
        self._rows, self._ends, self._last = rows, ends, last
        self.prices = self._auction()

    def _arcs(self, place: int, state: str) -> Iterator[Arc]:
        if place < len(self._rows) or self._last:
            yield Arc(INSERT, COST[INSERT], place, FOLLOWS[state])
        if place == len(self._rows):
            return
        row = self._rows[place]
        yield Arc(DELETE * row.copies, COST[DELETE] * row.copies, place + 1, state)
        if row.fault in ("blank", "duplicate"):
            return
        extra = BROKEN_OFF if row.fault == "truncated" else 0
        if row.initial == FOLLOWS[state] or (row.initial == "s" and not state):
            yield Arc(KEEP, COST[KEEP] + extra, place + 1, row.initial)
        yield Arc(RENAME, COST[RENAME] + extra, place + 1, FOLLOWS[state])

    def _auction(self) -> list[dict[str, float]]:
        """The least cost from every node to the end."""
        end = len(self._rows)
        prices = [dict.fromkeys(STATES, 0.0) for _ in range(end + 1)]
        settled = set()
        # after a turn there is no way back to the states before the first
        hopeless = {"ua": self._ends["u"] == self._ends["a"] == math.inf}
        hopeless["s"] = hopeless["ua"] and self._ends["s"] == math.inf
        for place in range(end, -1, -1):
            for state in (state for states, none in hopeless.items() if none for state in states):
                prices[place][state] = math.inf
                settled.add((place, state))
            for state in STATES:
                path = [] if (place, state) in settled else [(place, state)]
                while path:
                    node = path[-1]
                    if node in settled:
                        settled.update(path)
                        break
                    best, following = self._ends[node[1]] if node[0] == end else math.inf, None
                    for arc in self._arcs(*node):
                        if arc.cost + prices[arc.place][arc.state] < best:
                            best, following = arc.cost + prices[arc.place][arc.state], (arc.place, arc.state)
                    if prices[node[0]][node[1]] < best < math.inf:
                        prices[node[0]][node[1]] = best
                        if len(path) > 1:
                            path.pop()
                    elif following is None:  # the end itself, or no way to it
                        prices[node[0]][node[1]] = best
                        settled.add(node)
                    else:
                        path.append(following)
        return prices

    def first_path(self, state: str) -> tuple[str, str]:
        """The cheapest edits from ``state`` on, the first in order of their letters, and the state behind them."""
        place, letters = 0, []
        while place < len(self._rows) or (self._last and self.prices[place][state] != self._ends[state]):
            price = self.prices[place][state]
            tight = [arc for arc in self._arcs(place, state) if arc.cost + self.prices[arc.place][arc.state] == price]
            arc = min(tight)
            letters.append(arc.letters)
            place, state = arc.place, arc.state
        return "".join(letters), state


def _costs(rows: list[Row], last: bool) -> list[list[float]]:
    """For each state that a piece can end with, the least cost from each state before it."""
    if last:
        ends = {state: 0.0 if state in COMPLETE else math.inf for state in STATES}
        return [[Lattice(rows, ends, last).prices[0][state] for state in STATES]]
    found = []
    for wanted in STATES:
        ends = {state: 0.0 if state == wanted else math.inf for state in STATES}
        found.append([Lattice(rows, ends, last).prices[0][state] for state in STATES])
    return found


def _illegal(rows: list[Row]) -> int:
    """Neighbours within a piece that may not follow each other."""
    within = sum(row.copies - 1 for row in rows)  # no role may follow itself
    return within + sum(a.initial + b.initial not in LEGAL for a, b in zip(rows, rows[1:], strict=False))


def _solved(rows, last):
    rows = [Row(r.initial, r.fault, r.copies) for r in rows]
    return _costs(rows, last), _illegal(rows), rows[0].initial, rows[-1].initial


def _put_together(pieces):
    """Costs behind every piece of a conversation, from the last one back, and its whole cost."""
    ends, found = None, []
    for piece in reversed(pieces):
        found.append((piece.piece, ends))
        costs = piece.solved.costs
        ends = costs[0] if ends is None else [min(e + c[s] for e, c in zip(ends, costs, strict=True)) for s in range(len(STATES))]
    between = sum(a.solved.last + b.solved.first not in LEGAL for a, b in zip(pieces, pieces[1:], strict=False))
    return int(ends[0]), between + sum(p.solved.illegal for p in pieces), found


def _traced(rows, ends):
    """The edits of a piece for each state before it that leads to the end, and the state behind them."""
    last = ends is None
    ends = [0.0 if state in COMPLETE else math.inf for state in STATES] if last else ends
    lattice = Lattice([Row(r.initial, r.fault, r.copies) for r in rows], dict(zip(STATES, ends, strict=True)), last)
    return [lattice.first_path(state) if lattice.prices[0][state] < math.inf else None for state in STATES]


def _chosen(pieces):
    """The edits of every piece of a conversation, given what the pieces before it end with."""
    state, found = "", []
    for piece in pieces:
        traced = piece.traced[STATES.index(state)]
        found.append((piece.piece, state, traced.edits))
        state = traced.state
    return found


def _edited(rows, state, edits):
    """The turns that the edits of a piece leave; ``row`` is null for an inserted one, ``role`` for a kept one."""
    found, waiting, place = [], 0, -1
    for edit in edits:
        if edit == INSERT:
            state = FOLLOWS[state]
            found.append((None, ROLES[state], edit))
            continue
        if not waiting:
            place += 1
            waiting = rows[place].copies
        waiting -= 1
        if edit != DELETE:
            state = rows[place].initial if edit == KEEP else FOLLOWS[state]
            found.append((rows[place].row, None if edit == KEEP else ROLES[state], edit))
    return found


def _faults(rows: DataFrame) -> DataFrame:
    """Distinct rows with their first fault and how many there are; equal rows behind the first are rows of their own."""
    counted = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("n"))
    order = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    counted = materialize(counted.withColumn("same", F.md5("text")), "distinct-turns")
    first = counted.groupBy("conv_id", "role", "same").agg(F.min(order).alias("first"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (
        F.when(end == "", "blank").when(order != F.col("first"), "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    )
    judged = counted.join(first, ["conv_id", "role", "same"]).withColumn("fault", fault)
    whole = F.col("fault").isin("blank", "duplicate")
    once = F.struct(F.lit(0).alias("copy"), F.col("fault"), F.when(whole, F.col("n")).otherwise(F.lit(1)).cast("long").alias("copies"))
    again = F.struct(F.lit(1).alias("copy"), F.lit("duplicate").alias("fault"), (F.col("n") - 1).alias("copies"))
    rows_of = F.when(whole | (F.col("n") == 1), F.array(once)).otherwise(F.array(once, again))
    return judged.select("conv_id", "turn", "role", "text", F.explode(rows_of).alias("_row")).select("conv_id", "turn", "role", "text", "_row.*")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the rows that the repair leaves.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no part. Rows are read by turn,
    those without one first, equal turns by role and text. A null role or text counts as empty. Rows without a
    ``conv_id`` belong to no conversation and are left out; an empty table gives two empty ones.

    The first result has a row per conversation: ``gaps`` (missing turns), rows that are ``blank``, ``duplicate`` or
    ``truncated`` by their first fault, ``illegal`` neighbours, the ``cost`` of the repair and its edits as ``audit``, a
    letter each: D, I, K or R (deleted, inserted, kept, renamed). The second has the repaired rows: ``conv_id``,
    ``position`` (an order), ``role``, ``text`` and ``edit``.
    """
    solve = F.udf(_solved, "costs array<array<double>>, illegal long, first string, last string")
    put_together = F.udf(_put_together, "cost long, illegal long, ends array<struct<piece: long, ends: array<double>>>")
    trace = F.udf(_traced, "array<struct<edits: string, state: string>>")
    choose = F.udf(_chosen, "array<struct<piece: long, before: string, edits: string>>")
    edit = F.udf(_edited, "array<struct<row: long, role: string, edit: string>>")
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = ["conv_id", "turn", "role", "text", "copy"]
    ordered = _faults(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    # ids grow from partition to partition and from row to row; their upper bits name the partition
    ordered = materialize(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-turns")

    seen = F.struct("row", F.left("role", F.lit(1)).alias("initial"), "fault", "copies")
    pieces = ordered.groupBy("conv_id", F.shiftright("row", 33).alias("piece")).agg(F.sort_array(F.collect_list(seen)).alias("rows"))
    final = pieces.groupBy("conv_id").agg(F.max("piece").alias("final"))
    # rows are few bytes but take long to solve, so they are dealt to all tasks rather than by their size
    tasks = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = materialize(pieces.join(final, "conv_id").repartition(tasks, "conv_id", "piece"), "pieces")
    solved = pieces.select("conv_id", "piece", solve("rows", F.col("piece") == F.col("final")).alias("solved"))
    whole = solved.groupBy("conv_id").agg(put_together(F.sort_array(F.collect_list(F.struct("piece", "solved")))).alias("whole"))
    whole = materialize(whole, "costs")
    behind = whole.select("conv_id", F.explode("whole.ends").alias("end")).select("conv_id", "end.*")
    traced = pieces.join(behind, ["conv_id", "piece"]).repartition(tasks, "conv_id", "piece").select("conv_id", "piece", trace("rows", "ends").alias("traced"))
    chosen = traced.groupBy("conv_id").agg(choose(F.sort_array(F.collect_list(F.struct("piece", "traced")))).alias("chosen"))
    chosen = materialize(chosen, "edits")

    def count(fault: str):
        return F.coalesce(F.sum(F.when(F.col("fault") == fault, F.col("copies"))), F.lit(0)).alias(fault)

    faults = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *map(count, ("blank", "duplicate", "truncated")),
    )
    audit = F.array_join(F.transform("chosen", lambda piece: piece.edits), "").alias("audit")
    summary = faults.join(whole, "conv_id").join(chosen, "conv_id").select(
        *faults.columns, F.col("whole.illegal").alias("illegal"), F.col("whole.cost").alias("cost"), audit
    )

    edits = chosen.select("conv_id", F.explode("chosen").alias("edits")).select("conv_id", "edits.*")
    edited = pieces.join(edits, ["conv_id", "piece"]).select(
        "conv_id", "piece", F.posexplode(edit("rows", "before", "edits")).alias("place", "turn")
    )
    written = ordered.select("row", F.col("role").alias("old_role"), "text")
    edited = edited.select("conv_id", F.struct("piece", "place").alias("position"), "turn.*").join(written, "row", "left")
    repaired = edited.select(
        "conv_id", "position", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"
    )
    return summary, repaired
