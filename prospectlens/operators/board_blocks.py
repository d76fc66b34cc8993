"""Pages and exports of the boards for many saved requests at once, over blocks of rows.

Both boards are stored in their final order, cut into blocks. Each block says how many rows it has and within which
bounds its filter columns lie. So for many blocks a request knows without reading them that none or all of their rows
are its own, and it reads only the others, from the top of the board to the end of its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.functions.numeric import decimal_text, round_half_even
from prospectlens.operators.cumulative import global_positions
from prospectlens.schemas import CANONICAL_ORDER, FEATURES
from prospectlens.session import materialize

BLOCK_ROWS = 1000
PAGE_ROWS = 20
#: Columns that requests limit. ``by_year`` is the draft year on the drafted board and the season on the other one.
LIMITED = ("by_year", "by_pick", "by_round", "ppg", "games")
#: Slices of this many blocks or fewer are sent to all tasks: at most so many times BLOCK_ROWS narrow rows.
BLOCKS_TO_SEND = 64
#: Keeps the shown values apart within the text that is searched.
BETWEEN = "\x00"


def _on_drafted(column: str) -> Column:
    return F.when(F.col("view") == "drafted", F.col(column))


def board_blocks(players: DataFrame) -> DataFrame:
    """The player rows of the boards 'drafted' and 'all', each in its order, with ``view``, ``place`` and ``block``.

    ``searched`` holds the values as the board shows them, in lower case.
    """
    views = F.when(F.col("drafted") == 1, F.array(F.lit("all"), F.lit("drafted"))).otherwise(F.array(F.lit("all")))
    rows = players.withColumn("view", F.explode(views))
    lead = F.when(F.col("view") == "drafted", F.col("overall_pick").cast("double")).otherwise(-F.col("pred_prob"))
    order = [F.col("view"), lead.asc_nulls_last(), *(F.col(c).asc_nulls_last() for c in CANONICAL_ORDER)]
    placed = global_positions(rows, order)
    first = placed.groupBy("view").agg(F.min("position").alias("first"))  # two rows
    numbers = ["season", _on_drafted("overall_pick"), _on_drafted("draft_round"), "games"]
    shown = [
        "athlete_display_name",
        "team_display_name",
        F.when(F.col("view") == "all", _drafted_text()),
        _on_drafted("draft_team"),
        *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in numbers],
        *[decimal_text(round_half_even(f, 1)) for f in FEATURES],
    ]
    placed = placed.join(F.broadcast(first), "view").withColumn("place", F.col("position") - F.col("first"))
    blocks = placed.drop("position", "first").withColumns(
        {
            "block": F.floor(F.col("place") / BLOCK_ROWS).cast("long"),
            "by_year": F.coalesce(_on_drafted("draft_season"), F.when(F.col("view") == "all", F.col("season"))),
            "by_pick": _on_drafted("overall_pick"),
            "by_round": _on_drafted("draft_round"),
            "searched": F.lower(F.concat_ws(BETWEEN, *shown)),
        }
    )
    # in order, so that a reader of some blocks skips the parts of files with others
    return blocks.repartitionByRange("view", "place").sortWithinPartitions("view", "place")


def _drafted_text() -> Column:
    return F.when(F.col("drafted") == 1, "Yes").otherwise("No")


def _limits(requests: DataFrame, search: bool) -> DataFrame:
    """What each request asks for: the least and the greatest value of every limited column, null for no limit."""
    text = F.lower("search_text") if search else F.lit(None).cast("string")
    return requests.select(
        "request_id",
        "view",
        "page",
        F.when(text != "", text).alias("text"),
        *[F.col("draft_year").alias(f"by_year_{end}") for end in ("from", "to")],
        _on_drafted("pick_min").alias("by_pick_from"),
        _on_drafted("pick_max").alias("by_pick_to"),
        *[_on_drafted("draft_round").alias(f"by_round_{end}") for end in ("from", "to")],
        F.col("ppg_min").alias("ppg_from"),
        F.col("ppg_max").alias("ppg_to"),
        F.col("min_games").alias("games_from"),
        F.lit(None).cast("int").alias("games_to"),
    )


def _all(conditions: list[Column]) -> Column:
    whole = F.lit(True)
    for condition in conditions:
        whole = whole & F.coalesce(condition, F.lit(False))
    return whole


def _chosen(low: str = "{}", high: str = "{}") -> Column:
    """Whether values from ``low`` to ``high`` of every limited column lie within a request's limits; nulls do not."""
    found = []
    for c in LIMITED:
        start, end = F.col(f"{c}_from"), F.col(f"{c}_to")
        found += [start.isNull() | (F.col(low.format(c)) >= start), end.isNull() | (F.col(high.format(c)) <= end)]
    return _all(found)


def _meets() -> Column:
    """Whether a row belongs to a request."""
    return _chosen() & (F.col("text").isNull() | F.contains("searched", F.coalesce("text", F.lit(""))))


def _bounds(board: DataFrame) -> DataFrame:
    """A row per block: its number of rows, and bounds and nulls of the limited columns."""
    ends = [f(c).alias(f"{name}_{c}") for c in LIMITED for name, f in (("least", F.min), ("most", F.max))]
    unknown = sum((F.max(F.col(c).isNull().cast("int")) for c in LIMITED), F.lit(0))
    return board.groupBy("view", "block").agg(F.count("*").alias("n_rows"), *ends, (unknown > 0).alias("has_nulls"))


def _pairs(limits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Requests with the blocks that can hold rows of theirs; ``whole`` where all rows of a block must be."""
    # the greatest value has to reach the lower limit, and the least one the upper limit
    pairs = limits.join(bounds, "view").where(_chosen("most_{}", "least_{}"))
    whole = F.col("text").isNull() & ~F.col("has_nulls") & _chosen("least_{}", "most_{}")
    return pairs.withColumn("whole", whole).drop(*[f"{end}_{c}" for c in LIMITED for end in ("least", "most")], "has_nulls")


def board_pages(board: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows on the page that each request asks for, with their ``position`` among all rows that it selects.

    Blocks are read from the top in slices that double in size, each by the requests only that have not reached the end
    of their page. ``board`` comes from ``board_blocks`` and should be a stored table.
    """
    bounds = materialize(_bounds(board), "block-bounds")
    last = bounds.agg(F.max("block")).first()[0]
    waiting, counted = _limits(requests, search=True), None
    begin, size = 0, 1
    narrow = board.select("view", "block", *LIMITED, "searched")
    while last is not None and begin <= last:
        here = F.col("block").between(begin, begin + size - 1)
        pairs = materialize(_pairs(waiting, F.broadcast(bounds.where(here)) if size <= BLOCKS_TO_SEND else bounds.where(here)), "requests-of-blocks")
        rows = narrow.where(here)
        rows = F.broadcast(rows) if size <= BLOCKS_TO_SEND else rows
        read = pairs.where("not whole").join(rows, ["view", "block"]).where(_meets())
        counts = read.groupBy("request_id", "block").agg(F.count("*").alias("n"))
        counts = materialize(counts.unionByName(pairs.where("whole").select("request_id", "block", F.col("n_rows").alias("n"))), "counts")
        counted = counts if counted is None else counted.unionByName(counts)
        begin, size = begin + size, size * 2
        seen = counted.groupBy("request_id").agg(F.sum("n").alias("seen"))
        waiting = _limits(requests, search=True).join(seen, "request_id", "left")
        waiting = waiting.where(F.coalesce("seen", F.lit(0)) < PAGE_ROWS * (F.col("page") + 1)).drop("seen")
        if waiting.isEmpty():
            break
    if counted is None:
        counted = bounds.select(F.lit(None).cast("long").alias("request_id"), "block", F.col("n_rows").alias("n")).limit(0)

    above = Window.partitionBy("request_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = PAGE_ROWS * F.col("page").cast("long") + 1
    before = F.coalesce(F.sum("n").over(above), F.lit(0))
    wanted = counted.withColumn("before", before).join(_limits(requests, search=True), "request_id")
    wanted = wanted.where((F.col("before") < first + PAGE_ROWS - 1) & (F.col("before") + F.col("n") >= first))
    rows = wanted.join(board, ["view", "block"]).where(_meets())
    within = Window.partitionBy("request_id", "block").orderBy("place")
    rows = rows.withColumn("position", F.col("before") + F.row_number().over(within))
    rows = rows.where(F.col("position").between(first, first + PAGE_ROWS - 1))
    return rows.select(
        "request_id",
        "position",
        F.col("athlete_display_name").alias("Player"),
        F.col("team_display_name").alias("College"),
        F.col("season").alias("Season"),
        F.when(F.col("view") == "all", _drafted_text()).alias("Drafted"),
        _on_drafted("overall_pick").alias("Pick"),
        _on_drafted("draft_round").alias("Round"),
        _on_drafted("draft_team").alias("NBA_Team"),
        *[round_half_even(f, 1).alias(f.upper()) for f in FEATURES],
        F.col("games").alias("Games"),
    )


def selections(board: DataFrame, requests: DataFrame) -> DataFrame:
    """Every row that each request selects, whatever its search text and page, with ``request_id``."""
    pairs = _pairs(_limits(requests, search=False), _bounds(board))
    return pairs.join(board.drop("searched"), ["view", "block"]).where(_chosen()).select("request_id", *board.drop("searched").columns)
