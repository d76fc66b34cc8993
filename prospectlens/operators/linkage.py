"""Link player-seasons to college draft picks by name key, and audit that link.

The link is a left outer equi-join on the name key alone, with NULL keys matching each other. The join
strategy is left to Catalyst and adaptive execution: the pick table is broadcast only while its measured
size is under the broadcast threshold, and a sort-merge join takes over when it grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectlens.functions.names import name_key
from prospectlens.schemas import LINKED_COLUMNS, PICK_COLUMNS, SEASON_STATS_COLUMNS
from prospectlens.sources.feeds import whole_number

COLLEGE = "College/University"


def college_picks(picks: DataFrame) -> DataFrame:
    """Picks whose organisation type is exactly 'College/University' (case and spaces matter)."""
    return picks.where(F.col("ORGANIZATION_TYPE") == COLLEGE)


def typed_college_picks(picks: DataFrame, key=name_key, keep_player_name: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """College picks typed for the join.

    Numbers are parsed from text and truncated toward zero (NULL when not a number); team and school are
    renamed; ``draft_clean_name`` is the name key of PLAYER_NAME. Repeated picks are kept.
    ``also`` names columns to keep as they are.
    """
    cols = [
        whole_number("SEASON").alias("draft_season"),
        whole_number("OVERALL_PICK").alias("overall_pick"),
        whole_number("ROUND_NUMBER").alias("draft_round"),
        F.col("TEAM_NAME").alias("draft_team"),
        F.col("ORGANIZATION").alias("college"),
        key(F.col("PLAYER_NAME")).alias("draft_clean_name"),
    ]
    if keep_player_name:
        cols.append(F.col("PLAYER_NAME"))
    return college_picks(picks).select(*cols, *also)


def drafted_label(df: DataFrame) -> DataFrame:
    """``drafted`` = 1 when a pick number is present, else 0."""
    return df.withColumn("drafted", F.col("overall_pick").isNotNull().cast("int"))


def link_by_name(stats: DataFrame, picks: DataFrame) -> DataFrame:
    """Left-join each player-season to every pick with the same name key, ignoring year and school.

    A player-season with no matching pick keeps one row with NULL draft columns; k matching picks give k
    rows, so namesakes of a drafted player are all labelled drafted.
    """
    p = picks.select(*PICK_COLUMNS, "draft_clean_name")
    joined = stats.join(p, stats["clean_name"].eqNullSafe(p["draft_clean_name"]), "left")
    return drafted_label(joined.select(*SEASON_STATS_COLUMNS, *PICK_COLUMNS)).select(*LINKED_COLUMNS)


def _stat_keys(stats: DataFrame) -> DataFrame:
    return stats.select(F.col("clean_name").alias("_key")).distinct()


def _with_key_match(picks: DataFrame, stats: DataFrame, how: str) -> DataFrame:
    keys = _stat_keys(stats)
    return picks.join(keys, picks["draft_clean_name"].eqNullSafe(keys["_key"]), how)


def match_audit(linked: DataFrame, picks: DataFrame, stats: DataFrame) -> DataFrame:
    """One row: linked rows with a pick, college picks, and college picks whose key matched any player.

    ``matched_count`` counts linked rows, so one pick matched by several player-seasons counts several
    times and the figure can exceed the number of picks; ``matched_picks`` counts each pick once.
    """
    matched_rows = linked.agg(F.count("overall_pick").alias("matched_count"))
    totals = picks.agg(F.count(F.lit(1)).alias("total_draft"))
    matched = _with_key_match(picks, stats, "left_semi").agg(F.count(F.lit(1)).alias("matched_picks"))
    # Each side is a one-row aggregate, so combining them is a fixed 1 x 1 x 1 product.
    return matched_rows.crossJoin(totals).crossJoin(matched).select("matched_count", "total_draft", "matched_picks")


def unmatched_college_picks(picks_with_names: DataFrame, stats: DataFrame) -> DataFrame:
    """College picks whose key equals no player-season key (NULL matches NULL); repeats kept."""
    return _with_key_match(picks_with_names, stats, "left_anti")


def ambiguous_name_keys(stats: DataFrame, picks: DataFrame, linked: DataFrame) -> DataFrame:
    """Keys present on both sides and shared by several athletes or several picks.

    ``n_athletes`` = distinct athlete ids with the key; ``n_picks`` = picks with the key, repeats included;
    ``n_rows`` = linked rows with the key that carry a pick number.
    """
    athletes = (
        stats.where(F.col("clean_name").isNotNull())
        .groupBy(F.col("clean_name").alias("key"))
        .agg(F.countDistinct("athlete_id").alias("n_athletes"))
    )
    pick_counts = (
        picks.where(F.col("draft_clean_name").isNotNull())
        .groupBy(F.col("draft_clean_name").alias("key"))
        .agg(F.count(F.lit(1)).alias("n_picks"))
    )
    rows = (
        linked.where(F.col("overall_pick").isNotNull() & F.col("clean_name").isNotNull())
        .groupBy(F.col("clean_name").alias("key"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    both = athletes.join(pick_counts, "key").where((F.col("n_athletes") > 1) | (F.col("n_picks") > 1))
    return (
        both.join(rows, "key", "left")
        .select("key", "n_athletes", "n_picks", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
    )
