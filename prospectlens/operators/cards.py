"""Per-player ratings: probability and stat percentiles, star tiers, cards, stat sheets and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.functions.numeric import decimal_text, percent_text, round_half_even
from prospectlens.functions.ratings import (
    capped_scale,
    feature_cap,
    percentile_band,
    rating_band,
    star_label,
    star_stars,
)
from prospectlens.operators.cumulative import percentile_of_rows
from prospectlens.operators.distribution import long_features
from prospectlens.schemas import FEATURE_LABELS, FEATURES, IDENTITY
from prospectlens.session import materialize

SHEET_RATIOS = (("Field Goal %", "fg_pct"), ("3-Point %", "three_pct"), ("Free Throw %", "ft_pct"))


def probability_percentiles(players: DataFrame) -> DataFrame:
    """Identity, probability and its percentile among all rows with a probability."""
    return percentile_of_rows(players.select(*IDENTITY, "pred_prob"), "pred_prob")


def with_stars(df: DataFrame, percentile: str = "percentile") -> DataFrame:
    """Add stars, label and band from an unrounded percentile."""
    return (
        df.withColumn("stars", star_stars(percentile))
        .withColumn("label", star_label(percentile))
        .withColumn("band", rating_band("stars"))
    )


def star_ratings(players: DataFrame) -> DataFrame:
    """Identity, probability percentile, stars, label and band of every row."""
    return with_stars(probability_percentiles(players)).drop("pred_prob")


def player_cards(players: DataFrame) -> DataFrame:
    """A card per row: rounded percentile, stars, label, band and draft status with round and team."""
    pct = percentile_of_rows(players.select(*IDENTITY, "drafted", "draft_round", "draft_team", "pred_prob"), "pred_prob")
    rated = with_stars(pct)
    drafted = F.col("drafted") == 1
    return rated.select(
        *IDENTITY,
        round_half_even("percentile", 1).alias("percentile_1dp"),
        "stars",
        "label",
        "band",
        F.when(drafted, "drafted").otherwise("not drafted").alias("status"),
        F.when(drafted, F.col("draft_round")).alias("draft_round"),
        F.when(drafted, F.col("draft_team")).alias("draft_team"),
    )


def _row_ids(players: DataFrame, ids: Sequence[str]) -> DataFrame:
    # Player rows need not be unique, so each one gets an id before it is split into stat rows. The ids depend on how
    # the table is read, so they are stored: every later scan and every repeated task sees the same ones.
    return materialize(players.select(*ids, *FEATURES).withColumn("_row", F.monotonically_increasing_id()), "numbered_players")


def stat_percentiles(players: DataFrame, keep_row_id: bool = False) -> DataFrame:
    """Per row and stat: value, percentile among rows with that stat, and four-way band."""
    ids = list(IDENTITY) + (["_row"] if keep_row_id else [])
    base = _row_ids(players, IDENTITY) if keep_row_id else players.select(*IDENTITY, *FEATURES)
    long = long_features(base, ids).withColumnRenamed("feature", "stat")
    pct = percentile_of_rows(long, "value", groups=["stat"])
    return pct.withColumn("band", percentile_band("percentile"))


def rank_player_strengths(players: DataFrame) -> DataFrame:
    """Each row's six stats ranked by percentile, highest first, ties in feature order, NULLs last."""
    pct = stat_percentiles(players, keep_row_id=True)
    order = F.create_map(*[x for i, f in enumerate(FEATURES) for x in (F.lit(f), F.lit(i))])
    # Six stat rows per player row: windows stay small whatever the table size.
    w = Window.partitionBy("_row").orderBy(F.col("percentile").desc_nulls_last(), order[F.col("stat")])
    return pct.select(
        *IDENTITY, "stat", "percentile", F.row_number().over(w).cast("int").alias("strength_rank")
    )


def radar_profile(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Per row and stat, the value scaled against its cap to at most 100."""
    long = long_features(df, ids).withColumnRenamed("feature", "stat")
    return long.select(*ids, "stat", capped_scale("value", feature_cap("stat")).alias("scaled"))


def _sheet_entries(mean_text, pct_text, games_text) -> Column:
    entries = [F.struct(F.lit(FEATURE_LABELS[f]).alias("metric"), mean_text(f).alias("value")) for f in FEATURES]
    entries += [F.struct(F.lit(label).alias("metric"), pct_text(c).alias("value")) for label, c in SHEET_RATIOS]
    entries.append(F.struct(F.lit("Games Played").alias("metric"), games_text.alias("value")))
    return F.array(*entries)


def stat_sheet(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Ten text rows per row: six means to 2 places, three shooting percentages to 1 place, games."""
    entries = _sheet_entries(
        lambda f: decimal_text(round_half_even(f, 2)),
        lambda c: percent_text(c, 1, "N/A"),
        F.coalesce(F.col("games").cast("string"), F.lit("N/A")),
    )
    return df.select(*ids, F.inline(entries))


def scenario_stat_sheet(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The stat sheet of hypothetical lines: six means, and N/A for shooting and games."""
    entries = _sheet_entries(
        lambda f: decimal_text(round_half_even(f, 2)), lambda c: F.lit("N/A"), F.lit("N/A")
    )
    return df.select(*ids, F.inline(entries))
