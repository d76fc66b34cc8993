"""Drafts simulated and ratings checked with models that knew only the seasons before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.functions.ratings import BOTTOM_TIER, STAR_TIERS, star_stars
from prospectlens.operators.backtest import fit_earlier_seasons, score_by_season
from prospectlens.operators.cumulative import cumulative_counts, share_at_or_below
from prospectlens.operators.logistic import training_rows
from prospectlens.operators.selection import CATCH_ALL_ATHLETE, first_in_order
from prospectlens.schemas import CANONICAL_ORDER

#: Players picked in one draft.
PICKS = 60


def rated_by_earlier_seasons(players: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Complete rows of ``seasons`` with the probability of a model of earlier seasons; none where it does not exist."""
    fits, _ = fit_earlier_seasons(players, seasons)
    return training_rows(players).withColumn("pred_prob", score_by_season(fits)).where("pred_prob IS NOT NULL")


def mock_draft(rated: DataFrame, picks: int = PICKS) -> DataFrame:
    """The likeliest ``picks`` players of each season, each athlete once, beside their real pick."""
    known = rated.where(F.col("athlete_id") != CATCH_ALL_ATHLETE).withColumn("_doubt", -F.col("pred_prob"))
    known = known.select("_doubt", *CANONICAL_ORDER, "pred_prob", "drafted")
    once = first_in_order(known, ["season", "athlete_id"], ["_doubt", *CANONICAL_ORDER])
    # an athlete has one row left in a season, so the order needs no further columns; each task sends its first few only
    place = F.row_number().over(Window.partitionBy("season").orderBy("_doubt", "athlete_id"))
    return once.withColumn("position", place).where(F.col("position") <= picks).select(
        F.col("season").alias("test_season"),
        "position",
        "athlete_id",
        "athlete_display_name",
        "team_display_name",
        "pred_prob",
        "drafted",
        "draft_season",
        "overall_pick",
    )


def rating_track_record(rated: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """What became of the players of each star tier: one row per tier and rated season, empty tiers included."""
    picked = F.col("drafted") == 1
    counts = {"n_players": F.lit(True), "n_drafted": picked, "n_round1": picked & (F.col("draft_round") == 1), "n_round2": picked & (F.col("draft_round") == 2)}
    flags = [F.coalesce(flag, F.lit(False)).cast("long").alias(name) for name, flag in counts.items()]
    values = cumulative_counts(rated.select("season", "pred_prob", *flags), "pred_prob", weights=list(counts), groups=["season"])
    stars = star_stars(share_at_or_below(F.col("n_players_cum"), F.col("n_players_total")))
    sums = [F.sum(name).alias(name) for name in counts]
    expected = F.sum(F.col("pred_prob") * F.col("n_players")).alias("expected_drafted")
    found = values.groupBy(F.col("season").alias("test_season"), stars.alias("stars")).agg(*sums, expected)
    tiers = [*[tier[1:] for tier in STAR_TIERS], BOTTOM_TIER]
    all_tiers = rated.sparkSession.createDataFrame([(t, *tier) for t in seasons for tier in tiers], "test_season int, stars double, label string")
    table = all_tiers.join(found, ["test_season", "stars"], "left").fillna(0, [*counts, "expected_drafted"])
    rated_rows = F.sum("n_players").over(Window.partitionBy("test_season"))
    return table.withColumn("_rated", rated_rows).where("_rated > 0").drop("_rated")
