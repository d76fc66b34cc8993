"""Athletes by season, whatever name and team they played under, and how they changed from one season to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.operators.logistic import LogisticFit
from prospectlens.operators.selection import CATCH_ALL_ATHLETE
from prospectlens.schemas import FEATURE_SOURCE, FEATURES


def athlete_seasons(played: DataFrame) -> DataFrame:
    """One row per athlete and season with games, the six averages and the teams; unlisted players are left out."""
    known = played.where(F.col("athlete_id") != CATCH_ALL_ATHLETE)
    averages = [F.avg(FEATURE_SOURCE[f]).alias(f) for f in FEATURES]
    return known.groupBy("athlete_id", "season").agg(F.count("*").alias("games"), *averages, F.collect_set("team_id").alias("teams"))


def season_progress(seasons: DataFrame, fit: LogisticFit) -> DataFrame:
    """Each season of an athlete beside the latest earlier one; first seasons have no row."""
    rated = seasons.withColumn("pred_prob", fit.probability())
    before = F.lag(F.struct("season", "games", *FEATURES, "teams", "pred_prob")).over(Window.partitionBy("athlete_id").orderBy("season"))
    return rated.withColumn("before", before).where("before IS NOT NULL").select(
        "athlete_id",
        "season",
        F.col("before.season").alias("previous_season"),
        "games",
        F.col("before.games").alias("previous_games"),
        *[(F.col(f) - F.col(f"before.{f}")).alias(f"{f}_change") for f in FEATURES],
        (~F.arrays_overlap("teams", "before.teams")).alias("new_team"),
        "pred_prob",
        F.col("before.pred_prob").alias("previous_pred_prob"),
    )
