"""What changes once repeated and superseded box scores no longer count: player-seasons, and the model's findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectlens.operators.logistic import FitError, LogisticFit, fit_logistic, wald_table
from prospectlens.schemas import FEATURES, SEASON_KEYS
from prospectlens.session import materialize


def restated_players(stats: DataFrame, restated: DataFrame, fit: LogisticFit) -> DataFrame:
    """Player-seasons whose number of games differs between both rollups, with both sets of figures."""
    same = [F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")) for key in SEASON_KEYS]
    both = stats.alias("l").join(restated.alias("r"), same, "left")
    games = F.coalesce("r.games", F.lit(0)).cast("long")
    chances = [fit.probability({f: F.col(f"{side}.{f}") for f in FEATURES}) for side in "lr"]
    return both.where(F.col("l.games") != games).select(
        *[F.col(f"l.{key}").alias(key) for key in SEASON_KEYS],
        F.col("l.games").alias("games"),
        games.alias("restated_games"),
        *[F.col(f"{side}.{f}").alias(name) for f in FEATURES for side, name in (("l", f), ("r", f"restated_{f}"))],
        chances[0].alias("pred_prob"),
        chances[1].alias("restated_pred_prob"),
    )


def recheck_findings(importance: DataFrame, seasons: DataFrame, links: DataFrame) -> DataFrame:
    """The odds ratio and p-value of each feature beside those of a fit on one row per athlete.

    ``importance`` is the published feature table. ``seasons`` holds athletes by season, of which each one's latest
    counts, and ``links`` the athlete of every pick: only that one is labelled drafted, not all of that name. The new
    values are null where the new model cannot be fitted.
    """
    latest = seasons.groupBy("athlete_id").agg(F.max(F.struct("season", *FEATURES)).alias("last")).select("athlete_id", "last.*")
    picked = links.where("athlete_id IS NOT NULL AND overall_pick IS NOT NULL").select("athlete_id", F.lit(1).alias("picked")).distinct()
    rows = latest.dropna(subset=list(FEATURES)).join(picked, "athlete_id", "left")
    rows = materialize(rows.select(*FEATURES, F.coalesce("picked", F.lit(0)).alias("drafted")), "recheck")
    spark, none = rows.sparkSession, F.lit(None).cast("double")
    try:
        tests = wald_table(spark, fit_logistic(rows))
        new = tests.select("feature", F.exp("coefficient").alias("new_odds_ratio"), F.col("p_value").alias("new_p_value"))
    except FitError:
        new = importance.select("feature", none.alias("new_odds_ratio"), none.alias("new_p_value"))
    sizes = rows.agg(F.count("*").alias("n_players"), F.coalesce(F.sum("drafted"), F.lit(0)).cast("long").alias("n_drafted"))
    # the sizes are a single row
    return importance.select("feature", "odds_ratio", "p_value").join(new, "feature").crossJoin(sizes)
