"""How a player's averages and draft probability developed through a season, game day by game day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.operators.logistic import LogisticFit
from prospectlens.operators.rollup import MEAN_ORDER
from prospectlens.schemas import FEATURE_SOURCE, SEASON_KEYS


def probability_timeline(played: DataFrame, fit: LogisticFit) -> DataFrame:
    """A row per player-season and game day, with the averages of all its games up to that day and their probability.

    Games are folded to sums and counts per day first. Only those are put in order, at most one row per day of a season,
    so an athlete id that thousands of unlisted players share is no larger a group than any other.
    """
    sums = {name: F.sum(FEATURE_SOURCE[name]).cast("double") for name in MEAN_ORDER}
    counts = {name: F.count(FEATURE_SOURCE[name]) for name in MEAN_ORDER}
    days = played.groupBy(*SEASON_KEYS, "game_date").agg(
        F.count("*").alias("n"),
        *[total.alias(f"{name}_sum") for name, total in sums.items()],
        *[count.alias(f"{name}_n") for name, count in counts.items()],
    )
    so_far = Window.partitionBy(*SEASON_KEYS).orderBy("game_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    means = []
    for name in MEAN_ORDER:
        known = F.sum(f"{name}_n").over(so_far)
        means.append(F.when(known > 0, F.sum(f"{name}_sum").over(so_far) / known).alias(name))
    running = days.select(*SEASON_KEYS, "game_date", F.sum("n").over(so_far).alias("games"), *means)
    return running.withColumn("pred_prob", fit.probability())
