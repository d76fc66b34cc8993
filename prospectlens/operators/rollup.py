"""Roll played games up to player-seasons: per-game means and shooting ratios.

One hash aggregation with partial (map-side) aggregation: each task folds its games into sums and counts
before the shuffle, so a player-season with thousands of rows (the feed's catch-all player) ships one
partial row per task, not its games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.functions.names import name_key
from prospectlens.schemas import FEATURE_SOURCE, SEASON_KEYS, SEASON_STATS_COLUMNS

# Shooting ratios: (output column, made column, attempted column).
RATIOS = (
    ("fg_pct", "field_goals_made", "field_goals_attempted"),
    ("three_pct", "three_point_field_goals_made", "three_point_field_goals_attempted"),
    ("ft_pct", "free_throws_made", "free_throws_attempted"),
)

MEAN_ORDER = ("mpg", "ppg", "rpg", "apg", "spg", "bpg")


def ratio_of_sums(made: Column, attempted: Column, zero_over_zero: float | None) -> Column:
    """Sum made / sum attempted; each sum skips NULLs and is 0 when empty.

    x / 0 is +Infinity; 0 / 0 is ``zero_over_zero`` (0.0 in the live rules, NULL in the earlier ones).
    """
    m = F.coalesce(made, F.lit(0)).cast("double")
    a = F.coalesce(attempted, F.lit(0)).cast("double")
    return (
        F.when(a != 0, m / a)
        .when(m == 0, F.lit(zero_over_zero).cast("double"))
        .when(m > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )


def season_stats(played: DataFrame, strict_means: bool = False, zero_fill_ratios: bool = True) -> DataFrame:
    """One row per (season, athlete_id, athlete_display_name, team_display_name) of played games.

    ``games`` counts rows, repeats included. Each mean skips NULLs with its own denominator and is NULL when
    all values are; with ``strict_means`` a mean is NULL as soon as any value of the group is. Ratios follow
    ``ratio_of_sums``. ``clean_name`` is the name key of the display name, computed once per group.
    """
    aggs = [F.count(F.lit(1)).alias("games")]
    for out in MEAN_ORDER:
        src = F.col(FEATURE_SOURCE[out])
        if strict_means:
            aggs.append(F.when(F.count(src) == F.count(F.lit(1)), F.avg(src)).alias(out))
        else:
            aggs.append(F.avg(src).alias(out))
    for out, made, att in RATIOS:
        aggs.append(
            ratio_of_sums(F.sum(made), F.sum(att), 0.0 if zero_fill_ratios else None).alias(out)
        )
    stats = played.groupBy(*SEASON_KEYS).agg(*aggs)
    stats = stats.withColumn("clean_name", name_key("athlete_display_name"))
    return stats.select(*SEASON_STATS_COLUMNS)
