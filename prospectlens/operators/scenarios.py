"""Hypothetical stat lines and what-if curves.

A what-if curve re-scores a row with one feature set to each of 50 grid values. The grid is 50 numbers per
feature derived from the population maximum, so it is generated inside each row (``posexplode`` of a
literal array) instead of being joined: no product of tables, and each task emits its own rows' curves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.operators.logistic import LogisticFit
from prospectlens.schemas import FEATURES

GRID_STEPS = 50
GRID_REACH = 1.2


def scenario_rows(scenarios: DataFrame) -> DataFrame:
    """Player-shaped rows named 'Custom Player', team 'N/A', with the given six features and typed NULLs."""
    return scenarios.select(
        "scenario_id",
        F.lit("Custom Player").alias("athlete_display_name"),
        F.lit("N/A").alias("team_display_name"),
        *[F.col(f).cast("double").alias(f) for f in FEATURES],
        F.lit(None).cast("int").alias("season"),
        F.lit(None).cast("long").alias("games"),
        F.lit(None).cast("double").alias("fg_pct"),
        F.lit(None).cast("double").alias("three_pct"),
        F.lit(None).cast("double").alias("ft_pct"),
        F.lit(None).cast("int").alias("drafted"),
        F.lit(None).cast("int").alias("overall_pick"),
        F.lit(None).cast("int").alias("draft_round"),
        F.lit(None).cast("string").alias("draft_team"),
    )


def score_scenarios(scenarios: DataFrame, fit: LogisticFit) -> DataFrame:
    """Probability of every stat line as given, out-of-range values included; NULL if a feature is."""
    return scenarios.select("scenario_id", fit.probability().alias("pred_prob"))


def feature_maxima(players: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, float | None]:
    """Population maximum of each feature: one small aggregate whose six numbers bound the grids."""
    row = players.agg(*[F.max(F.col(f).cast("double")).alias(f) for f in features]).first()
    return {f: (None if row[f] is None else float(row[f])) for f in features}


def grid_values(maximum: float | None, steps: int = GRID_STEPS, reach: float = GRID_REACH) -> list[float | None]:
    """``steps`` evenly spaced values from 0 to reach x maximum, both ends included."""
    if maximum is None:
        return [None] * steps
    top = reach * maximum
    return [top if i == steps - 1 else i * (top / (steps - 1)) for i in range(steps)]


GRID_SCHEMA = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("step", T.IntegerType()), T.StructField("value", T.DoubleType())]
)


def value_grid(spark: SparkSession, maxima: dict[str, float | None], features: Sequence[str] = FEATURES) -> DataFrame:
    """50 rows per feature: step 0..49 and its value."""
    rows = [(f, i, v) for f in features for i, v in enumerate(grid_values(maxima[f]))]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def _grid_array(feature: str, maximum: float | None):
    return F.array(
        *[
            F.struct(F.lit(feature).alias("feature"), F.lit(i).alias("step"), F.lit(v).cast("double").alias("value"))
            for i, v in enumerate(grid_values(maximum))
        ]
    )


def sweep(rows: DataFrame, ids: Sequence[str], fit: LogisticFit, maxima: dict[str, float | None], features: Sequence[str]) -> DataFrame:
    """Per row, swept feature and step: the value and 100 x probability with that feature set to it.

    ``current_value`` is the row's own value of the swept feature and ``current_prob_pct`` its own
    probability x 100.
    """
    grids = [_grid_array(f, maxima.get(f)) for f in features]
    points = grids[0] if len(grids) == 1 else F.concat(*grids)
    cols = [F.col(f).cast("double").alias(f) for f in fit.features]
    # a row's own probability is computed once, not at every step
    rated = rows.select(*ids, *cols, (fit.probability() * 100.0).alias("current_prob_pct"))
    exploded = rated.select("*", F.inline(points))
    if len(features) == 1:
        swapped = {features[0]: F.col("value")}
    else:
        swapped = {f: F.when(F.col("feature") == f, F.col("value")).otherwise(F.col(f)) for f in fit.features}
    own = F.coalesce(*[F.when(F.col("feature") == f, F.col(f)) for f in features]) if len(features) > 1 else F.col(features[0])
    return exploded.select(
        *ids,
        "feature",
        F.col("step").cast("int"),
        "value",
        (fit.probability(swapped) * 100.0).alias("prob_pct"),
        own.alias("current_value"),
        "current_prob_pct",
    )
