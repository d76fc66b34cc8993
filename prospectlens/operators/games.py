"""Which box-score rows count as games played."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def played_condition() -> Column:
    """A game counts when points are present and minutes are above zero (NULL minutes do not count)."""
    return F.col("points").isNotNull() & (F.col("minutes") > 0)


def played_games(games: DataFrame) -> DataFrame:
    """Rows of games actually played; repeated rows stay as often as they occur."""
    return games.where(played_condition())


def rejection_reason() -> Column:
    """Why the rollup ignores a row, or NULL for a played game."""
    return (
        F.when(F.col("points").isNull(), F.lit("null_points"))
        .when(F.col("minutes").isNull(), F.lit("null_minutes"))
        .when(F.col("minutes") <= 0, F.lit("no_minutes"))
    )


def split_played(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (played, rejected-with-reason); together they are the input exactly.

    Both sides come from one projection of the same scan, so a write of each reads the input once per side
    and never needs a join.
    """
    tagged = games.withColumn("reason", rejection_reason())
    played = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return played, rejected
