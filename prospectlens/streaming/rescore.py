"""Keep the latest-season player table and its probabilities current as games stream in.

The published coefficients are fixed: streaming never refits. After each rollup micro-batch, only the
athletes whose player-seasons changed are rebuilt: their current player-seasons are relinked to the college
picks, the latest-season rule is applied per athlete, and the rows are scored. The rebuilt rows of each
touched athlete are written as that batch's partition of a batch-keyed table, whose current rows per
athlete form the player table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from prospectlens.operators.linkage import link_by_name
from prospectlens.operators.logistic import LogisticFit
from prospectlens.operators.selection import latest_season
from prospectlens.schemas import PLAYER_COLUMNS
from prospectlens.session import materialize
from prospectlens.streaming.changelog import current_rows, write_batch
from prospectlens.streaming.rollup import SEASON_STATS_SCHEMA, current_season_stats, start_season_rollup

PLAYERS_SCHEMA = T.StructType(
    list(SEASON_STATS_SCHEMA.fields)
    + [
        T.StructField("draft_season", T.IntegerType()),
        T.StructField("overall_pick", T.IntegerType()),
        T.StructField("draft_round", T.IntegerType()),
        T.StructField("draft_team", T.StringType()),
        T.StructField("college", T.StringType()),
        T.StructField("drafted", T.IntegerType()),
        T.StructField("pred_prob", T.DoubleType()),
    ]
)


def rescore_touched(stats: DataFrame, touched: DataFrame, picks: DataFrame, fit: LogisticFit) -> DataFrame:
    """Player rows of the ``touched`` athletes, rebuilt from their current player-seasons."""
    ids = touched.select("athlete_id").distinct()
    # several steps of the latest-season rule read these rows; the link keeps all of them, so it can wait for the rule
    mine = materialize(stats.join(ids, stats["athlete_id"].eqNullSafe(ids["athlete_id"]), "left_semi"), "touched_seasons")
    players = link_by_name(latest_season(mine), picks)
    return players.withColumn("pred_prob", fit.probability()).select(*PLAYER_COLUMNS)


def start_rescoring(
    spark: SparkSession,
    landing: str,
    picks: DataFrame,
    fit: LogisticFit,
    rollup_table: str,
    players_table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the rollup stream with rescoring of the athletes each micro-batch touches."""

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        rows = rescore_touched(current_season_stats(spark, rollup_table), changed, picks, fit)
        write_batch(rows, players_table, batch_id)

    return start_season_rollup(spark, landing, rollup_table, checkpoint, max_files, available_now, on_batch)


def current_players(spark: SparkSession, players_table: str) -> DataFrame:
    """The player table as of the last committed micro-batch."""
    return current_rows(spark, players_table, PLAYERS_SCHEMA, ["athlete_id"]).select(*PLAYER_COLUMNS)


