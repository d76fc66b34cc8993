"""Player-season rollup kept current while box scores stream in.

A streaming aggregation holds, per (season, athlete, name, team), the row count and the sums and counts
behind each mean and ratio in Spark's state store. No watermark is set, so a row that lands weeks after
its game still updates its group; the state grows with the number of player-seasons, not with time. In
update mode each micro-batch emits only the groups it changed; they are finalised into means and ratios
and appended to a batch-keyed table whose current rows are the rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from prospectlens.functions.names import name_key
from prospectlens.operators.games import played_games
from prospectlens.operators.rollup import MEAN_ORDER, RATIOS, ratio_of_sums
from prospectlens.schemas import BOX_SCORES, FEATURE_SOURCE, SEASON_KEYS, SEASON_STATS_COLUMNS, SEASONS
from prospectlens.streaming.changelog import current_rows, read_log, write_batch
from prospectlens.streaming.ingest import landed_stream

SEASON_STATS_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("athlete_display_name", T.StringType()),
        T.StructField("team_display_name", T.StringType()),
        T.StructField("games", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in MEAN_ORDER],
        *[T.StructField(c, T.DoubleType()) for c, _, _ in RATIOS],
        T.StructField("clean_name", T.StringType()),
    ]
)


def partial_sums(games: DataFrame) -> DataFrame:
    """Running sums and counts per player-season: the mergeable state behind season_stats."""
    aggs = [F.count(F.lit(1)).alias("games")]
    for out in MEAN_ORDER:
        src = FEATURE_SOURCE[out]
        aggs += [F.sum(src).alias(f"_sum_{out}"), F.count(src).alias(f"_n_{out}")]
    for out, made, att in RATIOS:
        aggs += [F.sum(made).alias(f"_made_{out}"), F.sum(att).alias(f"_att_{out}")]
    return games.groupBy(*SEASON_KEYS).agg(*aggs)


def finalise(sums: DataFrame) -> DataFrame:
    """Means, ratios and the name key from the running sums."""
    cols: list[Column] = [F.col(k) for k in SEASON_KEYS] + [F.col("games").cast("long")]
    for out in MEAN_ORDER:
        cols.append(F.when(F.col(f"_n_{out}") > 0, F.col(f"_sum_{out}").cast("double") / F.col(f"_n_{out}")).alias(out))
    for out, _, _ in RATIOS:
        cols.append(ratio_of_sums(F.col(f"_made_{out}"), F.col(f"_att_{out}"), 0.0).alias(out))
    cols.append(name_key("athlete_display_name").alias("clean_name"))
    return sums.select(*cols).select(*SEASON_STATS_COLUMNS)


def rollup_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The streaming aggregation over played games of the covered seasons."""
    games = landed_stream(spark, landing, BOX_SCORES, max_files).where(F.col("season").isin(list(SEASONS)))
    return partial_sums(played_games(games))


def start_season_rollup(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    on_batch=None,
) -> StreamingQuery:
    """Start the rollup; each micro-batch appends the finalised rows of the groups it changed.

    ``on_batch(changed, batch_id)`` runs after the rows are written, for jobs that react to changes.
    """

    def sink(changed: DataFrame, batch_id: int) -> None:
        write_batch(finalise(changed), table, batch_id)
        if on_batch is not None:
            on_batch(read_log(spark, table, SEASON_STATS_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id"), batch_id)

    writer = rollup_stream(spark, landing, max_files).writeStream.outputMode("update").foreachBatch(sink)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_season_stats(spark: SparkSession, table: str) -> DataFrame:
    """The rollup as of the last committed micro-batch: one row per player-season."""
    return current_rows(spark, table, SEASON_STATS_SCHEMA, list(SEASON_KEYS))
