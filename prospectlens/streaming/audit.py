"""The name-link audit kept current while box scores and draft picks stream in.

Neither side needs the link itself: per name key, the box-score side keeps how many player-seasons carry
the key (the current rollup) and the pick side keeps how many college picks, and how many with a pick
number, carry it (a streaming count per key). The audit is then a join of two per-key tables:

    matched_count = sum over keys of player-seasons x picks with a number
    total_draft   = sum of picks
    matched_picks = sum of picks over keys that some player-season carries
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from prospectlens.operators.linkage import typed_college_picks
from prospectlens.schemas import DRAFT_HISTORY, DRAFT_YEARS
from prospectlens.sources.feeds import draft_year
from prospectlens.streaming.changelog import current_rows, write_batch
from prospectlens.streaming.ingest import landed_stream
from prospectlens.streaming.rollup import current_season_stats

PICK_COUNTS = T.StructType(
    [
        T.StructField("draft_clean_name", T.StringType()),
        T.StructField("n_picks", T.LongType()),
        T.StructField("n_numbered", T.LongType()),
    ]
)


def start_pick_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Stream landed draft files into per-key counts of college picks."""
    picks = landed_stream(spark, landing, DRAFT_HISTORY, max_files).where(draft_year("SEASON").isin(list(DRAFT_YEARS)))
    counts = typed_college_picks(picks).groupBy("draft_clean_name").agg(
        F.count(F.lit(1)).alias("n_picks"), F.count("overall_pick").alias("n_numbered")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, b: write_batch(df, table, b))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_pick_counts(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, PICK_COUNTS, ["draft_clean_name"])


def audit_from_counts(season_stats: DataFrame, pick_counts: DataFrame) -> DataFrame:
    """The one-row audit from the rollup and the per-key pick counts."""
    keys = season_stats.groupBy("clean_name").agg(F.count(F.lit(1)).alias("n_groups"))
    joined = pick_counts.join(keys, pick_counts["draft_clean_name"].eqNullSafe(keys["clean_name"]), "left")
    return joined.agg(
        F.coalesce(F.sum(F.col("n_groups") * F.col("n_numbered")), F.lit(0)).cast("long").alias("matched_count"),
        F.coalesce(F.sum("n_picks"), F.lit(0)).cast("long").alias("total_draft"),
        F.coalesce(F.sum(F.when(F.col("n_groups").isNotNull(), F.col("n_picks"))), F.lit(0)).cast("long").alias("matched_picks"),
    )


def current_audit(spark: SparkSession, rollup_table: str, picks_table: str) -> DataFrame:
    """The audit as of the last committed micro-batches of both streams."""
    return audit_from_counts(current_season_stats(spark, rollup_table), current_pick_counts(spark, picks_table))
