"""Merge landed box-score rows into a curated table that keeps each player-game's latest delivery.

The merge is a pure function of (curated rows, new rows), so applying landing batches one by one gives the
same table as one batch, and re-applying a batch changes nothing: the latest delivery is a maximum, and
exact repeats collapse in a ``distinct``. Rows of the catch-all athlete (id 0, several players per game)
and rows without an athlete id are never merged, only de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MERGE_KEYS = ("game_id", "athlete_id")
CATCH_ALL_ATHLETE = 0


def merge_latest(curated: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The curated table after merging ``batch`` into ``curated`` (None for an empty table)."""
    rows = batch if curated is None else curated.unionByName(batch)
    regular = rows.where(F.col("athlete_id").isNotNull() & (F.col("athlete_id") != CATCH_ALL_ATHLETE))
    # rows are shuffled once, by player-game: repeats of a row lie in the same partition as its latest delivery
    latest = F.max("ingested_at").over(Window.partitionBy(*MERGE_KEYS))
    kept = regular.withColumn("_latest", latest).where(F.col("ingested_at") == F.col("_latest")).drop("_latest").distinct()
    unmerged = rows.where(F.col("athlete_id").isNull() | (F.col("athlete_id") == CATCH_ALL_ATHLETE)).distinct()
    return kept.unionByName(unmerged)


def upsert(curated_path: str | None, batch: DataFrame, out_path: str) -> str:
    """Merge ``batch`` into the table at ``curated_path`` and write the result as a new version."""
    spark = batch.sparkSession
    curated = None if curated_path is None else spark.read.schema(batch.schema).parquet(curated_path)
    merge_latest(curated, batch).write.parquet(out_path)
    return out_path
