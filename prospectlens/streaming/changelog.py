"""An idempotent, batch-keyed table sink for ``foreachBatch`` and its "current rows" reader.

Each micro-batch writes its rows into the partition ``batch_id=<id>`` of the table. A micro-batch that is
replayed after a failure (Structured Streaming replays the last uncommitted batch with the same id and the
same input) rewrites exactly its own partition, so the table holds every batch once: exactly-once output on
top of at-least-once execution.

Keyed tables (state that a later batch revises) are read back as "the rows of the latest batch that
touched each key", which is a partial aggregate plus a semi-join: no window over a key's history.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as micro-batch ``batch_id`` of ``table``, replacing only that batch's partition.

    All rows go to one partition, so they are written straight into its folder: no row is assigned to a partition.
    """
    df.write.mode("overwrite").parquet(f"{table}/{BATCH}={int(batch_id)}")


def read_log(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every row of every committed batch, with ``batch_id``; empty when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def current_rows(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """For each key (NULL is a value), the rows written by the latest batch that wrote the key."""
    return _latest(read_log(spark, table, schema), keys).drop(BATCH)


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = log.groupBy(*keys).agg(F.max(BATCH).alias("_latest"))
    cond = F.col(f"l.{BATCH}") == F.col("r._latest")
    for k in keys:
        cond = cond & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    return log.alias("l").join(latest.alias("r"), cond, "left_semi")


class CompactedLog:
    """A keyed table that micro-batches revise, with a full copy of its current rows every ``every`` batches.

    Readers take the last copy and the batches behind it, so their work does not grow with the age of the stream.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], every: int = 20):
        self._spark, self._batches, self._copies = spark, f"{path}/batches", f"{path}/copies"
        self._schema, self._keys, self._every = schema, keys, every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write what micro-batch ``batch_id`` says about its keys; a replayed batch replaces its own rows."""
        write_batch(rows, self._batches, batch_id)
        if (batch_id + 1) % self._every == 0:
            write_batch(self._current(batch_id + 1, copies_before=batch_id), self._copies, batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        """The rows that one micro-batch wrote."""
        return read_log(self._spark, self._batches, self._schema).where(F.col(BATCH) == batch_id).drop(BATCH)

    def current(self, before: int | None = None) -> DataFrame:
        """For each key the rows of the latest batch that wrote it, looking only at batches ``before`` one if given."""
        return self._current(before, before)

    def _current(self, before: int | None, copies_before: int | None) -> DataFrame:
        batches, copies = (read_log(self._spark, table, self._schema) for table in (self._batches, self._copies))
        ids = {int(found[1]) for file in copies.inputFiles() if (found := re.search(f"/{BATCH}=(\\d+)/", file))}
        last = max((i for i in ids if copies_before is None or i < copies_before), default=-1)
        since = batches.where(F.col(BATCH) > last)
        since = since if before is None else since.where(F.col(BATCH) < before)
        return _latest(copies.where(F.col(BATCH) == last).unionByName(since), self._keys).drop(BATCH)
