"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int, id_column: str) -> DataFrame:
    """At most ``size`` ids of ``rows`` chosen by their hash, with all their columns; the same ones each time.

    Rows without an id are never chosen. Each task sends the ids of its best ``size`` rows at most.
    """
    order = F.xxhash64(F.col(id_column).cast("string"), F.lit("sample"))
    ids = rows.where(F.col(id_column).isNotNull()).select(id_column, order.alias("__order"))
    chosen = ids.orderBy("__order", id_column).limit(size).select(id_column).distinct()
    return rows.join(F.broadcast(chosen), id_column, "left_semi")
