"""Streaming ingest of landed box-score files into a box-score table, exactly once.

The file source reads landed files in arrival order and records in its checkpoint which files each
micro-batch took, so a stopped job resumes with the next unseen file. Each micro-batch checks the footer
schema of its files against the declared schema; matching files are appended as that batch's partition of
the table (see ``changelog``), and mismatching files are recorded in a rejects table with the reason,
instead of failing the stream or silently reading NULLs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from prospectlens.schemas import BOX_SCORES
from prospectlens.streaming.changelog import read_log, write_batch

REJECTS = T.StructType([T.StructField("file", T.StringType()), T.StructField("reason", T.StringType())])


def schema_problem(found: T.StructType, declared: T.StructType) -> str | None:
    """Why a file's schema does not match the declared one (by column name and type), or None."""
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        return "missing columns: " + ", ".join(missing)
    wrong = [f"{f.name} is {have[f.name].simpleString()}" for f in declared.fields if have[f.name] != f.dataType]
    if wrong:
        return "unexpected types: " + ", ".join(wrong)
    extra = [n for n in have if n not in {f.name for f in declared.fields}]
    if extra:
        return "unexpected columns: " + ", ".join(extra)
    return None


def landed_stream(spark: SparkSession, landing: str, schema: T.StructType = BOX_SCORES, max_files: int | None = None) -> DataFrame:
    """The landed Parquet files under ``landing`` (a folder or glob) as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(landing)


def ingest_box_scores(
    spark: SparkSession,
    landing: str,
    table: str,
    rejects: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once every landed file is in the table."""

    def land(batch: DataFrame, batch_id: int) -> None:
        # At most ``max_files`` paths per micro-batch reach the driver.
        files = sorted(r["file_path"] for r in batch.distinct().collect())
        # Each check reads one footer, which is mostly waiting.
        with ThreadPoolExecutor(8) as pool:
            problems = list(pool.map(lambda f: schema_problem(spark.read.parquet(f).schema, BOX_SCORES), files))
        good = [f for f, problem in zip(files, problems) if not problem]
        bad = [(f, problem) for f, problem in zip(files, problems) if problem]
        if good:
            write_batch(spark.read.schema(BOX_SCORES).parquet(*good), table, batch_id)
        if bad:
            write_batch(spark.createDataFrame(bad, REJECTS), rejects, batch_id)

    # The stream itself only lists arriving files (no data column is decoded); each micro-batch then
    # reads the files that passed the schema check.
    paths = landed_stream(spark, landing, BOX_SCORES, max_files).select(F.col("_metadata.file_path").alias("file_path"))
    writer = paths.writeStream.foreachBatch(land)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def box_score_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested box-score rows (every committed batch)."""
    return read_log(spark, table, BOX_SCORES).drop("batch_id")
