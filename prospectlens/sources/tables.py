"""Sinks: the published bundle, the quarantine split, CSV exports and curated tables.

Every write goes to a fresh folder or a fresh ``run_id`` partition; nothing is overwritten in place or
deleted. Readers of the bundle take the newest complete run, so a rerun replaces what readers see as a
whole, and a run that dies half-way is never read because the player table, written last, marks a run as
complete.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prospectlens.session import new_run_id, run_folder, shared_root

BUNDLE_TABLES = ("coefficients", "importance", "auc", "accuracy", "names", "pages", "boards", "players")
# Columns beside the run that split a published table into folders.
BUNDLE_PARTITIONS = {"pages": ["bucket"], "boards": ["view"]}

# Folder column that names each of several exported datasets.
DATASET = "dataset"


@dataclass
class Bundle:
    """The published outputs of one build, read back."""

    run_id: str
    players: DataFrame
    coefficients: DataFrame
    importance: DataFrame
    auc: DataFrame
    accuracy: DataFrame
    names: DataFrame
    pages: DataFrame
    boards: DataFrame


def bundle_root(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/prospectlens/bundles/{name}"


def publish_bundle(root: str, tables: dict[str, DataFrame], run_id: str | None = None) -> str:
    """Append every table under ``root/<table>/run_id=<id>``; the player table goes last."""
    run_id = run_id or new_run_id()
    for name in BUNDLE_TABLES:
        df = tables[name].withColumn("run_id", F.lit(run_id))
        df.write.mode("append").partitionBy("run_id", *BUNDLE_PARTITIONS.get(name, [])).parquet(f"{root}/{name}")
    return run_id


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest run whose player table was written, or None if nothing was published.

    The names of its folders tell; no file is read.
    """
    try:
        files = spark.read.schema("run_id string").parquet(f"{root}/players").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return max((re.search("/run_id=([^/]+)/", file)[1] for file in files), default=None)


def load_bundle(spark: SparkSession, root: str, run_id: str | None = None) -> Bundle:
    """Read the published tables of ``run_id`` (default: the newest complete run)."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published bundle under {root}")

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{name}").where(F.col("run_id") == run_id).drop("run_id")

    return Bundle(run_id, *(read(n) for n in ("players", "coefficients", "importance", "auc", "accuracy", "names", "pages", "boards")))


def write_quarantine(played: DataFrame, rejected: DataFrame) -> tuple[str, str]:
    """Write the played games and the rejected rows (with reasons) as two tables of a fresh run folder."""
    spark = played.sparkSession
    base = run_folder(spark, "quarantine")
    played.write.parquet(f"{base}/played_games")
    rejected.write.parquet(f"{base}/rejected")
    return f"{base}/played_games", f"{base}/rejected"


def export_csv(df: DataFrame, out_dir: str, as_of: _dt.date | None = None, stem: str = "ncaa_draft_data") -> str:
    """Write ``df`` as one CSV dataset with a header, NULL written as NA, named with the as-of date.

    Leading and trailing spaces are kept, since display names can carry them.
    """
    as_of = as_of or _dt.date.today()
    path = f"{out_dir.rstrip('/')}/{stem}_{as_of.isoformat()}.csv"
    _csv_writer(df.write).csv(path)
    return path


def _csv_writer(writer: DataFrameWriter) -> DataFrameWriter:
    return (
        writer.option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def export_each(rows: DataFrame, keys: DataFrame, key: str, out_dir: str, as_of: _dt.date | None = None, stem: str = "ncaa_draft_data") -> str:
    """Write the rows of every ``key`` as a CSV dataset of its own, named with the key and the as-of date.

    ``keys`` lists all keys; those without rows get a dataset with only the header. Two writes make all datasets, however
    many there are. Returns their common folder.
    """
    as_of = as_of or _dt.date.today()
    name = F.concat(F.lit(f"{stem}_"), F.col(key).cast("string"), F.lit(f"_{as_of.isoformat()}.csv")).alias(DATASET)
    named = rows.select(name, "*").drop(key)
    header = ",".join(named.drop(DATASET).columns)
    _csv_writer(named.write.partitionBy(DATASET)).csv(out_dir)
    empty = keys.join(rows.select(key).distinct(), key, "left_anti").select(name, F.lit(header).alias("value"))
    empty.write.mode("append").partitionBy(DATASET).text(out_dir)
    return out_dir


def read_each_export(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Read all datasets of ``export_each`` back together, with their ``key``."""
    whole = T.StructType([*schema.fields, T.StructField(DATASET, T.StringType())])
    rows = read_csv_export(spark, path, whole)
    return rows.select(F.regexp_extract(DATASET, r"_(-?\d+)_[\d-]+\.csv$", 1).cast("long").alias(key), *schema.names)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema, NA as NULL."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)  # a quoted name can hold a line break
        .option("positiveInf", "Infinity")
        .option("negativeInf", "-Infinity")
        .csv(path)
    )
