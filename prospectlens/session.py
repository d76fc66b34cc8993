"""Where jobs keep their durable intermediate and published tables.

Jobs cut long lineages by writing reliable checkpoints, and publish tables under one shared folder: the one
the cluster names in ``spark.checkpoint.dir``. A local session that names none gets a fresh folder of its own,
so tests and laptops work without setup; a cluster session that names none is an error, because a
machine-local folder would not survive the loss of the executor that wrote it.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    app = sc.applicationId
    if current:
        return _LOCAL_ROOTS.get(app, current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (for example on HDFS or object storage) "
            "that every executor can reach"
        )
    root = _LOCAL_ROOTS.get(app)
    if root is None:
        root = tempfile.mkdtemp(prefix="prospectlens-")
        _LOCAL_ROOTS[app] = root
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of any executor, unlike a cached or locally checkpointed copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    """A sortable id for one run of a publishing job: UTC time, then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return "/".join([shared_root(spark), "prospectlens", *parts, new_run_id()])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared root and read it back.

    Like a reliable checkpoint this cuts the lineage and survives executor loss, but later readers get a
    columnar table: they read only the columns they use and can push filters into the scan.
    """
    path = run_folder(df.sparkSession, "stages", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
