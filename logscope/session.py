"""Session helpers: where jobs read their tables and where they write their output."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "logscope"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, snapshots and streaming checkpoints live below it, so every executor can
    read what another one wrote, and the output survives the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: logscope writes its job outputs below it; "
            "point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{work_root(spark)}/{_WORK_SUBDIR}/{label}-{uuid.uuid4().hex}"


def _context(spark: SparkSession):
    """The SparkContext of a classic session; a Spark Connect session has none."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder below the shared work folder and read back.

    Cuts the lineage like a checkpoint, in one job and as compressed columnar files.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
