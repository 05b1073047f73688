"""Session-level helpers: where a job may write its own tables and state.

Jobs that cut lineage, keep streaming state or save models write below the
shared folder the cluster names in ``spark.checkpoint.dir``. Each Spark
application gets its own sub-folder, so a job never touches files written by
another application.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only
    a local-mode session without that setting gets a private temporary
    folder; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to every executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="citytrace-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def workspace(spark: SparkSession) -> str:
    """This application's own folder below :func:`shared_dir`."""
    return f"{shared_dir(spark)}/citytrace-{spark.sparkContext.applicationId}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path in this application's workspace."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to this application's workspace and read back, so that later jobs don't repeat its work."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
