"""Session-level helpers: where jobs keep the tables they write.

Jobs never delete or overwrite what an earlier run left behind. Each run
writes into a new ``run=<id>`` folder (ids sort by start time), and tables
that accumulate across runs (backfills, stream outputs) are append-only and
read back as their latest version.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``). On a cluster it must be set, since a
    machine-local folder is not visible to other executors. In local mode a
    fresh temporary folder is made and registered once with the context.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="optmargin-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Version of the folder layout below the shared folder; a new layout gets a
# new name, so tables written by an older layout are never mixed into reads.
LAYOUT = "v6"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable table is stored at ``path`` (a missing path is not an error)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def new_run_id() -> str:
    """A unique id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def job_base(spark: SparkSession, name: str, out: str | None = None) -> str:
    """The folder a job owns: ``out`` if given, else one below the shared folder."""
    if out:
        return out.rstrip("/")
    return f"{shared_dir(spark)}/optmargin/{LAYOUT}/{name}"


def source_key(source: str) -> str:
    """A short name for where data comes from, the same from whatever folder a job is started."""
    whole = source if "://" in source else os.path.abspath(source)
    return hashlib.sha1(whole.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, name: str, out: str | None = None) -> str:
    """A new folder for one run of a job, inside the folder the job owns."""
    return f"{job_base(spark, name, out)}/run={new_run_id()}"
