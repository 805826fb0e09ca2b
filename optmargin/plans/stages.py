"""Jobs of several stages that can continue after a stop.

Each stage writes to a folder of its own. Once it is finished, its folder is
noted in a small table beside it. A later call takes over noted stages and
gives every other stage a new folder, so partial output is neither read nor
deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from optmargin.session import new_run_id, table_exists

FINISHED_SCHEMA = "stage string, made_from string, path string"


class StageLog:
    """The finished stages of one run below ``base``, made from the inputs and settings in ``made_from``."""

    def __init__(self, spark: SparkSession, base: str, made_from: str):
        self.spark, self.base, self.made_from = spark, base, made_from
        self.log = f"{base}/finished"
        self.finished = {}
        if table_exists(spark, self.log):
            stored = spark.read.schema(FINISHED_SCHEMA).parquet(self.log)
            rows = stored.where(F.col("made_from") == F.lit(made_from)).orderBy("path").collect()
            self.finished = {row["stage"]: row["path"] for row in rows}

    def path(self, stage: str, write: Callable[[str], None]) -> str:
        """The folder of ``stage``, written now unless an earlier call has finished it."""
        if stage not in self.finished:
            path = f"{self.base}/{stage}/{new_run_id()}"
            write(path)
            done = self.spark.createDataFrame([(stage, self.made_from, path)], FINISHED_SCHEMA)
            done.coalesce(1).write.mode("append").parquet(self.log)
            self.finished[stage] = path
        return self.finished[stage]
