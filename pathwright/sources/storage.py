"""Intermediate results in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pathwright.sources import files


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without that setting gets a
    temporary one; elsewhere the setting is required."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not (context.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared folder, so that lost executors cost no
    recomputation of what led to them."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of queries that end in this block are deleted with them. Spark otherwise keeps them
    until the driver next collects garbage, so a run of many writes would fill the disks."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class Workspace:
    """A new folder in the shared one, for tables that a job needs until its result is complete::

        with Workspace(spark) as space:
            lines = space.table(lines)      # written as compressed Parquet, and read from there
            space.table(result).write...    # all tables go when the block ends
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark).rstrip('/')}/workspace-{uuid.uuid4().hex}"
        self._count = 0

    def path(self) -> str:
        """A path for one more table."""
        self._count += 1
        return f"{self.folder}/{self._count}"

    def table(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        path = self.path()
        writer = rows.write.option("compression", "zstd")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def close(self) -> None:
        files.delete_folder(self.spark, self.folder)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()
