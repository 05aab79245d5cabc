"""Loading a feed from one store into another, each named by connector format, options and location."""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pathwright.sources import lake, warehouse
from pathwright.sources.csv import read_text_csv
from pathwright.sources.storage import Workspace, freed_shuffles

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Store:
    """Where a table is: what the connector ``format`` loads or saves at ``location`` with its ``options``.
    ``partition_by`` is for formats that write a folder per value; connectors that learn of
    partitions by an option of their own get None."""

    format: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = lake.DAY

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        rows = (reader.schema(schema) if schema else reader).load(self.location)
        return rows.select(schema.names) if schema else rows

    def write(self, rows: DataFrame, mode: str = "overwrite", clustered: bool = False) -> None:
        """``clustered`` rows lie together by partition already, as those of a lake table do."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be overwrite or append, not {mode!r}")
        if self.partition_by and not clustered:
            rows = lake.cluster_by_day(rows, self.partition_by)
        writer = rows.write.format(self.format).options(**self.options).mode(mode)
        with freed_shuffles(rows.sparkSession):
            self._save(writer.partitionBy(self.partition_by) if self.partition_by else writer)

    def _save(self, writer: DataFrameWriter) -> None:
        writer.save(self.location)

    def drop_since(self, spark: SparkSession, start: _dt.date) -> bool:
        """Drop the days from ``start`` on. False if the store can't, as Spark has no command for it that
        every connector knows; a subclass can call the one of its connector."""
        return False


class TableStore(Store):
    """A table of the session's catalog, in any format; ``location`` is its name."""

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        rows = spark.read.options(**self.options).table(self.location)
        return rows.select(schema.names) if schema else rows

    def _save(self, writer: DataFrameWriter) -> None:
        writer.saveAsTable(self.location)

    def drop_since(self, spark: SparkSession, start: _dt.date) -> bool:
        warehouse.drop_partitions(spark, self.location, start, day=self.partition_by)
        return True


def read_or_csv(spark: SparkSession, store: Store, csv_path: str) -> tuple[DataFrame, str]:
    """What ``store`` holds, or, only if it has no such table, a CSV copy with all columns as text.
    Returns the rows and which of the two they come from."""
    try:
        return store.read(spark), "warehouse"
    except AnalysisException as error:
        if error.getCondition() not in warehouse.NOT_FOUND | {"PATH_NOT_FOUND"}:
            raise
        log.warning("%s has no %s; reading %s", store.format, store.location, csv_path)
        return read_text_csv(spark, csv_path), "csv"


def publish_since(spark: SparkSession, lake_path: str, target: Store, start: _dt.date) -> None:
    """Make ``target`` hold the lake's rows from ``start`` on: drop those days, then append the rows. A
    store that can't drop days is overwritten with the whole lake table. Either way the lake has
    all that is written, so a stopped run is repaired by the next."""
    if target.drop_since(spark, start):
        target.write(lake.scan_since(spark, lake_path, start), "append", clustered=True)
    else:
        target.write(lake.read_lake(spark, lake_path), "overwrite", clustered=True)


def load_feed(spark: SparkSession, source: Store, target: Store, schema: StructType, mode: str = "overwrite") -> None:
    """Copy a feed from ``source`` to ``target``, which is created if missing, and overwritten or appended
    to. The feed is read completely before the target is touched, so an unknown format, a missing
    source or a value of another type than ``schema`` says leaves the target as it was."""
    with Workspace(spark) as space:
        target.write(space.table(source.read(spark, schema)), mode)
