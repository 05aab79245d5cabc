"""Paid GMV per country, kept up to date while order lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pathwright.functions import money
from pathwright.sources import files

#: Each micro-batch writes its result to a folder ``version=<batch id>``.
VERSION = "version"
#: Versions that a running stream leaves for readers that still use them.
KEPT_VERSIONS = 3


def paid_gmv_stream(spark: SparkSession, source_path: str, schema: StructType, result_path: str,
                    checkpoint: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that reads order-line files from ``source_path`` and keeps the running
    paid GMV per country as stored. The aggregate lives in Spark's fault-tolerant state store
    (exact decimal sums). Each micro-batch writes the whole small result as a new version under
    ``result_path``, so readers always find a complete one; a replayed batch replaces its own. A micro-batch costs
    the same however little it brings, so by default it takes all files that have landed;
    ``files_per_trigger`` limits them."""
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    lines = (spark.readStream.schema(schema).options(**limit)
             .parquet(source_path))
    running = (lines.where(F.col("payment_time_utc").isNotNull())
               .groupBy("country").agg(F.sum(money.cents("gmv")).alias("_gmv")))
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"{result_path}/{VERSION}={batch_id}"
        batch.select("country", F.col("_gmv").cast("double").alias("gmv")).write.mode("overwrite").parquet(version)
        written.append(version)
        if len(written) > KEPT_VERSIONS:
            files.delete_folder(spark, written.pop(0))

    return (running.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).start())


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest complete version of the result."""
    versions = files.list_partition_values(spark, result_path, VERSION)
    complete = [int(v) for v, folder in versions.items() if files.exists(spark, f"{folder}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no complete result under {result_path} yet")
    return spark.read.parquet(versions[str(max(complete))])
