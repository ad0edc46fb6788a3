"""Tables kept current by streams, with progress and state held by Spark.

Each run takes in the files that have arrived since the last one and stops.
What earlier files contributed lies in Spark's state store, below the
checkpoint folder, so a run never reads old files again and goes on after a
stop without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from patfold.plans import storage

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on the executors' disks; the default store holds all of it in memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arriving(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet files that arrive in a folder, or of a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, p = storage._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = f"{path[:-1]}[{path[-1]}]"  # file streams take folders and patterns only
    return reader.parquet(path)


def run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Take in everything that has arrived, then stop; the next run goes on from there."""
    default = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, default)
    query.awaitTermination()


def keep_aggregate(rows: DataFrame, root: str) -> DataFrame:
    """Bring the stored result of a streaming aggregation up to date and return it.

    Every batch publishes a new version of the table below ``root``, so readers
    never see half of one.
    """
    spark = rows.sparkSession

    def publish(result: DataFrame, batch_id: int) -> None:
        ts = storage.new_version(spark, f"{root}/table")
        ts.write("result", result)
        ts.publish({"batch": batch_id})

    run(spark, rows.writeStream.outputMode("complete").foreachBatch(publish), f"{root}/checkpoint")
    ts = storage.latest_complete(spark, f"{root}/table")
    return spark.createDataFrame([], rows.schema) if ts is None else ts.read("result")


def keep_rows(rows: DataFrame, root: str) -> DataFrame:
    """Add a stream's new rows to the table below ``root``, each exactly once, and return the table."""
    spark = rows.sparkSession
    table = f"{root}/table"
    run(spark, rows.writeStream.format("parquet").option("path", table), f"{root}/checkpoint")
    return spark.read.schema(rows.schema).parquet(table) if storage.exists(spark, table) else spark.createDataFrame([], rows.schema)
