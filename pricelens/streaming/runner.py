"""Stream plumbing: sources in landing order, tables that streams write, work folders.

A stream writes a table in one of three ways, each safe to repeat after a stop:

* rows that never change go to Spark's own file sink, which commits every batch once;
* a table recomputed from another one is cut into partitions, and a batch overwrites those it touches;
* rows replaced by key are written per batch, and whoever reads the table takes each key's newest.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.readwriter import DataStreamWriter

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the keys would look up every key once more whenever it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Stored size of the rows that one task gets, and of the files of one partition.
TASK_BYTES = 8 << 20
FILE_BYTES = 128 << 20


def work_dir(spark: SparkSession, name: str) -> str:
    """Fresh folder for one job under the cluster's shared checkpoint folder.

    A stream that is given its own folder instead goes on there where it stopped. The fresh
    folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint dir), and without one
    from the warehouse, which on a cluster must be a shared folder then.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_streams"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _status(spark: SparkSession, path: str):
    """What the file system says about ``path``; None when nothing is there."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(place) if fs.exists(place) else None


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a table folder (or a single parquet file) in landing order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = _status(spark, path)
    if status is not None and status.isFile():
        parent, leaf = os.path.split(path.rstrip("/"))
        # A file source needs a folder; a one-file glob keeps the single file as the input.
        return reader.option("basePath", parent).parquet(f"{parent}/{leaf[:-1]}[{leaf[-1]}]")
    return reader.parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files of a table folder (or a single file); 0 when nothing is there."""
    status = _status(spark, path)
    if status is None:
        return 0
    return status.getPath().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(status.getPath()).getLength()


def shuffle_tasks(spark: SparkSession, size: int) -> int:
    """Tasks over which to shuffle rows of ``size`` stored bytes, so that none holds much more than ``TASK_BYTES``.

    A stream's plan is fixed before its rows are seen, so Spark cannot fit this number to them.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))


def stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that a stream wrote; empty before its first batch."""
    if _status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, keeping keyed state in RocksDB, then stop."""
    spark = writer._spark
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def append_stream(stream: DataFrame, path: str, checkpoint: str, partition_by: str | None = None, size: int = 0) -> None:
    """Append the stream's rows to the table at ``path``, each batch exactly once.

    A task sorts the rows it writes by partition. ``size`` is the stored size of what the stream
    reads: from ``FILE_BYTES`` on, the rows of a partition are spread over several tasks.
    """
    if partition_by:
        piece = F.pmod(F.xxhash64(*stream.columns), F.lit(max(1, -(-size // FILE_BYTES))))
        stream = stream.repartition(shuffle_tasks(stream.sparkSession, size), partition_by, piece)
    writer = stream.writeStream.format("parquet").option("path", path)
    run_to_end(writer.partitionBy(partition_by) if partition_by else writer, checkpoint)


def each_batch(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Hand every batch to ``process``, which must bear to see the last one again after a stop."""
    run_to_end(stream.writeStream.outputMode(mode).foreachBatch(process), checkpoint)


def overwrite_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Replace the partitions that ``rows`` belong to; the others stay."""
    (rows.repartition(partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's new versions of rows; the same batch replaces what it wrote before."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def newest(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """For every key, the rows of the last batch that wrote it."""
    rows = stored(spark, path, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    last = F.max("batch").over(Window.partitionBy(key))
    return rows.withColumn("last", last).where("batch = last").select(*schema.fieldNames())
