"""Incremental daily ingest from streams of landed details and review payloads.

Both payload streams land in one table, a partition per UTC day of the fetch. A second stream
follows it and applies the batch ingest rules anew to the days that a batch touches. The outcome
after the last batch equals one batch ingest over all payloads, however they were split. At the
end of a run the stored tables follow: new events are appended, each key once, free flags are set
and the scores of titles gone free are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import schemas
from pricelens.functions.scalars import utc_date
from pricelens.operators.keyed import PRICE_KEY, delete_keys
from pricelens.plans.ingest import DERIVED_TABLES, apply_free_flags, compute_daily_ingest, latest_free_flags, with_arrival
from pricelens.sources.store import Store
from pricelens.sources.tables import read_table, table_path
from pricelens.streaming.runner import (
    append_stream,
    each_batch,
    file_stream,
    overwrite_partitions,
    stored,
    stored_bytes,
    work_dir,
    write_batch,
)

DAY = T.StructField("day", T.DateType())
LANDED = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("app_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()), DAY,
])
REJECTS = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("app_id", T.LongType()),
    T.StructField("date", T.DateType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("price", T.DoubleType()), T.StructField("currency", T.StringType()),
])
FLAGS = T.StructType([
    T.StructField("app_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("new_is_free", T.BooleanType()),
])


def _landed(stream: DataFrame, kind: str) -> DataFrame:
    return stream.select(F.lit(kind).alias("kind"), "fetch_id", "app_id", "fetched_at", "body", utc_date("fetched_at").alias("day"))


def _replace_days(rows: DataFrame, days: DataFrame, path: str) -> None:
    """Replace the partitions of ``days``; a row without a title keeps a day in place that has none left."""
    overwrite_partitions(rows.withColumn("day", F.col("date")).unionByName(days, allowMissingColumns=True), path, "day")


def _by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return stored(spark, path, T.StructType([*schema.fields, DAY])).where("app_id is not null").drop("day")


def stream_daily_ingest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                        work: str | None = None) -> DataFrame:
    """New daily price events written by the incremental ingest over all landed payloads.

    ``work`` is the folder that holds the streams' checkpoints and, under ``tables``, the tables
    it writes; a stream started again with the same folder goes on where it stopped.
    """
    work = work or work_dir(spark, "daily-ingest")
    landed, events, rejects, flags = (f"{work}/{name}" for name in ("landed", "new_price_events", "currency_rejects", "free_flags"))
    # Compared with the tables as they were before the stream began, a repeated batch gives the same rows.
    seed_titles = read_table(spark, root, "titles")
    seed_events = read_table(spark, root, "price_events").select("app_id", "date", "source")

    def payload_stream(name: str, schema: T.StructType, kind: str) -> DataFrame:
        return _landed(file_stream(spark, table_path(root, name), schema, max_files_per_trigger), kind)

    both = payload_stream("detail_payloads", schemas.DETAIL_PAYLOADS, "details").unionByName(
        payload_stream("review_payloads", schemas.REVIEW_PAYLOADS, "reviews"))
    size = sum(stored_bytes(spark, table_path(root, name)) for name in ("detail_payloads", "review_payloads"))
    append_stream(both, landed, f"{work}/landed_checkpoint", "day", size)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        days = [row[0] for row in batch.select("day").distinct().collect()]
        rows = stored(spark, landed, LANDED).where(F.col("day").isin(days)).drop("day")
        details, reviews = (rows.where(F.col("kind") == kind).drop("kind") for kind in ("details", "reviews"))
        found = compute_daily_ingest(details, reviews, seed_titles, seed_events)
        touched = spark.createDataFrame([(day,) for day in days], "day date")
        _replace_days(found.new_events, touched, events)
        _replace_days(found.rejects, touched, rejects)
        write_batch(found.free_flags, flags, batch_id)

    each_batch(file_stream(spark, landed, LANDED), ingest, f"{work}/checkpoint")
    new_events = _by_day(spark, events, schemas.NEW_PRICE_EVENTS)
    _update_tables(Store(spark, root, f"{work}/tables"), seed_titles, new_events, stored(spark, flags, FLAGS))
    return new_events


def _update_tables(store: Store, seed_titles: DataFrame, new_events: DataFrame, flags: DataFrame) -> None:
    latest = flags.groupBy("app_id").agg(F.max_by("new_is_free", F.struct("fetched_at", "fetch_id")).alias("new_is_free"))
    newly_free = latest.where("new_is_free").join(seed_titles.where("coalesce(is_free, false)").select("app_id"), "app_id", "left_anti")
    store.replace("titles", apply_free_flags(store.read("titles"), latest))
    for name in DERIVED_TABLES:
        store.replace(name, delete_keys(store.read(name), newly_free, ["app_id"]))
    unseen = new_events.join(store.read("price_events").select(*PRICE_KEY), list(PRICE_KEY), "left_anti")
    if not unseen.isEmpty():
        store.append("price_events", with_arrival(unseen, store.read("price_events")))
