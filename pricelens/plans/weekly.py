"""The weekly run: discover new titles, then backfill the price history of all titles that lack it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import params
from pricelens.plans.ingest import run_discovery, run_history_backfill
from pricelens.sources import payloads
from pricelens.sources.store import Store
from pricelens.streaming.runner import work_dir

BEFORE = T.StructType([
    T.StructField("run", T.StringType()), T.StructField("app_id", T.LongType()),
    T.StructField("tracked", T.BooleanType()), T.StructField("has_history", T.BooleanType()),
])


def _with_history(price_events: DataFrame) -> DataFrame:
    return price_events.where(F.col("source") == params.SOURCE_HISTORY)


def _note_state(spark: SparkSession, store: Store, run: str) -> None:
    """Store which titles were tracked and which had history when ``run`` first began."""
    if not store.read("weekly_runs", BEFORE).where(F.col("run") == run).isEmpty():
        return
    tracked = store.read("titles").select("app_id", F.lit(True).alias("tracked"))
    history = _with_history(store.read("price_events")).select("app_id", F.lit(True).alias("has_history")).distinct()
    state = tracked.join(history, "app_id", "full").select(F.lit(run).alias("run"), "app_id", "tracked", "has_history")
    began = spark.createDataFrame([(run, None, False, False)], BEFORE)  # marks the run when there are no titles yet
    store.append("weekly_runs", state.unionByName(began), BEFORE)


def run_weekly_refresh(spark: SparkSession, store: Store, run: str) -> dict[str, dict[str, int]]:
    """Discovery, then backfill, the new titles included; returns the counts of both.

    ``run`` names the run, for example by its week. Started again under that name after a stop, it
    adds what is missing and nothing twice.
    """
    _note_state(spark, store, run)
    return {"discovery": run_discovery(spark, store), "backfill": run_history_backfill(spark, store)}


def refreshed_histories(store: Store, run: str) -> DataFrame:
    """Titles that ``run`` added or found without price history, and the price events it wrote for each."""
    before = store.read("weekly_runs", BEFORE).where(F.col("run") == run).select("app_id", "tracked", "has_history")
    written = _with_history(store.read("price_events")).groupBy("app_id").agg(F.count("*").alias("n_events"))
    found = payloads.latest_found(store.read("history_payloads")).select("app_id", F.lit(True).alias("found"))
    had_history = F.coalesce("has_history", F.lit(False))
    titles = store.read("titles").select("app_id").join(before, "app_id", "left").withColumn("is_new", ~F.coalesce("tracked", F.lit(False)))
    return titles.where(F.col("is_new") | ~had_history).join(found, "app_id", "left").join(written, "app_id", "left").select(
        "app_id", "is_new", F.coalesce("found", F.lit(False)).alias("found"),
        F.when(had_history, F.lit(0)).otherwise(F.coalesce("n_events", F.lit(0))).cast("long").alias("n_written"))


def weekly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """What a weekly run over the tables in ``root`` adds; they stay as they are."""
    store = Store(spark, root, work_dir(spark, "weekly-refresh"))
    run_weekly_refresh(spark, store, "refresh")
    return refreshed_histories(store, "refresh")
