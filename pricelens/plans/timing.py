"""Which attributes make a title reach a deep discount sooner after its release."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import params
from pricelens.functions.scalars import is_paid
from pricelens.operators import hazards
from pricelens.operators.keyed import first_arrivals
from pricelens.plans.reports import bucket_publishers, top_values
from pricelens.sources.tables import Tables

TARGETS = tuple(sorted({target for target, _ in params.SCENARIOS}))
SCHEMA = "target_discount int, covariate string, hazard_ratio double, n_titles long, n_reached long"


def time_to_discount(titles: DataFrame, price_events: DataFrame, targets: Sequence[int] = TARGETS) -> DataFrame:
    """Per paid title and target: days from release to the first such discount, or to the last event.

    ``run`` numbers the targets and ``reached`` tells the two cases apart. Events before the
    release are ignored, and so are titles without later ones.
    """
    since_release = first_arrivals(price_events).join(
        titles.where(is_paid()).select("app_id", "release_date"), "app_id").where("date >= release_date")
    day = F.datediff("date", "release_date")
    per_title = since_release.groupBy("app_id").agg(F.max(day).alias("last"), *[
        F.min(F.when(F.col("discount_pct") >= target, day)).alias(f"first_{target}") for target in targets])
    outcomes = F.explode(F.array(*[F.struct(
        F.lit(run).alias("run"), F.coalesce(f"first_{target}", "last").alias("time"), F.col(f"first_{target}").isNotNull().alias("reached"))
        for run, target in enumerate(targets)])).alias("outcome")
    return per_title.select("app_id", outcomes).select("app_id", "outcome.*")


def compute_discount_timing(titles: DataFrame, price_events: DataFrame, targets: Sequence[int] = TARGETS,
                            top_publishers: int = params.TOP_PUBLISHERS) -> DataFrame:
    """Hazard ratio of each title attribute per target discount; above 1 means sooner.

    The review score counts in standard deviations, and a missing one as the median. Every genre
    and every publisher bucket has a ratio of its own, which a penalty holds near 1 where few
    titles tell.
    """
    spark = titles.sparkSession
    waits = time_to_discount(titles, price_events, targets)
    context = bucket_publishers(titles, top_values(titles, "publisher", top_publishers)).select(
        "app_id", F.col("publisher_bucket").alias("publisher"), F.coalesce("genre", F.lit("missing")).alias("genre"), "review_score_pct")
    subjects = waits.join(context, "app_id").persist()
    try:
        one_each = subjects.where("run = 0")
        median = one_each.agg(F.expr("percentile(review_score_pct, 0.5)")).first()[0]
        score = F.coalesce("review_score_pct", F.lit(median), F.lit(0.0))
        mean, deviation = one_each.agg(F.avg(score), F.stddev_pop(score)).first()
        scaled = (score - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
        names, coefficients = hazards.fit(subjects.withColumn("review_score_pct", scaled), "review_score_pct",
                                          ["genre", "publisher"], len(targets))
        counts = {r["run"]: (r["n"], r["reached"]) for r in subjects.groupBy("run").agg(
            F.count("*").alias("n"), F.count_if("reached").alias("reached")).collect()}
    finally:
        subjects.unpersist()
    rows = [(target, column if value is None else f"{column}={value}", float(ratio), *counts[run])
            for run, target in enumerate(targets) if run in counts
            for (column, value), ratio in zip(names, np.exp(coefficients[run]))]
    return spark.createDataFrame(rows, SCHEMA)


def discount_timing_model(spark: SparkSession, root: str) -> DataFrame:
    """Hazard ratios of title attributes for reaching 30, 50 and 70 % off after release."""
    t = Tables(spark, root)
    return compute_discount_timing(t.titles, t.price_events)
