"""New-deal edges: changes of a title's price from no discount to a discount.

Only the first arrival of a (title, date, source) counts. Rows are taken in arrival order; a
row dated before the last accepted one is ignored; an accepted row with a discount after a row
without one is an edge. The stream follows the keyed price table and keeps the last accepted row
of each title in Spark's keyed state, so a batch costs what its own rows cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from pricelens.operators.keyed import ARRIVAL_ORDER, first_arrivals
from pricelens.streaming.prices import KEYED_LAYOUT, keyed_prices
from pricelens.streaming.runner import append_stream, file_stream, shuffle_tasks, stored, stored_bytes, work_dir
from pricelens.udfs import ship_with_tasks

ship_with_tasks(__name__)

EDGE_SCHEMA = T.StructType([
    T.StructField("app_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("source", T.StringType()), T.StructField("price", T.DoubleType()),
    T.StructField("discount_pct", T.IntegerType()), T.StructField("previous_date", T.DateType()),
    T.StructField("previous_discount_pct", T.IntegerType()),
])


def new_deal_edges(price_events: DataFrame) -> DataFrame:
    """All edges, computed in one batch pass."""
    order = Window.partitionBy("app_id").orderBy("landed_at", "seq")
    # The last accepted date before a row is the latest date among all rows before it.
    latest = F.max("date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    accepted = first_arrivals(price_events).withColumn("_latest", latest).where("_latest is null or date >= _latest")
    return accepted.withColumns({
        "previous_date": F.lag("date").over(order), "previous_discount_pct": F.lag("discount_pct").over(order),
    }).where("previous_date is not null and discount_pct > 0 and coalesce(previous_discount_pct, 0) = 0").select(*EDGE_SCHEMA.fieldNames())


def _rows_by_title(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per title, listing its rows in arrival order, for a task that holds all rows of its titles.

    A row dated before an earlier one of the same title is ignored whatever came before the
    batch, so it is left out here.
    """
    rows = [batch for batch in batches if batch.num_rows]
    if rows:
        table = pa.Table.from_batches(rows).sort_by([(column, "ascending") for column in ("app_id", *ARRIVAL_ORDER)])
        day, title = table["day"].to_pandas(), table["app_id"].to_pandas()
        table = table.filter(pa.array(day.eq(day.groupby(title).cummax())))
        title = table["app_id"].to_numpy()
        starts = np.flatnonzero(np.r_[True, title[1:] != title[:-1]])
        bounds = pa.array(np.r_[starts, len(title)], pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.concat_arrays(table[column].chunks)) for column in ("day", "source", "price", "discount_pct")]
        yield pa.RecordBatch.from_arrays([pa.array(title[starts]), *lists], ["app_id", "days", "sources", "prices", "discounts"])


class EdgeFinder(StatefulProcessor):
    """Remembers each title's last accepted row and returns the edges among new rows."""

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", "day int, discount_pct int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        last = self.last.get()
        for row in rows:
            for day, source, price, discount in zip(row.days, row.sources, row.prices, row.discounts):
                if last is None or day >= last[0]:
                    if last is not None and (discount or 0) > 0 and (last[1] or 0) == 0:
                        yield Row(app_id=key[0], day=day, source=source, price=price, discount_pct=discount,
                                  previous_day=last[0], previous_discount_pct=last[1])
                    last = (day, discount)
        self.last.update(last)

    def close(self) -> None:
        pass


def stream_new_deal_edges(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                          work: str | None = None) -> DataFrame:
    """All new-deal edges found while price rows stream in.

    ``work`` is the folder that holds the streams' checkpoints and tables; a stream started
    again with the same folder goes on where it stopped.
    """
    work = work or work_dir(spark, "new-deal-edges")
    keyed, edges = keyed_prices(spark, root, work, max_files_per_trigger), f"{work}/edges"
    rows = file_stream(spark, keyed, KEYED_LAYOUT).select(
        "app_id", F.unix_date("date").alias("day"), "source", "price", "discount_pct", "landed_at", "seq")
    # Python handles a title's rows at once: handing them over one by one costs far more than the work itself.
    titles = rows.repartition(shuffle_tasks(spark, stored_bytes(spark, keyed)), "app_id").mapInArrow(
        _rows_by_title, "app_id long, days array<int>, sources array<string>, prices array<double>, discounts array<int>")
    found = titles.groupBy("app_id").transformWithState(
        EdgeFinder(), "app_id long, day int, source string, price double, discount_pct int, previous_day int, previous_discount_pct int",
        "Append", "None")
    append_stream(found.select("app_id", F.date_from_unix_date("day").alias("date"), "source", "price", "discount_pct",
                               F.date_from_unix_date("previous_day").alias("previous_date"), "previous_discount_pct"),
                  edges, f"{work}/checkpoint")
    return stored(spark, edges, EDGE_SCHEMA)


# Reference SQL (DuckDB): edges from first arrivals in arrival order.
NEW_DEAL_EDGES_SQL = """
WITH ev AS (
  SELECT * FROM price_events
  QUALIFY row_number() OVER (PARTITION BY app_id, date, source ORDER BY landed_at, seq) = 1
), seen AS (
  SELECT *, max(date) OVER (PARTITION BY app_id ORDER BY landed_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ev
), acc AS (
  SELECT *, lag(date) OVER (PARTITION BY app_id ORDER BY landed_at, seq) AS previous_date,
         lag(discount_pct) OVER (PARTITION BY app_id ORDER BY landed_at, seq) AS previous_discount_pct,
         row_number() OVER (PARTITION BY app_id ORDER BY landed_at, seq) AS n
  FROM seen WHERE prev_max IS NULL OR date >= prev_max
)
SELECT app_id, date, source, price, discount_pct, previous_date, previous_discount_pct::INT AS previous_discount_pct
FROM acc WHERE n > 1 AND discount_pct > 0 AND (previous_discount_pct IS NULL OR previous_discount_pct = 0)
"""
