"""Revenue per calendar month over a live feed, with a watermark on the sale date.

The stream brings whole files in the order of their landing. The watermark at a file is the latest
sale date of the files landed before it, minus 30 days. Sales before the watermark are counted as
late; their revenue isn't added.

A month that lies before the watermark can gain no more revenue. Its sums are stored as final and
leave the state, which therefore never holds more than the three months that 30 days can touch.
Late lines for a month that is gone are stored as a further row of that month.

A batch's final sums are a partition of their own. The batch counts once its state is published, in
one small file that also says which files have been taken. So a batch that runs again after a crash
replaces what it had written, and one that was published already is left out.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import REVENUE_SUM
from tillroll.operators import ingest
from tillroll.sources.facts import ConflictError
from tillroll.sources.files import Folder
from tillroll.sources.tables import BatchTables
from tillroll.streaming.feed import start_batches

WATERMARK_DAYS = 30
MONTHS_SCHEMA = "year int, month int, revenue decimal(31,2), lines bigint, late_lines bigint"


def _summed(months: DataFrame) -> DataFrame:
    """One row per month of rows that each hold a part of its sums."""
    return months.groupBy("year", "month").agg(
        F.sum("revenue").cast(REVENUE_SUM).alias("revenue"), F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines")
    )


def _watermarks(days: DataFrame, latest: dt.date | None) -> DataFrame:
    """The watermark at every landing time of ``days``, where earlier batches had sales up to ``latest``.

    The running maximum is taken over whole landing days first (one row a day) and then
    within each day, so no task holds the landing times of the whole feed.
    """
    times = days.groupBy("landed_at").agg(F.max("sale_date").alias("_latest")).withColumn("_day", F.to_date("landed_at"))
    earlier_day = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_in_day = Window.partitionBy("_day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    per_day = times.groupBy("_day").agg(F.max("_latest").alias("_latest"))
    before = per_day.select("_day", F.max("_latest").over(earlier_day).alias("_before"))
    seen = F.greatest(F.max("_latest").over(earlier_in_day), F.col("_before"), F.lit(latest).cast("date"))
    return times.join(before, "_day").select("landed_at", F.date_sub(seen, WATERMARK_DAYS).alias("_watermark"))


class MonthlyRevenue:
    """The sums that a stream has stored under ``root``; also the stream's ``foreachBatch`` function.

    ``list_files`` returns the delivered files (file_name, landed_at, header_line, producer) as of now.
    Ignored are lines of files that aren't listed or have no landing time, and of files that landed no
    later than those taken before, as these can only be replays.
    """

    def __init__(self, spark: SparkSession, root: str, list_files: Callable[[], DataFrame]):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.final = BatchTables(spark, root, {"final_months": MONTHS_SCHEMA})
        self.list_files = list_files

    def state(self) -> dict:
        """The newest published state.

        ``batch``, ``landed`` (microseconds since 1970 of the last landing taken), ``latest`` (sale date)
        and ``months``, the rows that can still gain revenue.
        """
        names = [n for n in self.folder.names("states") if n.endswith(".json")]
        if not names:
            return {"batch": -1, "landed": None, "latest": None, "months": []}
        return json.loads(self.folder.read_text(f"states/{names[-1]}"))

    def _open_months(self, state: dict) -> DataFrame:
        rows = [(y, m, None if r is None else Decimal(r), n, late) for y, m, r, n, late in state["months"]]
        return self.spark.createDataFrame(rows, MONTHS_SCHEMA)

    def read(self) -> DataFrame:
        """Revenue, lines and late lines of every month so far; revenue is NULL where no line has one."""
        state = self.state()
        final = self.final.read("final_months", below=state["batch"] + 1).drop("batch_id")
        return _summed(final.unionByName(self._open_months(state)))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state()
        if batch_id <= state["batch"]:
            return
        files = self.list_files()
        if state["landed"] is not None:
            files = files.where(F.unix_micros("landed_at") > state["landed"])
        lines = ingest.assess_feed(batch, files).where("landed_at is not null")
        sold = F.col("loaded") & F.col("t_sale_date").isNotNull()
        days = lines.groupBy("landed_at", F.when(sold, F.col("t_sale_date")).alias("sale_date")).agg(
            F.sum(F.when(sold, F.col("t_price") * F.col("t_quantity"))).cast(REVENUE_SUM).alias("revenue"),
            F.count_if(sold).alias("lines"),
        ).persist()
        try:
            landed, newest = days.agg(F.max(F.unix_micros("landed_at")), F.max("sale_date")).first()
            latest = dt.date.fromisoformat(state["latest"]) if state["latest"] else None
            months = self._with_batch(state, days, latest)
            latest = max(filter(None, (latest, newest)), default=None)
            gone = F.last_day(F.make_date("year", "month", F.lit(1))) < F.date_sub(F.lit(latest).cast("date"), WATERMARK_DAYS)
            self.final.write(months.where(gone), "final_months", batch_id)
            still_open = [
                [r.year, r.month, None if r.revenue is None else str(r.revenue), r.lines, r.late_lines]
                for r in months.where(~gone).collect()
            ]
        finally:
            days.unpersist()
        published = {
            "batch": batch_id,
            "landed": state["landed"] if landed is None else landed,
            "latest": latest and latest.isoformat(),
            "months": still_open,
        }
        if not self.folder.publish_text(f"states/{batch_id:010d}.json", json.dumps(published)):
            raise ConflictError(f"another stream has published batch {batch_id} of {self.folder.root}")

    def _with_batch(self, state: dict, days: DataFrame, latest: dt.date | None) -> DataFrame:
        """The open months with the sales of ``days`` added, and rows for the late lines of others."""
        late = F.coalesce(F.col("sale_date") < F.col("_watermark"), F.lit(False))
        sales = days.join(_watermarks(days, latest), "landed_at").where("sale_date is not null")
        added = sales.select(
            F.year("sale_date").alias("year"),
            F.month("sale_date").alias("month"),
            F.when(~late, F.col("revenue")).alias("revenue"),
            F.when(late, 0).otherwise(F.col("lines")).alias("lines"),
            F.when(late, F.col("lines")).otherwise(0).alias("late_lines"),
        )
        return _summed(self._open_months(state).unionByName(added))


def start_revenue_stream(
    lines: DataFrame, revenue: MonthlyRevenue, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start adding the streaming feed ``lines`` to ``revenue``.

    For ``checkpoint`` and ``processing_time`` see :func:`tillroll.streaming.feed.start_feed_stream`.
    """
    return start_batches(lines, revenue, checkpoint, processing_time)
