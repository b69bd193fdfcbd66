"""Count the rows deleted by each overwrite load, as if the loads ran sequentially.

Each load is modelled as a delete of its scope followed by an insert. With the events for a key
sorted in capture order, each delete removes the rows left by the previous event. This takes a
single sort and avoids a self-join between loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lit, sequence, to_date

from loadcurve.functions.times import month_start
from loadcurve.schemas import CAPTURE_ORDER


def _count_deleted_rows(
    key: Sequence[str], deletes: DataFrame, inserts: DataFrame, row_count: Column
) -> DataFrame:
    events = deletes.select(*key, *CAPTURE_ORDER, lit(0).alias("left"))
    events = events.union(inserts.select(*key, *CAPTURE_ORDER, row_count))
    event_window = Window.partitionBy(*key).orderBy(*CAPTURE_ORDER, "left")
    prev_row_count = lag("left", default=0).over(event_window)
    delete_events = events.withColumn("found", prev_row_count).where(col("left") == 0)
    return delete_events.groupBy("capture_id").agg(F.sum("found").alias("rows_deleted"))


def count_deleted_by_month(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return ``rows_deleted`` per ``capture_id`` of parsed monthly files.

    ``stored`` contains the existing rows of the monthly feed.
    """
    key = ["series_id", "data_month"]
    stored_groups = stored.withColumn("data_month", month_start("ts")).groupBy(
        *key, *CAPTURE_ORDER
    )
    inserts = accepted.select(*key, *CAPTURE_ORDER, "row_count").union(
        stored_groups.count()
    )
    return _count_deleted_rows(key, accepted, inserts, col("row_count"))


def count_deleted_by_span(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return ``rows_deleted`` per ``capture_id`` of parsed weather downloads.

    ``stored`` contains the existing weather rows. Each download produces a delete for every
    timestamp in its span that appears in either the stored or the downloaded rows.
    """
    columns = ["area_id", "ts", *CAPTURE_ORDER]
    downloaded = accepted.withColumn("ts", explode("rows.ts"))
    inserts = stored.select(columns).union(downloaded.select(columns))
    timestamps = inserts.select("area_id", "ts", to_date("ts").alias("day")).distinct()
    day = explode(sequence(to_date("first_ts"), to_date("last_ts"))).alias("day")
    spans = accepted.select("area_id", "first_ts", "last_ts", *CAPTURE_ORDER, day)
    deletes = spans.join(timestamps, ["area_id", "day"]).where(
        "ts BETWEEN first_ts AND last_ts"
    )
    return _count_deleted_rows(["area_id", "ts"], deletes, inserts, lit(1))
