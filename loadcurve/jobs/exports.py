"""Exports for downstream consumers. Each writes to a new folder and fails if it already exists."""

from __future__ import annotations

import datetime as dt
import json
import logging
import math
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    from_json,
    lit,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
)

from loadcurve.functions.times import month_start
from loadcurve.jobs.parallel import run_concurrently
from loadcurve.operators.precedence import current_readings, aggregate_by_day
from loadcurve.sources.plant_lists import read_plant_lines
from loadcurve.storage.files import Folder
from loadcurve.verdicts import OK

log = logging.getLogger(__name__)

_LAYOUT_FILE = "_layout.json"


def build_day_documents(readings: DataFrame) -> DataFrame:
    """Build a JSON ``document`` per series and day from `current_readings`, rows sorted by time."""
    days = aggregate_by_day(
        readings,
        F.count("*").alias("row_count"),
        sort_array(collect_list(struct("ts", "demand_mw"))).alias("rows"),
    )
    rows = transform(
        "rows",
        lambda row: struct(
            substring_index(row["ts"].cast("string"), ":", 2).alias("datetime_jst"),
            row["demand_mw"].alias("demand_mw"),
        ),
    )
    document = struct(
        col("day").cast("string").alias("date"),
        col("row_count").alias("count"),
        rows.alias("rows"),
    )
    return days.select(
        "series_id", "day", "row_count", to_json(document).alias("document")
    )


def export_day_documents(
    demand: DataFrame, folder: str, rows_per_shard: int = 100_000
) -> None:
    """Write the `build_day_documents` output for a demand table as tab-separated UTF-8 lines.

    Output is partitioned by ``month=<first day>/shard=<CRC-32 of series_id mod shards>``. Each
    month is split into shards of about ``rows_per_shard`` readings, so a lookup reads roughly 6 MB
    and the partition count scales with the export. ``_layout.json`` has each month's shard count.
    """
    row_counts = demand.groupBy(month_start("ts").cast("string")).count().collect()
    layout_json = json.dumps(
        {month: math.ceil(count / rows_per_shard) for month, count in row_counts}
    )
    documents = build_day_documents(current_readings(demand))
    month = month_start("day")
    num_shards = from_json(lit(layout_json), "map<string, int>")[month.cast("string")]
    partition_cols = {
        "month": month,
        "shard": crc32(col("series_id").cast("string")) % num_shards,
    }
    (
        documents.withColumns(partition_cols)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "series_id", "day")
        .select(*partition_cols, concat_ws("\t", *documents.columns))
        .write.partitionBy(*partition_cols)
        .text(folder)
    )
    Folder(demand.sparkSession, folder).publish_text(_LAYOUT_FILE, layout_json)


def _parse_document_lines(lines: DataFrame) -> DataFrame:
    fields = split("value", "\t")
    return lines.select(
        fields[0].cast("bigint").alias("series_id"),
        fields[1].cast("date").alias("day"),
        fields[2].cast("bigint").alias("row_count"),
        fields[3].alias("document"),
    )


def read_day_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents written by `export_day_documents`."""
    # Each line includes its day, so partition discovery is not needed.
    return _parse_document_lines(spark.read.text(folder, recursiveFileLookup=True))


def find_day_document(
    spark: SparkSession, folder: str, series_id: int, day: dt.date
) -> str | None:
    """Look up the exported document for one series and day, reading only its partition."""
    export_dir = Folder(spark, folder)
    month = str(day.replace(day=1))
    num_shards = json.loads(export_dir.read_text(_LAYOUT_FILE)).get(month, 1)
    partition = (
        f"month={month}/shard={zlib.crc32(str(series_id).encode()) % num_shards}"
    )
    if not export_dir.contains(partition):
        return None
    lines = spark.read.text(f"{folder}/{partition}")
    row = _parse_document_lines(
        lines.where(col("value").startswith(f"{series_id}\t{day}\t"))
    ).first()
    return row.document if row else None


def export_large_plants(
    files: DataFrame, folder: str, threshold_mw: int
) -> dict[str, int]:
    """Clean manually maintained plant lists and return valid, exported and rejected line counts.

    Plants strictly above the threshold go to ``plants`` as ``name,type,capacity`` without a header,
    invalid lines to ``set_aside`` with their location and reason, and counts to ``report.json``.
    """
    lines = read_plant_lines(files)
    is_valid = col("status") == OK
    is_large = col("capacity_mw") > threshold_mw
    plants = lines.where(is_large).select(
        concat_ws(",", "plant_name", "plant_type", "capacity_mw")
    )
    rejected = lines.where(~is_valid).selectExpr(
        "file_id", "line_no", "status AS reason", "raw_line"
    )
    counts = lines.agg(
        count_if(is_valid).alias("valid"),
        count_if(is_large).alias("exported"),
        count_if(~is_valid).alias("set_aside"),
    )
    report, *_ = run_concurrently(
        files.sparkSession,
        lambda: counts.first().asDict(),
        lambda: plants.write.text(f"{folder}/plants"),
        lambda: rejected.write.parquet(f"{folder}/set_aside"),
    )
    Folder(files.sparkSession, folder).publish_text("report.json", json.dumps(report))
    log.info("plant lines: %s", report)
    return report


def read_exported_plants(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines written by `export_large_plants`, preserving carriage returns in names."""
    return spark.read.text(f"{folder}/plants", lineSep="\n").withColumnRenamed(
        "value", "line"
    )
