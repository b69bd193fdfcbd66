"""The tables that the jobs maintain under a single root directory."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from loadcurve.schemas import CAPTURE_ORDER, DEMAND_COLUMNS, TABLES
from loadcurve.storage.files import Folder, unique_name
from loadcurve.storage.table import Table

MAX_BUCKETS = 1024

# A row's source capture, null if none. Prevents late-arriving older files overwriting newer data.
PROVENANCE_SCHEMA = "captured_at timestamp_ntz, capture_id bigint"

_OUTCOME_SCHEMA = (
    f"command string, {PROVENANCE_SCHEMA}, series_id bigint, area_id bigint, verdict string, "
    "reason string, path string"
)


class Store:
    """The demand and weather tables, each at its own grain, and their audit tables.

    ``demand`` and ``weather`` are existing rows used to seed a new store. They are ignored once
    the corresponding table has been written.

    Each month is split into ``buckets`` by series or area, so a correction rewrites only the
    affected buckets. The default is one bucket per cluster core, clamped to between 8 and 1024.
    A table's bucket count is fixed by its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        demand: DataFrame | None = None,
        weather: DataFrame | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.buckets = buckets or min(
            MAX_BUCKETS, max(8, spark.sparkContext.defaultParallelism)
        )
        self.root = str(root).rstrip("/")
        self.demand = self.table(
            "area_demand",
            f"{TABLES['area_demand']}, {PROVENANCE_SCHEMA}",
            partition_by=["source"],
            month_of="ts",
            bucket_of="series_id",
            sort_by=["series_id", "ts"],
            baseline=demand,
        )
        self.weather = self.table(
            "weather_hourly",
            f"{TABLES['weather_hourly']}, {PROVENANCE_SCHEMA}",
            month_of="ts",
            bucket_of="area_id",
            sort_by=["area_id", "ts"],
            baseline=weather,
        )
        self.run_log = self.table(
            "run_log",
            f"{_OUTCOME_SCHEMA}, exit_code int, rows_written bigint, dropped_rows bigint, "
            "first_ts timestamp_ntz, last_ts timestamp_ntz",
            partition_by=["command"],
            month_of="captured_at",
            rebalance=True,
        )
        self.quarantine = self.table(
            "quarantine",
            f"{_OUTCOME_SCHEMA}, detail string, file_date date, file_month date, http_status int, "
            "content binary",
            partition_by=["command"],
            month_of="captured_at",
            rebalance=True,
        )
        self.acks = self.table(
            "gap_acks",
            TABLES["ack_requests"],
            partition_by=["source"],
            sort_by=["series_id"],
        )

    def table(self, name: str, schema: str, **layout: object) -> Table:
        """Return the table ``name`` in this store. See `Table` for the ``layout`` options."""
        return Table(
            self.spark, f"{self.root}/{name}", schema, buckets=self.buckets, **layout
        )

    def demand_rows(self, **partitions: Collection[object]) -> DataFrame:
        """Read the demand table without provenance columns; ``month=[...]`` prunes partitions."""
        return self.demand.read(**partitions).drop(*CAPTURE_ORDER)

    def demand_by_month(self, **partitions: Collection[object]) -> DataFrame:
        """Like `demand_rows`, but include the ``month`` column to allow partition pruning."""
        return self.demand.scan(**partitions).select(*DEMAND_COLUMNS, "month")

    def weather_rows(self, **partitions: Collection[object]) -> DataFrame:
        """Like `demand_rows`, but for the weather table."""
        return self.weather.read(**partitions).drop(*CAPTURE_ORDER)

    def record_status(self, job: str, status: Mapping[str, object]) -> None:
        """Write the status of one run to ``status/<job>/<time>.json``."""
        text = json.dumps(status, default=str)
        Folder(self.spark, f"{self.root}/status/{job}").publish_text(
            f"{unique_name()}.json", text
        )

    def last_status(self, job: str) -> dict[str, object] | None:
        folder = Folder(self.spark, f"{self.root}/status/{job}")
        name = folder.last("*.json")
        return json.loads(folder.read_text(name)) if name else None
