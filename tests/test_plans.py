"""Physical plan tests, with automatic broadcast joins disabled to simulate large tables."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, rand

from loadcurve.functions.times import MONDAY
from loadcurve.operators import alignment, correlation, weather_response
from loadcurve.operators.precedence import current_readings
from loadcurve.operators.writes import upsert
from loadcurve.plans.catalog import all_queries
from loadcurve.schemas import DEMAND_KEY
from loadcurve.sources import daily, monthly, weather
from loadcurve.sources.tables import read_table
from tests.samples import make_reading

pytestmark = pytest.mark.usefixtures("no_automatic_broadcast")

QUERIES = all_queries()


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "current_demand",
        "resample_hourly",
        "incomplete_days",
        "daily_exceedance",
        "same_weekday_thresholds",
        "daily_peaks",
        "intra_hour_ramps",
        "monthly_energy_balance",
    ],
)
def test_intra_month_reports_scan_and_shuffle_once(spark, sample_dir, explain, name):
    plan = explain(QUERIES[name](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_demand_partitioned_by_series_is_not_reshuffled(spark, sample_dir, explain):
    demand_df = read_table(spark, sample_dir, "area_demand").repartition("series_id")
    [shuffle] = re.findall(r"Exchange (.*)", explain(current_readings(demand_df)))
    assert "month" not in shuffle


def test_upsert_into_unwritten_table_skips_join(spark, sample_dir, store, explain):
    batch_df = read_table(spark, sample_dir, "demand_batches")
    assert "Join" not in explain(
        upsert(store.demand.read(), batch_df, DEMAND_KEY, ["batch_id"])
    )


@pytest.mark.parametrize("name", ["day_slice", "day_audit", "day_ahead_forecast"])
def test_date_range_filter_is_pushed_down_to_scan(spark, sample_dir, explain, name):
    plan = explain(QUERIES[name](spark, sample_dir), "formatted")
    pushed_filters = re.findall(r"area_demand.parquet\]\nPushedFilters: (.*)", plan)
    assert pushed_filters and all(
        re.search(r"Than(OrEqual)?\(ts,", filters) for filters in pushed_filters
    )


def test_timestamp_filter_is_pushed_down_through_view(spark, sample_dir, explain):
    QUERIES["current_demand"](spark, sample_dir)
    day_df = spark.sql(
        "FROM area_demand_current SELECT * WHERE ts::date = '2026-04-20'"
    )
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", explain(day_df, "formatted"))
    assert (
        "GreaterThanOrEqual(ts,2026-04-20" in pushed_filters
        and "LessThan(ts,2026-04-21" in pushed_filters
    )


def test_day_slice_prunes_other_month_partitions(spark, store, table, explain):
    store.demand.append(
        table("area_demand", [make_reading(f"2026-0{n}-01", n) for n in (3, 4, 5)])
    )
    day_df = QUERIES["day_slice"](spark, store.root)
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2026-04-01", explain(day_df, "formatted")
    )
    for file in Path(store.root).glob("*/*/*/month=2026-0[35]-01/*/*.parquet"):
        file.write_bytes(b"deliberately corrupted")
    assert [row.demand_mw for row in day_df.collect()] == [4]


@pytest.mark.parametrize("name", ["corr_by_hour_hourly_means", "sign_reversal_check"])
def test_correlations_scan_each_table_once_with_column_pruning(
    spark, sample_dir, explain, name
):
    plan = explain(QUERIES[name](spark, sample_dir), "formatted")
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]
    assert scanned_columns == [
        ["series_id", "area_id", "ts", "source", "demand_mw"],
        ["area_id", "ts", "temperature_c"],
    ]


def test_top_ramps_applies_partial_limit_before_series_shuffle(
    spark, sample_dir, explain
):
    plan = explain(QUERIES["top_ramps"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*10, Partial", plan)


@pytest.mark.parametrize(
    ("reader", "name", "costly_step"),
    [
        (daily.read_demand, "daily_files", "ArrowEvalPython"),
        (monthly.read_demand, "monthly_files", "ArrowEvalPython"),
        (
            weather.read_weather,
            "weather_files",
            "StructField(documents,ArrayType(StructType",
        ),
    ],
)
def test_files_are_parsed_once_and_never_shuffled(
    spark, sample_dir, explain, reader, name, costly_step
):
    plan = explain(reader(read_table(spark, sample_dir, name)))
    assert (plan.count(costly_step), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize(
    "report",
    [
        alignment.bridge_weather,
        alignment.join_coverage,
        correlation.sign_reversal_check,
        lambda readings_df, weather_df: weather_response.daily_demand_weather(
            readings_df, weather_df, MONDAY
        ),
        lambda readings_df, weather_df: weather_response.diagnose_low_demand_days(
            readings_df, weather_df, [], 3500
        ),
    ],
)
def test_skewed_area_triggers_skew_join_optimization(spark, explain, report):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "100",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "16k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    ids_df = session.range(60_000, numPartitions=8)
    monday = expr("TIMESTAMP_NTZ '2026-04-20'")
    demand_df = ids_df.select(
        col("id").alias("series_id"),
        expr("if(id % 3 = 0, 0, id) AS area_id"),
        (monday + expr("make_dt_interval(7 * (id % 3))")).alias("ts"),
        lit("monthly").alias("source"),
        rand(1).alias("demand_mw"),
    )
    weather_df = demand_df.selectExpr(
        "series_id AS area_id", "ts", "1D AS temperature_c"
    )
    result_df = report(current_readings(demand_df), weather_df)
    result_df.collect()
    assert "skew=true" in explain(result_df)
