"""End-to-end rebuild from the retained raw files to the temperature report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadcurve.jobs.loads import load_daily, load_monthly, load_weather
from loadcurve.jobs.parallel import run_concurrently
from loadcurve.operators.correlation import HOURLY_MEANS, correlate_by_hour
from loadcurve.operators.precedence import current_readings
from loadcurve.storage.store import Store

_REPORT_SCHEMA = (
    "series_id bigint, hour_of_day int, n bigint, avg_temp_c double, avg_demand_mw double, "
    "pearson_r double"
)


def write_temperature_report(store: Store) -> DataFrame:
    """Correlate the stored demand and weather by hour of day, and write the result to the store."""
    demand = store.demand_rows()
    readings = current_readings(demand, at_most=demand.count())
    report = store.table(
        "temperature_report", _REPORT_SCHEMA, sort_by=["series_id", "hour_of_day"]
    )
    report.replace(correlate_by_hour(readings, store.weather_rows(), HOURLY_MEANS))
    return report.read()


def rebuild_and_report(
    store: Store, daily: DataFrame, monthly: DataFrame, weather: DataFrame
) -> DataFrame:
    """Load all three feeds, then build the temperature report from the written tables."""
    run_concurrently(
        store.spark,
        lambda: load_daily(store, daily),
        lambda: load_monthly(store, monthly),
        lambda: load_weather(store, weather),
    )
    return write_temperature_report(store)
