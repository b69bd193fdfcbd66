"""Demand-only reports on current readings: the monthly row if present, otherwise the daily one."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from loadcurve.functions.times import period_bounds
from loadcurve.operators import (
    alignment,
    energy,
    peaks,
    precedence,
    profiles,
    quantiles,
)
from loadcurve.plans import defaults, inputs
from loadcurve.plans.inputs import READINGS_SQL, rounded_sql

_MEAN_SQL = rounded_sql("avg(demand_mw)", 1)
_OVER_SQL = "count(*) FILTER (demand_mw > 3500)"
_PCT_OVER_SQL = rounded_sql(f"100 * {_OVER_SQL} / count(*)", 1)


def current_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per series and half-hour and register the ``area_demand_current`` view."""
    return precedence.publish_current_view(inputs.demand(spark, data_dir)).drop("month")


CURRENT_DEMAND_SQL = (
    f"WITH {READINGS_SQL} SELECT * EXCLUDE (day, hour_ts) FROM readings"
)


def day_slice(
    spark: SparkSession, data_dir: str, period: str = defaults.SLICE_PERIOD
) -> DataFrame:
    """Return the half-hourly demand of all series for one day, month or year."""
    return precedence.day_slice(
        inputs.demand(spark, data_dir, period_bounds(period)), period
    )


DAY_SLICE_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, ts, demand_mw FROM readings WHERE ts >= '2026-04-01' AND ts < '2026-04-02'
"""


def source_agreement(
    spark: SparkSession, data_dir: str, tolerance_mw: float = defaults.FEED_TOLERANCE_MW
) -> DataFrame:
    """Compare each series' preliminary daily readings with their monthly corrections."""
    return precedence.source_agreement(inputs.demand(spark, data_dir), tolerance_mw)


SOURCE_AGREEMENT_SQL = """
WITH differences AS (
    SELECT d.series_id, abs(d.demand_mw - m.demand_mw) AS demand,
           abs(d.wind_solar_mw - m.wind_solar_mw) AS wind_solar
    FROM area_demand AS d JOIN area_demand AS m USING (series_id, ts)
    WHERE d.source = 'daily' AND m.source = 'monthly'
)
SELECT series_id, count(demand) AS half_hours_compared,
       count(*) FILTER (demand > 0.05) AS demand_disagreements,
       max(demand) AS max_abs_demand_diff_mw, count(wind_solar) AS wind_solar_compared,
       count(*) FILTER (wind_solar > 0.05) AS wind_solar_disagreements,
       max(wind_solar) AS max_abs_wind_solar_diff_mw
FROM (SELECT DISTINCT series_id FROM area_demand) LEFT JOIN differences USING (series_id)
GROUP BY ALL
"""


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample demand to the hourly grain of the weather data."""
    return alignment.resample_hourly(inputs.readings(spark, data_dir)).drop(
        "month", "day"
    )


RESAMPLE_HOURLY_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, hour_ts, count(*) AS readings, avg(demand_mw) AS demand_mw
FROM readings GROUP BY ALL
"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series' demand by hour of day."""
    return profiles.hourly_profile(inputs.readings(spark, data_dir))


HOURLY_PROFILE_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, hour(ts)::INT AS hour_of_day, count(*) AS readings,
       count(*) - count(demand_mw) AS null_readings, {_MEAN_SQL} AS avg_demand_mw,
       min(demand_mw) AS min_demand_mw, max(demand_mw) AS max_demand_mw
FROM readings GROUP BY ALL
"""


def incomplete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that have some but not all of their 48 half-hourly readings."""
    return profiles.incomplete_days(inputs.readings(spark, data_dir))


INCOMPLETE_DAYS_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, day, count(*) AS rows_present, count(demand_mw) AS values_present
FROM readings GROUP BY ALL HAVING rows_present <> 48 OR values_present <> 48
"""


def daily_exceedance(
    spark: SparkSession, data_dir: str, threshold_mw: float = defaults.PEAK_MW
) -> DataFrame:
    """Return each day's mean demand and its share of periods above the threshold."""
    return profiles.daily_exceedance(inputs.readings(spark, data_dir), threshold_mw)


DAILY_EXCEEDANCE_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, day, {_MEAN_SQL} AS avg_mw, {_OVER_SQL} AS periods_over_3500,
       {_PCT_OVER_SQL} AS pct_over
FROM readings GROUP BY ALL
"""


def day_type_profile(
    spark: SparkSession,
    data_dir: str,
    holidays: Collection[dt.date] = defaults.HOLIDAYS,
    threshold_mw: float = defaults.PEAK_MW,
) -> DataFrame:
    """Aggregate demand and peak periods by day type: weekday, weekend or holiday."""
    return profiles.day_type_profile(
        inputs.readings(spark, data_dir), holidays, threshold_mw
    )


DAY_TYPE_PROFILE_SQL = f"""WITH {READINGS_SQL}
SELECT series_id,
       CASE WHEN day = '2026-04-29' THEN 'holiday' WHEN isodow(day) > 5 THEN 'weekend'
            ELSE 'weekday' END AS day_type,
       count(DISTINCT day) AS days, count(*) AS periods, {_MEAN_SQL} AS avg_mw,
       max(demand_mw) AS max_mw, {_OVER_SQL} AS periods_over_3500, {_PCT_OVER_SQL} AS pct_over
FROM readings GROUP BY ALL
"""


def weekday_holiday_effect(
    spark: SparkSession,
    data_dir: str,
    holidays: Collection[dt.date] = defaults.HOLIDAYS,
) -> DataFrame:
    """Return mean demand per day of week, with and without holidays."""
    return profiles.weekday_holiday_effect(inputs.readings(spark, data_dir), holidays)


WEEKDAY_HOLIDAY_EFFECT_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, dayofweek(day)::INT AS dow, {_MEAN_SQL} AS avg_all,
       {rounded_sql("avg(demand_mw) FILTER (day <> '2026-04-29')", 1)} AS avg_excl_holiday
FROM readings GROUP BY ALL
"""


def day_audit(
    spark: SparkSession, data_dir: str, day: dt.date = defaults.AUDIT_DAY
) -> DataFrame:
    """Summarize one day for every registered series, to distinguish data gaps from low demand."""
    demand = inputs.demand(spark, data_dir, [day])
    series = inputs.series(spark, data_dir)
    return profiles.day_audit(demand, series, day)


DAY_AUDIT_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, DATE '2026-04-20' AS day, count(ts) AS rows_present,
       count(demand_mw) AS values_present, {_MEAN_SQL} AS avg_mw, max(demand_mw) AS max_mw
FROM demand_series LEFT JOIN (FROM readings WHERE day = '2026-04-20') USING (series_id)
GROUP BY series_id
"""


def same_weekday_thresholds(
    spark: SparkSession,
    data_dir: str,
    weekday: int = defaults.WEEKDAY,
    thresholds_mw: Sequence[float] = (defaults.NEAR_PEAK_MW, defaults.PEAK_MW),
) -> DataFrame:
    """Count the periods above each threshold for every date that falls on ``weekday``."""
    return profiles.same_weekday_thresholds(
        inputs.demand(spark, data_dir), weekday, thresholds_mw
    )


SAME_WEEKDAY_THRESHOLDS_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, day, {_MEAN_SQL} AS avg_mw, max(demand_mw) AS max_mw,
       count(*) FILTER (demand_mw > 3400) AS periods_over_3400, {_OVER_SQL} AS periods_over_3500
FROM readings WHERE dayofweek(day) = 1 GROUP BY ALL
"""


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and value of each day's peak demand, including ties."""
    return peaks.daily_peaks(inputs.readings(spark, data_dir))


DAILY_PEAKS_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, ts AS peak_ts, day, dayofweek(day)::INT AS dow,
       strftime(ts, '%H:%M') AS peak_time, demand_mw AS peak_mw
FROM readings
JOIN (SELECT series_id, day, max(demand_mw) AS demand_mw FROM readings GROUP BY ALL)
USING (series_id, day, demand_mw)
"""


def peak_timing_by_day_type(
    spark: SparkSession,
    data_dir: str,
    holidays: Collection[dt.date] = defaults.HOLIDAYS,
) -> DataFrame:
    """Return each area's peak hour distribution for weekdays, Saturdays, Sundays and holidays."""
    return peaks.peak_timing_by_day_type(inputs.readings(spark, data_dir), holidays)


PEAK_TIMING_BY_DAY_TYPE_SQL = f"""WITH {READINGS_SQL},
days AS (
    SELECT series_id, area_id, day, max(demand_mw) AS peak_mw,
           hour(first(ts ORDER BY demand_mw DESC, ts))::INT AS peak_hour,
           CASE WHEN day = '2026-04-29' THEN 'holiday'
                WHEN isodow(day) > 5 THEN lower(dayname(day)) ELSE 'weekday' END AS day_type
    FROM readings GROUP BY series_id, area_id, day HAVING count(*) >= 47
)
SELECT area_id, day_type, peak_hour, count(*) AS series_days, avg(peak_mw) AS avg_peak_mw,
       100 * count(*) / any_value(all_days) AS pct_of_days
FROM days
JOIN (SELECT area_id, day_type, count(*) AS all_days FROM days GROUP BY ALL)
USING (area_id, day_type)
GROUP BY ALL
"""


def area_coincident_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's daily peak of combined demand and the coincidence factor of its series."""
    return peaks.area_coincident_peaks(
        *inputs.readings_with_count_bound(spark, data_dir)
    )


AREA_COINCIDENT_PEAKS_SQL = f"""WITH {READINGS_SQL},
combined AS (
    SELECT area_id, day, ts AS peak_ts, sum(demand_mw) AS peak_mw, count(*) AS series_at_peak
    FROM readings GROUP BY area_id, day, ts
    QUALIFY row_number() OVER (PARTITION BY area_id, day ORDER BY sum(demand_mw) DESC, ts) = 1
),
separate AS (
    SELECT area_id, day, sum(own_peak) AS sum_of_series_peaks_mw
    FROM (SELECT series_id, area_id, day, max(demand_mw) AS own_peak FROM readings GROUP BY ALL)
    GROUP BY ALL
)
SELECT *, peak_mw / nullif(sum_of_series_peaks_mw, 0) AS coincidence_factor
FROM combined JOIN separate USING (area_id, day)
"""


def monthly_energy_balance(
    spark: SparkSession,
    data_dir: str,
    tolerance_mw: float = defaults.BALANCE_TOLERANCE_MW,
) -> DataFrame:
    """Return monthly energy, the wind and solar share, and the count of supply-demand mismatches."""
    return energy.monthly_energy_balance(inputs.readings(spark, data_dir), tolerance_mw)


MONTHLY_ENERGY_BALANCE_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, date_trunc('month', ts)::DATE AS data_month, count(*) AS periods,
       count(*) FILTER (source = 'daily') AS preliminary_periods, sum(demand_mw) / 2 AS demand_mwh,
       100 * sum(wind_solar_mw) / nullif(sum(demand_mw) FILTER (wind_solar_mw IS NOT NULL), 0)
           AS wind_solar_pct,
       count(supply_total_mw) AS balance_checked,
       count(*) FILTER (abs(supply_total_mw - demand_mw) > 1) AS unbalanced_periods
FROM readings GROUP BY ALL
"""


def approx_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand quantiles per area and month, for choosing thresholds and bounds."""
    return quantiles.load_duration(inputs.readings(spark, data_dir))
