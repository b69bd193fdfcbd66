"""Reports on the relationship between demand and the weather in its area."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import minute

from loadcurve.operators import alignment, correlation, weather_response
from loadcurve.operators.correlation import HALF_HOURLY, HOURLY_MEANS, ON_THE_HOUR
from loadcurve.operators.precedence import current_readings
from loadcurve.plans import defaults, inputs
from loadcurve.plans.inputs import PAIRS_SQL, READINGS_SQL, rounded_sql

_SAME_HOUR_SQL = "weather_hourly AS w ON w.area_id = r.area_id AND w.ts = r.hour_ts"

_PEARSON_SQL = rounded_sql(
    """CASE WHEN count(DISTINCT temperature_c) > 1 AND count(DISTINCT demand_mw) > 1
            THEN corr(temperature_c, demand_mw) END""",
    3,
)

_CORRELATIONS_SQL = f"""{PAIRS_SQL},
bridged AS (
    SELECT r.*, hour(r.ts)::INT AS hour_of_day, temperature_c
    FROM readings AS r JOIN {_SAME_HOUR_SQL} WHERE temperature_c IS NOT NULL
),
points AS (
    SELECT 'hourly_means' AS grain, * FROM pairs
    UNION ALL BY NAME SELECT 'half_hourly' AS grain, * FROM bridged
    UNION ALL BY NAME SELECT 'on_the_hour' AS grain, * FROM bridged WHERE minute(ts) = 0
),
by_hour AS (
    SELECT series_id, grain, hour_of_day, count(*) AS n, {_PEARSON_SQL} AS r
    FROM points GROUP BY ALL
),
pooled AS (
    SELECT series_id, grain, count(demand_mw) AS n, {_PEARSON_SQL} AS r
    FROM (SELECT series_id, unnest(['half_hourly', 'on_the_hour', 'hourly_means']) AS grain
          FROM (SELECT DISTINCT series_id FROM area_demand))
    LEFT JOIN points USING (series_id, grain)
    GROUP BY ALL
)"""


def _load_readings_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.readings(spark, data_dir), inputs.weather(spark, data_dir)


def bridge_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to the temperature for its area and hour."""
    return alignment.bridge_weather(*_load_readings_and_weather(spark, data_dir))


BRIDGE_WEATHER_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, r.ts, r.area_id, demand_mw, temperature_c
FROM readings AS r JOIN {_SAME_HOUR_SQL}
"""


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' readings that match a weather row, by hour and by exact timestamp.

    The difference is the number of rows that a join on raw timestamps would silently drop.
    """
    return alignment.join_coverage(*_load_readings_and_weather(spark, data_dir))


JOIN_COVERAGE_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, count(*) AS demand_rows, count(w.ts) AS matched_rows,
       count(exact.ts) AS matched_rows_exact
FROM readings AS r
LEFT JOIN {_SAME_HOUR_SQL}
LEFT JOIN weather_hourly AS exact ON exact.area_id = r.area_id AND exact.ts = r.ts
GROUP BY ALL
"""


def unmatched_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with no matching weather row for their hour."""
    return alignment.unmatched_periods(*_load_readings_and_weather(spark, data_dir))


UNMATCHED_PERIODS_SQL = f"""WITH {READINGS_SQL}
SELECT series_id, ts, area_id FROM readings AS r ANTI JOIN {_SAME_HOUR_SQL}
"""


def daily_demand_weather(
    spark: SparkSession, data_dir: str, weekday: int = defaults.WEEKDAY
) -> DataFrame:
    """Return daily demand and temperature aggregates for every date that falls on ``weekday``."""
    demand = inputs.demand(spark, data_dir)
    weather = inputs.weather(spark, data_dir)
    return weather_response.daily_demand_weather(demand, weather, weekday)


DAILY_DEMAND_WEATHER_SQL = f"""WITH {READINGS_SQL}
SELECT *
FROM (SELECT series_id, area_id, day, {rounded_sql("avg(demand_mw)", 1)} AS avg_mw,
             max(demand_mw) AS max_mw
      FROM readings GROUP BY ALL)
JOIN (SELECT area_id, ts::DATE AS day, avg(temperature_c) AS avg_temp_c,
             min(temperature_c) AS min_temp_c, max(temperature_c) AS max_temp_c
      FROM weather_hourly GROUP BY ALL) USING (area_id, day)
WHERE dayofweek(day) = 1
"""


def corr_by_hour_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and hourly mean demand within each hour of day.

    This is the primary analysis: it tests whether demand is higher in colder weather, controlling
    for hour of day.
    """
    return correlation.correlate_by_hour(
        *_load_readings_and_weather(spark, data_dir), HOURLY_MEANS
    )


CORR_BY_HOUR_HOURLY_MEANS_SQL = f"""WITH {PAIRS_SQL}
SELECT series_id, hour_of_day, count(*) AS n, avg(temperature_c) AS avg_temp_c,
       {rounded_sql("avg(demand_mw)", 1)} AS avg_demand_mw, {_PEARSON_SQL} AS pearson_r
FROM pairs GROUP BY ALL
"""


def _corr_by_hour(readings: DataFrame, weather: DataFrame, grain: str) -> DataFrame:
    corr_df = correlation.correlate_by_hour(readings, weather, grain)
    return corr_df.selectExpr("series_id", "hour_of_day", "n", "pearson_r AS r")


def corr_by_hour_on_the_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and demand within each hour of day, using only the :00 readings."""
    demand = inputs.demand(spark, data_dir)
    readings = current_readings(demand, minute("ts") == 0, at_most=demand.count())
    return _corr_by_hour(readings, inputs.weather(spark, data_dir), ON_THE_HOUR)


CORR_BY_HOUR_ON_THE_HOUR_SQL = f"""WITH {_CORRELATIONS_SQL}
SELECT * EXCLUDE (grain) FROM by_hour WHERE grain = 'on_the_hour'
"""


def corr_by_hour_half_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and demand within each hour of day, using all readings.

    Each hourly temperature is counted twice, once per half-hourly reading.
    """
    return _corr_by_hour(*_load_readings_and_weather(spark, data_dir), HALF_HOURLY)


CORR_BY_HOUR_HALF_HOURLY_SQL = f"""WITH {_CORRELATIONS_SQL}
SELECT * EXCLUDE (grain) FROM by_hour WHERE grain = 'half_hourly'
"""


def pooled_corr_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and hourly mean demand, pooled across all hours."""
    return correlation.correlate_pooled(
        *_load_readings_and_weather(spark, data_dir), HOURLY_MEANS
    ).drop("grain")


POOLED_CORR_HOURLY_MEANS_SQL = f"""WITH {_CORRELATIONS_SQL}
SELECT * EXCLUDE (grain) FROM pooled WHERE grain = 'hourly_means'
"""


def pooled_corr_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled correlation at the half-hourly and on-the-hour grains."""
    return correlation.correlate_pooled(
        *_load_readings_and_weather(spark, data_dir), HALF_HOURLY, ON_THE_HOUR
    )


POOLED_CORR_BY_GRAIN_SQL = f"""WITH {_CORRELATIONS_SQL}
SELECT * FROM pooled WHERE grain <> 'hourly_means'
"""


def sign_reversal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for Simpson's paradox: a pooled correlation opposite in sign to every per-hour one."""
    return correlation.sign_reversal_check(*_load_readings_and_weather(spark, data_dir))


SIGN_REVERSAL_CHECK_SQL = f"""WITH {_CORRELATIONS_SQL},
signs AS (
    SELECT series_id, grain, p.r AS pooled_r, count(h.r) AS hours,
           count(*) FILTER (h.r < 0) AS negative_hours, count(*) FILTER (h.r > 0) AS positive_hours,
           min(h.r) AS min_r, max(h.r) AS max_r, (count(*) FILTER (h.r <> 0))::INT AS tosses
    FROM pooled AS p LEFT JOIN by_hour AS h USING (series_id, grain)
    GROUP BY ALL
)
SELECT * EXCLUDE (tosses),
       CASE WHEN tosses > 0 THEN list_sum([
           factorial(tosses) // factorial(k::INT) // factorial((tosses - k)::INT)
           FOR k IN range(negative_hours, tosses + 1)]) / 2 ** tosses END AS sign_test_p,
       coalesce(hours > 0 AND (pooled_r > 0 AND negative_hours = hours
                               OR pooled_r < 0 AND positive_hours = hours), false) AS reversal
FROM signs
"""


def temperature_response_buckets(
    spark: SparkSession, data_dir: str, width_c: int = defaults.BAND_WIDTH_C
) -> DataFrame:
    """Bin demand by temperature, normalized by hour of day, to reveal a V-shaped response."""
    return weather_response.temperature_bands(inputs.pairs(spark, data_dir), width_c)


TEMPERATURE_RESPONSE_BUCKETS_SQL = f"""WITH {PAIRS_SQL}
SELECT series_id, (floor(temperature_c / 2) * 2)::INT AS band_start_c, count(*) AS n,
       avg(demand_mw) AS avg_demand_mw, sum(demand_mw) / nullif(sum(norm), 0) AS relative_demand
FROM (SELECT *, avg(demand_mw) OVER (PARTITION BY series_id, hour_of_day) AS norm FROM pairs)
GROUP BY ALL
"""


def soft_day_diagnosis(
    spark: SparkSession,
    data_dir: str,
    holidays: Collection[dt.date] = defaults.HOLIDAYS,
    threshold_mw: float = defaults.PEAK_MW,
) -> DataFrame:
    """Classify working days with no peak period as data gap, warm, near miss or unexplained."""
    demand = inputs.demand(spark, data_dir)
    weather = inputs.weather(spark, data_dir)
    return weather_response.diagnose_low_demand_days(
        demand, weather, holidays, threshold_mw
    )


SOFT_DAY_DIAGNOSIS_SQL = f"""WITH {READINGS_SQL},
temps AS (
    SELECT area_id, ts::DATE AS day, avg(temperature_c) AS mean_c FROM weather_hourly GROUP BY ALL
),
soft AS (
    SELECT series_id, area_id, day, count(*) AS periods, max(demand_mw) AS max_mw
    FROM readings WHERE isodow(day) <= 5 AND day <> '2026-04-29'
    GROUP BY ALL HAVING max_mw <= 3500
),
compared AS (
    SELECT s.*, max(mean_c) FILTER (t.day = s.day) AS avg_temp_c,
           avg(mean_c) FILTER (t.day <> s.day) AS peer_temp_c
    FROM soft AS s
    LEFT JOIN temps AS t ON t.area_id = s.area_id AND last_day(t.day) = last_day(s.day)
                        AND isodow(t.day) = isodow(s.day)
    GROUP BY ALL
)
SELECT *, CASE WHEN periods < 47 THEN 'data_gap' WHEN avg_temp_c - peer_temp_c > 5 THEN 'warm'
               WHEN max_mw >= 3300 THEN 'near_miss' ELSE 'unexplained' END AS cause
FROM compared
"""
