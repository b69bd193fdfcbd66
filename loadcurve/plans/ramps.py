"""Reports on intra-hour ramps: the change in demand between an hour's two readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.operators import quantiles, ramps
from loadcurve.plans import inputs
from loadcurve.plans.inputs import READINGS_SQL, rounded_sql

_RAMPS_SQL = f"""{READINGS_SQL},
ramps AS (
    SELECT b.series_id, b.ts AS half_hour, a.demand_mw AS mw_at_00, b.demand_mw AS mw_at_30,
           b.demand_mw - a.demand_mw AS ramp_mw
    FROM readings AS a
    JOIN readings AS b ON b.series_id = a.series_id AND b.ts = a.ts + INTERVAL 30 MINUTE
    WHERE minute(b.ts) = 30
)"""


def intra_hour_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from the :00 to the :30 reading for every hour that has both."""
    return ramps.intra_hour_ramps(inputs.readings(spark, data_dir))


INTRA_HOUR_RAMPS_SQL = f"WITH {_RAMPS_SQL} SELECT * FROM ramps"


def top_ramps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each series' top ``k`` ramps by magnitude, preserving their sign."""
    return ramps.top_ramps(inputs.readings(spark, data_dir), k)


TOP_RAMPS_SQL = f"""WITH {_RAMPS_SQL}
SELECT series_id,
       (row_number() OVER (PARTITION BY series_id ORDER BY abs(ramp_mw) DESC, half_hour))::INT
           AS ramp_rank,
       half_hour, dayofweek(half_hour)::INT AS dow, mw_at_00, mw_at_30, ramp_mw
FROM ramps QUALIFY ramp_rank <= 10
"""


def ramp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' ramps and flag whether hourly averaging would hide large ones."""
    return ramps.ramp_summary(inputs.readings(spark, data_dir))


RAMP_SUMMARY_SQL = f"""WITH {_RAMPS_SQL},
means AS (SELECT series_id, nullif(avg(demand_mw), 0) AS mean_mw FROM readings GROUP BY ALL)
SELECT series_id, count(ramp_mw) AS pairs, max(abs(ramp_mw)) AS max_abs_ramp_mw,
       max(ramp_mw) AS largest_up_ramp_mw, min(ramp_mw) AS largest_down_ramp_mw,
       {rounded_sql("avg(abs(ramp_mw))", 1)} AS mean_abs_ramp_mw,
       {rounded_sql("100 * max(abs(ramp_mw)) / mean_mw", 2)} AS pct_of_mean_demand,
       100 * max(abs(ramp_mw)) / mean_mw > 5 AS half_hour_grain_justified
FROM means LEFT JOIN ramps USING (series_id)
GROUP BY series_id, mean_mw
"""


def ramps_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ramp statistics by series and hour of day."""
    return ramps.ramps_by_hour(inputs.readings(spark, data_dir))


RAMPS_BY_HOUR_SQL = f"""WITH {_RAMPS_SQL}
SELECT series_id, hour(half_hour)::INT AS hour_of_day, count(*) AS pairs,
       {rounded_sql("avg(ramp_mw)", 1)} AS mean_signed_ramp,
       {rounded_sql("avg(abs(ramp_mw))", 1)} AS mean_abs_ramp,
       max(ramp_mw) AS max_up, min(ramp_mw) AS max_down
FROM ramps GROUP BY ALL
"""


def approx_ramp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ramp size quantiles per area and hour, robust to isolated spikes."""
    return quantiles.ramp_quantiles(inputs.readings(spark, data_dir))
