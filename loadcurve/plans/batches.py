"""Queries that validate rows against table constraints and write batches of parsed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcurve.functions.frames import union_all
from loadcurve.jobs.batches import write_batches
from loadcurve.operators import constraints
from loadcurve.plans import inputs
from loadcurve.schemas import DEMAND_KEY, DEMAND_MEASURES, WEATHER_KEY, WEATHER_MEASURES
from loadcurve.sources.tables import read_table


def _nan_as_null_sql(measures: Sequence[str]) -> str:
    # Match NaN as a string: Parquet statistics omit NaN, so DuckDB may optimize a numeric test away.
    return ", ".join(
        f"if({x}::VARCHAR LIKE '%nan', NULL, {x}) AS {x}" for x in measures
    )


_BREACHES_SQL = """
    count(*) - count(ts) AS bad_ts,
    count(*) FILTER (source IS NULL OR source NOT IN ('daily', 'monthly')) AS bad_source,
    count(*) FILTER (demand_mw IS NULL OR demand_mw < 0) AS bad_demand,
    count(*) FILTER (solar_mw < 0 OR wind_mw < 0 OR wind_solar_mw < 0) AS bad_renewable,
    count(*) FILTER (source = 'monthly'
        AND coalesce(abs(wind_solar_mw - (wind_mw + solar_mw)) >= 0.05, true)) AS bad_sum"""

_CHECKS_SQL = f"""
lines AS (
    SELECT DISTINCT batch_id, line_no, write_mode, series_id, area_id, ts, source,
           {_nan_as_null_sql(DEMAND_MEASURES)}
    FROM demand_batches
),
breaches AS (
    SELECT batch_id, count(*) AS row_count, {_BREACHES_SQL},
           bad_ts + bad_source + bad_demand + bad_renewable + bad_sum AS total
    FROM lines GROUP BY batch_id
),
verdicts AS (
    SELECT batch_id, min(write_mode) AS mode, min(series_id) AS series_id, min(source) AS source,
           CASE WHEN count(DISTINCT (series_id, source, write_mode)) > 1 THEN 'mixed'
                WHEN mode NOT IN ('merge', 'replace_day', 'replace_month') THEN 'mode'
                WHEN min(total) > 0 THEN 'constraint'
                WHEN mode = 'replace_day' AND count(DISTINCT ts::DATE) > 1 THEN 'scope'
                WHEN mode = 'replace_month' AND count(DISTINCT last_day(ts)) > 1 THEN 'scope'
                WHEN mode <> 'merge' AND count(DISTINCT ts) < count(*) THEN 'duplicate'
                ELSE 'ok' END AS verdict,
           CASE WHEN verdict <> 'ok' THEN NULL
                WHEN mode = 'replace_day' THEN date_trunc('day', min(ts))
                WHEN mode = 'replace_month' THEN date_trunc('month', min(ts))
           END::TIMESTAMP AS scope_start,
           scope_start + CASE mode WHEN 'replace_day' THEN INTERVAL 1 DAY ELSE INTERVAL 1 MONTH END
               AS scope_end
    FROM lines JOIN breaches USING (batch_id) GROUP BY batch_id
)"""


def _table_after_sql(*modes: str) -> str:
    """Build the SQL for the demand table after applying the accepted batches of ``modes``.

    Each row version, stored or from a batch, is retained unless a later replace covers it. Values
    come from the latest retained version, except supply, which comes from the non-merge version.
    """
    return f"""WITH {_CHECKS_SQL},
accepted AS (FROM verdicts WHERE verdict = 'ok' AND mode IN {list(modes)}),
versions AS (
    SELECT *, 'stored' AS write_mode FROM area_demand
    UNION ALL BY NAME SELECT * FROM lines SEMI JOIN accepted USING (batch_id)
)
SELECT series_id, area_id, ts, source, demand_mw, solar_mw, wind_mw, wind_solar_mw,
       max(supply_total_mw) FILTER (write_mode <> 'merge') OVER one_key AS supply_total_mw
FROM versions AS v
WHERE NOT EXISTS (
    FROM accepted AS a
    WHERE a.series_id = v.series_id AND a.source = v.source
      AND v.ts >= a.scope_start AND v.ts < a.scope_end
      AND (v.batch_id IS NULL OR v.batch_id < a.batch_id))
WINDOW one_key AS (PARTITION BY series_id, ts, source)
QUALIFY row_number() OVER (one_key ORDER BY batch_id DESC NULLS LAST, line_no DESC) = 1
"""


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_batches")


def _apply_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None, mode: str | None
) -> DataFrame:
    store = inputs.create_seeded_store(spark, data_dir, out_dir)
    write_batches(store, _read_batches(spark, data_dir), mode)
    return store.demand_rows()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each demand table constraint per batch."""
    return constraints.count_violations(_read_batches(spark, data_dir))


CHECK_CONSTRAINTS_SQL = f"""WITH {_CHECKS_SQL},
repeats AS (
    SELECT batch_id FROM lines WHERE ts IS NOT NULL AND source IS NOT NULL
    GROUP BY batch_id, series_id, ts, source HAVING count(*) > 1
)
SELECT * EXCLUDE (total), total + repeated_keys = 0 AS passes
FROM (SELECT *, (SELECT count(*) FROM repeats AS r WHERE r.batch_id = b.batch_id) AS repeated_keys
      FROM breaches AS b)
"""


def check_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's validation verdict and the time range it may overwrite."""
    checked = constraints.check_batches(_read_batches(spark, data_dir))
    return checked.select("batch_id", "verdict", "scope_start", "scope_end")


CHECK_BATCHES_SQL = f"""WITH {_CHECKS_SQL}
SELECT batch_id, verdict, scope_start, scope_end FROM verdicts
"""


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored demand and weather against the write constraints, as Parquet enforces none.

    Includes rows added by other tools in ``unchecked_demand`` and ``unchecked_weather``.
    """
    demand, weather = (
        inputs.union_optional_table(
            spark, data_dir, read_stored(spark, data_dir), f"unchecked_{name}"
        )
        for name, read_stored in (
            ("demand", inputs.demand),
            ("weather", inputs.weather),
        )
    )
    audit_args_by_table = {
        "area_demand": (
            demand,
            DEMAND_KEY,
            DEMAND_MEASURES,
            constraints.demand_violations(),
        ),
        "weather_hourly": (
            weather,
            WEATHER_KEY,
            WEATHER_MEASURES,
            constraints.weather_violations(),
        ),
    }
    return union_all(
        constraints.audit_table(*audit_args).select(lit(name).alias("table_name"), "*")
        for name, audit_args in audit_args_by_table.items()
    )


AUDIT_STORED_TABLES_SQL = f"""
UNPIVOT (
    SELECT 'area_demand' AS table_name, date_trunc('month', ts)::DATE AS data_month,
           count(*) AS rows_checked, {_BREACHES_SQL},
           count(*) FILTER (figures LIKE '%nan%') AS not_a_number,
           count(*) - count(DISTINCT (series_id, ts, source)) AS repeated_key
    FROM (SELECT series_id, ts, source, concat({", ".join(DEMAND_MEASURES)}) AS figures,
                 {_nan_as_null_sql(DEMAND_MEASURES)}
          FROM (FROM area_demand UNION ALL BY NAME FROM unchecked_demand))
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'weather_hourly' AS table_name, date_trunc('month', ts)::DATE AS data_month,
           count(*) AS rows_checked, count(*) - count(ts) AS bad_ts,
           count(*) FILTER (relative_humidity_pct NOT BETWEEN 0 AND 100) AS bad_humidity,
           count(*) FILTER (figures LIKE '%nan%') AS not_a_number,
           count(*) - count(DISTINCT (area_id, ts)) AS repeated_key
    FROM (SELECT area_id, ts, concat({", ".join(WEATHER_MEASURES)}) AS figures,
                 {_nan_as_null_sql(WEATHER_MEASURES)}
          FROM (FROM weather_hourly UNION ALL BY NAME FROM unchecked_weather))
    GROUP BY ALL
) ON COLUMNS('^bad_|^not_|^repeated_') INTO NAME rule VALUE breaches
"""


def upsert_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the merge batches and return the demand table. Only the batches' columns are set."""
    return _apply_batches(spark, data_dir, out_dir, constraints.MERGE)


UPSERT_ROWS_SQL = _table_after_sql(constraints.MERGE)


def replace_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the batches that overwrite one day of one feed and return the demand table."""
    return _apply_batches(spark, data_dir, out_dir, constraints.REPLACE_DAY)


REPLACE_DAY_SQL = _table_after_sql(constraints.REPLACE_DAY)


def replace_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the batches that overwrite one month of one feed and return the demand table."""
    return _apply_batches(spark, data_dir, out_dir, constraints.REPLACE_MONTH)


REPLACE_MONTH_SQL = _table_after_sql(constraints.REPLACE_MONTH)


def replay_write_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all batches as if written sequentially and return the demand table."""
    return _apply_batches(spark, data_dir, out_dir, None)


REPLAY_WRITE_LOG_SQL = _table_after_sql(*constraints.WRITE_MODES)
