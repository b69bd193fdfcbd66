"""Constraints on the stored tables, and the checks that validate batches against them.

Parquet does not enforce constraints, so every writer validates first. To handle batches of any
size, each check aggregates by key within the batch before aggregating by batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    isnan,
    least,
    struct,
    to_date,
    when,
)

from loadcurve.functions.logic import all_of, any_of, case_when, is_true
from loadcurve.functions.times import month_start
from loadcurve.schemas import (
    DEMAND_KEY,
    DEMAND_MEASURES,
    HUMIDITY_RANGE_PCT,
    MONTHLY,
    SOURCES,
)
from loadcurve.verdicts import OK

MERGE = "merge"
REPLACE_DAY = "replace_day"
REPLACE_MONTH = "replace_month"
WRITE_MODES = (MERGE, REPLACE_DAY, REPLACE_MONTH)

# In monthly rows, ``wind_solar_mw`` must differ from wind plus solar by less than this.
SUM_TOLERANCE_MW = 0.05


def demand_violations() -> dict[str, Column]:
    """Map each row-level demand rule to a non-null predicate that is true when it is violated."""
    solar = col("solar_mw")
    wind = col("wind_mw")
    wind_solar = col("wind_solar_mw")
    sum_matches = is_true(F.abs(wind_solar - (wind + solar)) < SUM_TOLERANCE_MW)
    return {
        "bad_ts": col("ts").isNull(),
        "bad_source": ~is_true(col("source").isin(*SOURCES)),
        "bad_demand": ~is_true(col("demand_mw") >= 0),
        "bad_renewable": is_true(least(solar, wind, wind_solar) < 0),
        "bad_sum": col("source").eqNullSafe(MONTHLY) & ~sum_matches,
    }


def weather_violations() -> dict[str, Column]:
    """Map each row-level weather rule to its violation predicate, like `demand_violations`."""
    return {
        "bad_ts": col("ts").isNull(),
        "bad_humidity": is_true(
            ~col("relative_humidity_pct").between(*HUMIDITY_RANGE_PCT)
        ),
    }


def audit_table(
    table: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    rules: Mapping[str, Column],
) -> DataFrame:
    """Count the violating rows of a stored table per month and rule.

    The ``not_a_number`` rule counts rows with NaN in any of ``measures``; the other rules treat NaN
    as null. ``repeated_key`` counts every row after the first for each ``key``.
    """
    normalized = nan_as_null(
        table.withColumn("has_nan", any_of(map(isnan, measures))), measures
    )
    rules = {**rules, "not_a_number": col("has_nan")}
    key_counts = normalized.groupBy(*key).agg(
        count("*").alias("copies"),
        *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
    )
    monthly_counts = key_counts.groupBy(month_start("ts").alias("data_month")).agg(
        F.sum("copies").alias("rows_checked"),
        *(F.sum(rule).alias(rule) for rule in rules),
        F.sum(col("copies") - 1).alias("repeated_key"),
    )
    return monthly_counts.unpivot(
        ["data_month", "rows_checked"], None, "rule", "breaches"
    )


def nan_as_null(df: DataFrame, measures: Sequence[str] = DEMAND_MEASURES) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass ``>= 0``."""
    return df.withColumns({name: when(~isnan(name), col(name)) for name in measures})


def count_violations(batches: DataFrame) -> DataFrame:
    """Count the rows violating each rule, and the duplicate keys, per batch.

    Redelivered rows are deduplicated before counting.
    """
    rules = demand_violations()
    distinct_lines = (
        nan_as_null(batches)
        .withColumns(rules)
        .select("batch_id", "line_no", *DEMAND_KEY, *rules)
        .distinct()
    )
    key_counts = distinct_lines.groupBy("batch_id", *DEMAND_KEY).agg(
        count("*").alias("lines"), *(count_if(rule).alias(rule) for rule in rules)
    )
    is_duplicate = (
        (col("lines") > 1) & col("ts").isNotNull() & col("source").isNotNull()
    )
    return (
        key_counts.groupBy("batch_id")
        .agg(
            F.sum("lines").alias("row_count"),
            *(F.sum(rule).alias(rule) for rule in rules),
            count_if(is_duplicate).alias("repeated_keys"),
        )
        .withColumn(
            "passes", all_of(col(name) == 0 for name in (*rules, "repeated_keys"))
        )
    )


def check_batches(batches: DataFrame) -> DataFrame:
    """Validate each batch, accepting or rejecting it as a whole.

    An accepted batch has a single ``write_mode``, ``series_id`` and ``source``, with rows from
    ``first_day`` to ``last_day``. In a replace mode, it may delete rows from ``scope_start``
    (inclusive) to ``scope_end`` (exclusive).
    """
    target_cols = ("write_mode", "series_id", "source")
    periods = (
        nan_as_null(batches)
        .groupBy("batch_id", *target_cols, "ts")
        .agg(
            bool_or(any_of(demand_violations().values())).alias("broken"),
            (F.min("line_no") < F.max("line_no")).alias("repeated"),
        )
    )
    summary = periods.groupBy("batch_id").agg(
        F.min(struct(*target_cols)).alias("target"),
        F.max(struct(*target_cols)).alias("other_target"),
        bool_or("broken").alias("broken"),
        bool_or("repeated").alias("repeated"),
        to_date(F.min("ts")).alias("first_day"),
        to_date(F.max("ts")).alias("last_day"),
    )
    mode = col("target.write_mode")
    day = col("first_day")
    month = month_start("first_day")
    scope_start = case_when((mode == REPLACE_DAY, day), (mode == REPLACE_MONTH, month))
    scope_end = case_when(
        (mode == REPLACE_DAY, date_add(day, 1)),
        (mode == REPLACE_MONTH, add_months(month, 1)),
    )
    verdict = case_when(
        (col("target") != col("other_target"), "mixed"),
        (~mode.isin(*WRITE_MODES), "mode"),
        (col("broken"), "constraint"),
        (col("last_day") >= scope_end, "scope"),
        ((mode != MERGE) & col("repeated"), "duplicate"),
        otherwise=OK,
    )
    return summary.select(
        "batch_id",
        verdict.alias("verdict"),
        when(verdict == OK, scope_start).cast("timestamp_ntz").alias("scope_start"),
        when(verdict == OK, scope_end).cast("timestamp_ntz").alias("scope_end"),
        "target.*",
        "first_day",
        "last_day",
    )
