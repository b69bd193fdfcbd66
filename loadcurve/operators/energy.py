"""Monthly aggregates: energy balance, curtailment, and diffs of corrected files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline, struct, when

from loadcurve.functions.frames import keep_last
from loadcurve.functions.logic import all_of
from loadcurve.functions.stats import array_sum, percent
from loadcurve.functions.times import month_start
from loadcurve.schemas import CAPTURE_ORDER, DAILY, MONTHLY, PERIOD_HOURS
from loadcurve.verdicts import is_accepted

SERIES_MONTH_KEY = ["series_id", "data_month"]


def monthly_energy_balance(readings: DataFrame, tolerance_mw: float) -> DataFrame:
    """Compute energy, wind and solar share, and unbalanced period counts per series and month."""
    imbalance = F.abs(col("supply_total_mw") - col("demand_mw"))
    demand_with_wind_solar = when(col("wind_solar_mw").isNotNull(), col("demand_mw"))
    return readings.groupBy("series_id", col("month").alias("data_month")).agg(
        count("*").alias("periods"),
        count_if(col("source") == DAILY).alias("preliminary_periods"),
        (F.sum("demand_mw") * PERIOD_HOURS).alias("demand_mwh"),
        percent(F.sum("wind_solar_mw"), F.sum(demand_with_wind_solar)).alias(
            "wind_solar_pct"
        ),
        count("supply_total_mw").alias("balance_checked"),
        count_if(imbalance > tolerance_mw).alias("unbalanced_periods"),
    )


def latest_capture_per_month(parsed: DataFrame) -> DataFrame:
    """Return the latest accepted capture per series and month from parsed monthly captures."""
    return keep_last(parsed.where(is_accepted()), SERIES_MONTH_KEY, CAPTURE_ORDER)


def curtailment_share(parsed: DataFrame) -> DataFrame:
    """Compute produced and curtailed energy by fuel from captures parsed with curtailment columns.

    A fuel that the file's layout does not report is null, not zero. Each file is aggregated before
    the latest is selected, so only the totals are shuffled.
    """

    def total_mwh(name: str) -> Column:
        return (array_sum(col(f"rows.{name}_mw")) * PERIOD_HOURS).alias(f"{name}_mwh")

    def build_fuel_columns(fuel: str) -> list[Column]:
        produced = col(f"{fuel}_mwh")
        curtailed = col(f"{fuel}_curtailed_mwh")
        curtailed_pct = percent(curtailed, curtailed + produced).alias(
            f"{fuel}_curtailed_pct"
        )
        return [produced, curtailed, curtailed_pct]

    totals = parsed.select(
        *SERIES_MONTH_KEY,
        *CAPTURE_ORDER,
        "verdict",
        *(total_mwh(fuel) for fuel in ("solar", "wind")),
        *(
            total_mwh(f"{fuel}_curtailed")
            for fuel in ("solar", "wind", "thermal", "biomass")
        ),
    )
    return latest_capture_per_month(totals).select(
        *SERIES_MONTH_KEY,
        "capture_id",
        *build_fuel_columns("solar"),
        *build_fuel_columns("wind"),
        "thermal_curtailed_mwh",
        "biomass_curtailed_mwh",
    )


def correction_diff(corrections: DataFrame, demand: DataFrame) -> DataFrame:
    """Count the rows that loading each correction would add, retract, change or leave unchanged.

    ``corrections`` is the output of `latest_capture_per_month`.
    """
    compare_cols = ("demand_mw", "solar_mw", "wind_mw", "supply_total_mw")
    capture_key = [*SERIES_MONTH_KEY, "capture_id"]
    incoming = corrections.select(*capture_key, inline("rows"))
    stored = (
        demand.where(col("source") == MONTHLY)
        .select("series_id", month_start("ts").alias("data_month"), "ts", *compare_cols)
        .join(corrections.select(*capture_key), SERIES_MONTH_KEY)
    )
    old, new = col("old"), col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    values_equal = all_of(old[name].eqNullSafe(new[name]) for name in compare_cols)
    return (
        incoming.select(*capture_key, "ts", struct(*compare_cols).alias("new"))
        .join(
            stored.select(*capture_key, "ts", struct(*compare_cols).alias("old")),
            [*capture_key, "ts"],
            "full",
        )
        .groupBy(*capture_key)
        .agg(
            count_if(old.isNull()).alias("added"),
            count_if(new.isNull()).alias("retracted"),
            count_if(is_matched & ~values_equal).alias("changed"),
            count_if(is_matched & values_equal).alias("unchanged"),
            F.max(F.abs(new["demand_mw"] - old["demand_mw"])).alias(
                "max_abs_change_mw"
            ),
        )
    )
