"""Read weather downloads: JSON objects whose ``hourly`` field holds parallel arrays.

The arrays are first read as variants, which preserve their JSON types. A typed schema would
silently coerce between strings and numbers, and zipping would pad a short array with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    lit,
    posexplode,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

from loadcurve.functions.frames import with_columns_evaluated_once
from loadcurve.functions.logic import all_of, case_when, is_true
from loadcurve.functions.text import to_wall_clock
from loadcurve.schemas import HUMIDITY_RANGE_PCT, WEATHER_MEASURES
from loadcurve.verdicts import OK, verdict_for

# Source array names, keyed by output column name.
TIME_KEY = "time"
MEASURE_KEYS = {
    "temperature_c": "temperature_2m",
    "relative_humidity_pct": "relative_humidity_2m",
    "wind_speed_kmh": "wind_speed_10m",
    "precipitation_mm": "precipitation",
    "snowfall_cm": "snowfall",
}

REQUIRED_KEYS = (TIME_KEY, *MEASURE_KEYS.values())

_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:[0-5]\d)?"
_NUMERIC_ARRAY_PATTERN = r"\AARRAY<(BIGINT|DECIMAL|DOUBLE|VOID)\b"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_json(document_type: str) -> Column:
    """Wrap ``content`` in the ``documents`` array of a JSON envelope and parse it.

    Spark stops reading after the first JSON value and would ignore trailing content. Inside the
    envelope, trailing content shows up as a syntax error, a second document, or a premature end.
    """
    text = try_validate_utf8(col("content").cast("string"))
    envelope = concat(lit('{"documents":['), text, lit('],"complete":true}'))
    schema = f"documents array<{document_type}>, complete boolean, corrupt string"
    return from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _is_valid_json(envelope: Column) -> Column:
    is_single_document = envelope["complete"] & (array_size(envelope["documents"]) == 1)
    return is_true(is_single_document) & envelope["corrupt"].isNull()


def _hourly_field() -> Column:
    return get("envelope.documents", 0)["hourly"]


def _with_arrays(captures: DataFrame) -> DataFrame:
    """Add the parsed ``envelope``, each array's JSON ``types``, and the typed arrays."""
    fields_ddl = ", ".join(f"`{key}` variant" for key in REQUIRED_KEYS)
    hourly = _hourly_field()

    def parse_to_minute(time: Column) -> Column:
        return to_wall_clock(time, _TIME_PATTERN, substring_index(time, ":", 2))

    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            captures, envelope=_parse_json(f"struct<hourly struct<{fields_ddl}>>")
        ),
        types=struct(
            *(schema_of_variant(hourly[key]).alias(key) for key in REQUIRED_KEYS)
        ),
        ts=transform(hourly[TIME_KEY].try_cast("array<string>"), parse_to_minute),
        **{
            name: hourly[key].try_cast("array<double>")
            for name, key in MEASURE_KEYS.items()
        },
    )


def parse(captures: DataFrame) -> DataFrame:
    """Validate each capture, adding ``verdict`` and ``reason``.

    Accepted captures also get their time range and ``rows``.
    """
    types = col("types")
    row_count = array_size("ts")
    missing_keys = concat_ws(
        ",",
        *(when(~is_true(types[key].startswith("ARRAY")), key) for key in REQUIRED_KEYS),
    )
    all_numeric = all_of(
        types[key].rlike(_NUMERIC_ARRAY_PATTERN) for key in MEASURE_KEYS.values()
    )
    has_bad_humidity = exists(
        "relative_humidity_pct", lambda pct: ~pct.between(*HUMIDITY_RANGE_PCT)
    )
    # Only documents that fail to parse are re-parsed, to tell syntax errors from schema mismatches.
    parse_error_reason = when(
        _is_valid_json(_parse_json("variant")), "hourly"
    ).otherwise("json")
    reason_expr = case_when(
        (col("content").isNull(), "unavailable"),
        (~_is_valid_json(col("envelope")), parse_error_reason),
        (_hourly_field().isNull(), "hourly"),
        (missing_keys != "", "keys"),
        (~all_of(array_size(name) == row_count for name in MEASURE_KEYS), "lengths"),
        (row_count == 0, "empty"),
        (exists("ts", lambda ts: ts.isNull()), "time"),
        (~all_numeric | has_bad_humidity, "values"),
        (array_size(array_distinct("ts")) < row_count, "duplicate"),
        otherwise=OK,
    )
    reason = col("reason")
    return with_columns_evaluated_once(
        _with_arrays(captures), reason=reason_expr
    ).select(
        *captures.columns,
        verdict_for(reason).alias("verdict"),
        reason,
        when(reason == "keys", missing_keys).alias("missing_keys"),
        when(reason == OK, row_count).cast("bigint").alias("row_count"),
        when(reason == OK, array_min("ts")).alias("first_ts"),
        when(reason == OK, array_max("ts")).alias("last_ts"),
        when(reason == OK, arrays_zip("ts", *WEATHER_MEASURES)).alias("rows"),
    )


def read_weather(captures: DataFrame) -> DataFrame:
    """Return the hourly readings of every accepted download."""
    return (
        parse(captures)
        .select("capture_id", "area_id", posexplode("rows").alias("index", "hour"))
        .select(
            "capture_id", (col("index") + 1).alias("element_no"), "area_id", "hour.*"
        )
    )
