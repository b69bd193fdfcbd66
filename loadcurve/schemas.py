"""Input table schemas and feed constants shared across modules.

A *series* is one metered demand curve. An *area* has one weather location and any number of series.
Timestamps are local wall-clock times without daylight saving, and a demand ``ts`` is the start of
its half-hour. Null means "not published", never zero.
"""

DAILY = "daily"
MONTHLY = "monthly"
WEATHER = "weather"
SOURCES = (DAILY, MONTHLY)

PERIOD_MINUTES = 30
PERIOD_HOURS = PERIOD_MINUTES / 60
PERIODS_PER_DAY = 48

# A daily file is finalized before its last half-hour ends and expires two days after its date.
PERIODS_PER_DAILY_FILE = 47
UNPUBLISHED_PERIOD = "23:30"
RETENTION_DAYS = 2

DEMAND_KEY = ("series_id", "ts", "source")
DEMAND_MEASURES = (
    "demand_mw",
    "solar_mw",
    "wind_mw",
    "wind_solar_mw",
    "supply_total_mw",
)
DEMAND_COLUMNS = ("series_id", "area_id", "ts", "source", *DEMAND_MEASURES)

WEATHER_KEY = ("area_id", "ts")
WEATHER_MEASURES = (
    "temperature_c",
    "relative_humidity_pct",
    "precipitation_mm",
    "snowfall_cm",
    "wind_speed_kmh",
)
HUMIDITY_RANGE_PCT = (0, 100)

# Sort key that determines the latest capture of a file.
CAPTURE_ORDER = ("captured_at", "capture_id")

TABLES = {
    "demand_series": "series_id bigint, area_id bigint, series_name string, capture_start date",
    "area_demand": (
        "series_id bigint, area_id bigint, ts timestamp_ntz, source string, demand_mw double, "
        "solar_mw double, wind_mw double, wind_solar_mw double, supply_total_mw double"
    ),
    "weather_hourly": (
        "area_id bigint, ts timestamp_ntz, temperature_c double, relative_humidity_pct double, "
        "precipitation_mm double, snowfall_cm double, wind_speed_kmh double"
    ),
    "daily_files": (
        "capture_id bigint, series_id bigint, area_id bigint, file_date date, "
        "captured_at timestamp_ntz, http_status int, content binary"
    ),
    "monthly_files": (
        "capture_id bigint, series_id bigint, area_id bigint, file_month date, "
        "captured_at timestamp_ntz, content binary"
    ),
    "weather_files": "capture_id bigint, area_id bigint, captured_at timestamp_ntz, content binary",
    "demand_batches": (
        "batch_id bigint, line_no int, write_mode string, series_id bigint, area_id bigint, "
        "ts timestamp_ntz, source string, demand_mw double, solar_mw double, wind_mw double, "
        "wind_solar_mw double, supply_total_mw double"
    ),
    "legacy_demand": (
        "series_id bigint, area_id bigint, ts timestamp_ntz, source string, demand_mw double, "
        "solar_mw double, wind_mw double, supply_total_mw double"
    ),
    "ack_requests": (
        "request_id bigint, series_id bigint, gap_date date, source string, "
        "acked_at timestamp_ntz, note string"
    ),
    "prefectures": (
        "prefecture_id bigint, prefecture_name string, region_name string, "
        "population_millions double"
    ),
    "power_plants": (
        "plant_id bigint, plant_name string, plant_type string, capacity_mw double, "
        "prefecture_id bigint"
    ),
    "plant_files": "file_id bigint, content string",
}

# Maps each optional table to the table whose schema it shares. They hold polls that only monitor
# a daily file's publication progress, and rows that other tools added without write validation.
SUPPLEMENTAL_TABLES = {
    "daily_polls": "daily_files",
    "unchecked_demand": "area_demand",
    "unchecked_weather": "weather_hourly",
}
TABLES |= {name: TABLES[base_table] for name, base_table in SUPPLEMENTAL_TABLES.items()}
