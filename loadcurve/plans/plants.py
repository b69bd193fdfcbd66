"""Queries on the plant registry and the manually maintained plant lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcurve.jobs import exports
from loadcurve.operators import registry
from loadcurve.plans import defaults
from loadcurve.sources import plant_lists
from loadcurve.sources.tables import read_table
from loadcurve.storage.scratch import new_scratch_path


def _read_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_plants")


def plants_over_capacity(
    spark: SparkSession, data_dir: str, threshold_mw: float = defaults.LARGE_PLANT_MW
) -> DataFrame:
    """Return registered plants with capacity above ``threshold_mw``, largest first."""
    return registry.plants_over_capacity(_read_plants(spark, data_dir), threshold_mw)


PLANTS_OVER_CAPACITY_SQL = """
SELECT plant_id, plant_name, capacity_mw FROM power_plants
WHERE capacity_mw > 500 ORDER BY capacity_mw DESC
"""


def largest_plants(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Return the top ``k`` registered plants by capacity."""
    return registry.largest_plants(_read_plants(spark, data_dir), k)


LARGEST_PLANTS_SQL = """
SELECT (row_number() OVER (ORDER BY capacity_mw DESC NULLS LAST, plant_id))::INT AS size_rank,
       plant_id, plant_name, capacity_mw
FROM power_plants QUALIFY size_rank <= 2
"""


def plant_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct plant types, including inconsistent spellings."""
    return registry.plant_types(_read_plants(spark, data_dir))


PLANT_TYPES_SQL = "SELECT DISTINCT plant_type FROM power_plants"


def plants_by_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "T"
) -> DataFrame:
    """Return the plants whose name starts with ``prefix``."""
    return registry.plants_by_prefix(_read_plants(spark, data_dir), prefix)


PLANTS_BY_PREFIX_SQL = """
SELECT plant_id, plant_name FROM power_plants WHERE plant_name LIKE 'T%' OR plant_name LIKE 't%'
"""


def plants_with_prefecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plant to its prefecture name."""
    prefectures = read_table(spark, data_dir, "prefectures")
    return registry.plants_with_prefecture(_read_plants(spark, data_dir), prefectures)


PLANTS_WITH_PREFECTURE_SQL = """
SELECT plant_id, plant_name, prefecture_id, prefecture_name
FROM power_plants JOIN prefectures USING (prefecture_id)
"""


def prefectures_with_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prefecture with its population, left-joined to its plants."""
    prefectures = read_table(spark, data_dir, "prefectures")
    return registry.prefectures_with_plants(prefectures, _read_plants(spark, data_dir))


PREFECTURES_WITH_PLANTS_SQL = """
SELECT prefecture_id, prefecture_name, population_millions, plant_id, plant_name
FROM prefectures LEFT JOIN power_plants USING (prefecture_id)
"""


def unassigned_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plants with no assigned prefecture."""
    return registry.unassigned_plants(_read_plants(spark, data_dir))


UNASSIGNED_PLANTS_SQL = (
    "SELECT plant_id, plant_name FROM power_plants WHERE prefecture_id IS NULL"
)

_PLANT_LINES_SQL = r"""
numbered AS (
    SELECT file_id, unnest(lines) AS raw_line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT file_id,
                 regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
          FROM plant_files)
),
parsed AS (
    SELECT *, string_split(raw_line, ',') AS fields,
           try_cast(regexp_extract(
               raw_line, '^[^,]*,[^,]*,[\pZ\t-\r\x85]*([+-]?[0-9]+)[\pZ\t-\r\x85]*$', 1
           ) AS INT) AS capacity
    FROM numbered WHERE line_no > 1
),
plant_lines AS (
    SELECT file_id, line_no, raw_line,
           CASE WHEN len(fields) <> 3 THEN 'field_count' WHEN capacity IS NULL THEN 'capacity'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN fields[1] END AS plant_name,
           CASE WHEN status = 'ok' THEN fields[2] END AS plant_type,
           capacity::BIGINT AS capacity_mw
    FROM parsed
)"""


def read_plant_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant list line with its parsed fields, or an error status if it is malformed."""
    return plant_lists.read_plant_lines(read_table(spark, data_dir, "plant_files"))


READ_PLANT_LINES_SQL = f"WITH {_PLANT_LINES_SQL} SELECT * FROM plant_lines"


def capacity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum capacity by plant type over all valid plant list lines."""
    plants = plant_lists.valid_plants(read_table(spark, data_dir, "plant_files"))
    return registry.capacity_by_type(plants)


CAPACITY_BY_TYPE_SQL = f"""WITH {_PLANT_LINES_SQL}
SELECT plant_type, count(*) AS plants, sum(capacity_mw)::BIGINT AS total_capacity_mw
FROM plant_lines WHERE status = 'ok' GROUP BY ALL
"""


def export_large_plants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold_mw: int = defaults.LARGE_PLANT_MW,
) -> DataFrame:
    """Export the listed plants above ``threshold_mw`` as CSV and read the lines back."""
    export_dir = out_dir or new_scratch_path(spark, "large-plants")
    exports.export_large_plants(
        read_table(spark, data_dir, "plant_files"), export_dir, threshold_mw
    )
    return exports.read_exported_plants(spark, export_dir)


EXPORT_LARGE_PLANTS_SQL = f"""WITH {_PLANT_LINES_SQL}
SELECT plant_name || ',' || plant_type || ',' || capacity_mw AS line
FROM plant_lines WHERE capacity_mw > 500
"""
