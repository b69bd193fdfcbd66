"""Queries on the registry of power plants and prefectures."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    substring,
    translate,
)


def plants_over_capacity(plants: DataFrame, threshold_mw: float) -> DataFrame:
    """Return the plants with capacity strictly above the threshold, largest first."""
    return (
        plants.where(col("capacity_mw") > threshold_mw)
        .select("plant_id", "plant_name", "capacity_mw")
        .orderBy(desc("capacity_mw"), "plant_id")
    )


def largest_plants(plants: DataFrame, k: int) -> DataFrame:
    """Rank the top ``k`` plants by capacity, with nulls last and ties broken by lowest id."""
    sort_order = [desc_nulls_last("capacity_mw"), asc("plant_id")]
    # The limit is applied per partition first, so the global window processes only k rows.
    top_plants = plants.orderBy(*sort_order).limit(k)
    rank = row_number().over(Window.orderBy(*sort_order))
    return top_plants.select(
        rank.alias("size_rank"), "plant_id", "plant_name", "capacity_mw"
    )


def plant_types(plants: DataFrame) -> DataFrame:
    """Return the distinct plant types without normalization, to expose inconsistent spellings."""
    return plants.select("plant_type").distinct()


def plants_by_prefix(plants: DataFrame, prefix: str) -> DataFrame:
    """Return the plants whose name starts with ``prefix``, ignoring case for ASCII letters only."""

    def ascii_lower(text: Column) -> Column:
        return translate(text, ascii_uppercase, ascii_lowercase)

    name_prefix = substring("plant_name", 1, len(prefix))
    return plants.where(ascii_lower(name_prefix) == ascii_lower(lit(prefix))).select(
        "plant_id", "plant_name"
    )


def plants_with_prefecture(plants: DataFrame, prefectures: DataFrame) -> DataFrame:
    """Join each plant to its prefecture's name, dropping plants with no matching prefecture."""
    return plants.join(prefectures, "prefecture_id").select(
        "plant_id", "plant_name", "prefecture_id", "prefecture_name"
    )


def prefectures_with_plants(prefectures: DataFrame, plants: DataFrame) -> DataFrame:
    """Return every prefecture with each of its plants, or once with nulls if it has none.

    A left join cannot broadcast the prefectures and would shuffle all plants onto a few dozen join
    keys. An inner join can, so it is unioned with an anti join against the distinct ids in use.
    """
    prefecture_dim = prefectures.select(
        "prefecture_id", "prefecture_name", "population_millions"
    )
    matched = prefecture_dim.join(
        plants.select("prefecture_id", "plant_id", "plant_name"), "prefecture_id"
    )
    unmatched = prefecture_dim.join(
        plants.select("prefecture_id").distinct(), "prefecture_id", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def unassigned_plants(plants: DataFrame) -> DataFrame:
    """Return the plants with a null ``prefecture_id``."""
    return plants.where(col("prefecture_id").isNull()).select("plant_id", "plant_name")


def capacity_by_type(plants: DataFrame) -> DataFrame:
    """Return the plant count and total capacity per plant type."""
    return plants.groupBy("plant_type").agg(
        count("*").alias("plants"), F.sum("capacity_mw").alias("total_capacity_mw")
    )
