"""The dataset catalog (index of published datasets)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ("pos", "name", "title", "type", "updated_at", "entity_count",
                   "target_count", "tags", "resources")


def catalog_scan(index: DataFrame) -> DataFrame:
    """One row per catalog entry in index order; missing counts read as 0."""
    return index.select(
        "pos", "name", "title", "type", "updated_at",
        F.coalesce(F.col("entity_count"), F.lit(0)).cast("bigint").alias("entity_count"),
        F.coalesce(F.col("target_count"), F.lit(0)).cast("bigint").alias("target_count"),
        "tags", "resources")


CATALOG_SCAN_SQL = """
SELECT pos, name, title, type, updated_at, coalesce(entity_count, 0) AS entity_count,
       coalesce(target_count, 0) AS target_count, tags, resources
FROM datasets_index
"""
