"""Reports and lookups over a stored entity table.

Each report is an aggregate or a filtered top-k that Catalyst plans with partial
aggregation (counts) or per-partition top-k (TakeOrderedAndProject), so no step
gathers table rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_NAME_PATTERN = "trading"
DEFAULT_NAME_LIMIT = 10
DEFAULT_AS_OF = dt.date(2024, 9, 1)
RECENT_DAYS = 7

# Columns that lookups filter on by equality, when the table has them.
LOOKUP_COLUMNS = ("name", "entity_id", "dataset", "entity_type", "source")


def table_stats(table: DataFrame) -> DataFrame:
    """Rows per entity_type (NULL its own group) and the table's total on every row.

    The total is a window over the per-type rows, whose number is the number of
    distinct types, not of table rows.
    """
    per_type = table.groupBy("entity_type").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy()).cast("bigint")
    return per_type.select("entity_type", F.col("rows").cast("bigint"), total.alias("total"))


def count_by(table: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-NULL value of a column, compared exactly, most frequent first."""
    counts = table.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc(column))


def name_search(table: DataFrame, pattern: str = DEFAULT_NAME_PATTERN,
                limit: int = DEFAULT_NAME_LIMIT) -> DataFrame:
    """The ``limit`` matches with the smallest object_key whose name contains the
    literal pattern, both lower-cased."""
    hit = F.lower(F.col("name")).contains(F.lower(F.lit(pattern)))
    return (table.where(F.col("name").isNotNull() & hit)
            .select("object_key", "name", "entity_type", "sanction_program")
            .orderBy("object_key").limit(limit))


def recent_additions(table: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     days: int = RECENT_DAYS) -> DataFrame:
    """Rows created at or after midnight ``days`` before ``as_of``, newest first."""
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    return (table.where(F.col("created_at") >= F.lit(since).cast("timestamp_ntz"))
            .select("object_key", "name", "entity_type", "created_at")
            .orderBy(F.desc("created_at"), F.asc("object_key")))


def write_lookup_layout(table: DataFrame, path: str, partitions: int | None = None) -> None:
    """Rewrite a table clustered for equality lookups, rows unchanged.

    Rows are range-partitioned and sorted on the low-cardinality lookup columns
    (source, dataset, entity_type) and then name, so Parquet min/max statistics
    prune row groups for them; every lookup column also gets a Parquet Bloom filter,
    which prunes row groups for the high-cardinality ones (name, entity_id).
    """
    present = [c for c in LOOKUP_COLUMNS if c in table.columns]
    order = [c for c in ("source", "dataset", "entity_type", "name", "entity_id") if c in present]
    spark = table.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = table.repartitionByRange(n, *order).sortWithinPartitions(*order) if order else table
    writer = laid.write.mode("errorifexists")
    for c in present:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


# DuckDB statements of the same reports over a table registered as loaded_entities,
# with the default parameters; tests compare the jobs with them.
TABLE_STATS_SQL = """
SELECT entity_type, count(*) AS rows, sum(count(*)) OVER () AS total
FROM loaded_entities GROUP BY entity_type
"""

COUNT_BY_COUNTRY_SQL = """
SELECT country, count(*) AS rows FROM loaded_entities
WHERE country IS NOT NULL GROUP BY country
"""

COUNT_BY_PROGRAM_SQL = """
SELECT sanction_program, count(*) AS rows FROM loaded_entities
WHERE sanction_program IS NOT NULL GROUP BY sanction_program
"""

NAME_SEARCH_SQL = f"""
SELECT object_key, name, entity_type, sanction_program FROM loaded_entities
WHERE name IS NOT NULL AND contains(lower(name), lower('{DEFAULT_NAME_PATTERN}'))
ORDER BY object_key LIMIT {DEFAULT_NAME_LIMIT}
"""

RECENT_ADDITIONS_SQL = f"""
SELECT object_key, name, entity_type, created_at FROM loaded_entities
WHERE created_at >= TIMESTAMP '{DEFAULT_AS_OF - dt.timedelta(days=RECENT_DAYS)} 00:00:00'
"""
