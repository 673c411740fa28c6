"""What the values of each file look like, counted once per file and added up for whole tables.

A column's type rests on how many of its values are integers, decimals, texts and so on. These counts
can be added, so they are stored for each file when it is first seen. The types of a table then rest
on every value of all its files, and a new snapshot only costs the reading of its own files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.operators import inference as inf
from watchlake.plans import loads
from watchlake.plans import versions as ver

#: The stored table that holds the counts, next to the tables that files are loaded into.
PROFILES = "_profiles"
#: What tells a file, and a later state of it, apart from others.
FILE = ("path", "length", "modified")


def profile_files(files: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """The manifest's files with ``col_no``, ``column`` and the value counts of each of their columns.

    ``manifest``: file_id, path, length and any other columns, which are kept. Only files whose counts
    are not stored under ``root`` yet are parsed; a file that has changed since is parsed again. A file
    without a header has no row. A run that stops stores nothing.
    """
    spark = files.sparkSession
    changed = F.col("modified").cast("string") if "modified" in files.columns else F.lit(None).cast("string")
    times = files.select("file_id", F.coalesce(changed, F.lit("")).alias("modified"))
    listed = manifest.drop("modified").join(times, "file_id").checkpoint(eager=True)

    stored = ver.get_version(spark, root, PROFILES)
    missing = listed.select("file_id", *FILE)
    if stored:
        missing = missing.join(ver.read_version(spark, root, stored), list(FILE), "left_anti").checkpoint(eager=True)
    if stored is None or not missing.isEmpty():
        counts = inf.value_class_profile(loads.parse_files(files, missing), rows=None, per_column=None)
        # A file without columns is stored too, so that it is not parsed again.
        counts = missing.join(counts, "file_id", "left").drop("file_id")
        part = ver.new_part("profiles")
        counts.write.parquet(f"{root.rstrip('/')}/{part}")
        stored = ver.commit(spark, root, stored, ver.Version(
            PROFILES, 0, "profile", counts.schema.json(), [*(stored.parts if stored else []), part]))
    return listed.join(ver.read_version(spark, root, stored).where("column IS NOT NULL"), list(FILE))


def _voted(count=F.col) -> Column:
    """The type that the counts speak for; NULL without any value."""
    votes = [count(name) for name in ("total", "integers", "large", "decimals", "booleans", "texts")]
    return F.when(votes[0] > 0, inf.vote(*votes))


def table_schemas(profiles: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """(column, type) list of each table, as ``loads.run_load`` takes it for new tables.

    ``profiles``: see ``profile_files``, with ``table_name`` and ``load_rank``. A table has the columns of
    all its files, in the order in which they first appear. A column without any value is TEXT.
    """
    columns = profiles.groupBy("table_name", "column").agg(
        F.min(F.struct("load_rank", "col_no")).alias("place"), *[F.sum(name).alias(name) for name in inf.COUNT_COLUMNS])
    found = columns.select("table_name", "place", "column", F.coalesce(_voted(), F.lit("TEXT")).alias("type"))
    schemas: dict[str, list[tuple[str, str]]] = {}
    for row in sorted(found.collect(), key=lambda row: row["place"]):
        schemas.setdefault(row["table_name"], []).append((row["column"], row["type"]))
    return schemas


def type_history(profiles: DataFrame) -> DataFrame:
    """How the type of each table column develops from snapshot to snapshot.

    ``profiles``: see ``profile_files``, with ``table_name`` and ``folder``, the snapshot. One row per
    table, column and snapshot that has the column: its ``values`` there and the ``snapshot_type`` they
    speak for, the ``type`` by all values up to then, and whether that one ``changed`` with this snapshot.
    Types are NULL as long as there is no value; the first type of a column is no change.
    """
    keys = ["table_name", "column"]
    each = profiles.groupBy(*keys, "folder").agg(*[F.sum(name).alias(name) for name in inf.COUNT_COLUMNS])
    # One row per column and snapshot is left here, so these windows stay small.
    dated = Window.partitionBy(*keys).orderBy("folder")
    so_far = dated.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    typed = each.select(*keys, "folder", F.col("total").alias("values"), _voted().alias("snapshot_type"),
                        _voted(lambda name: F.sum(name).over(so_far)).alias("type"))
    return typed.withColumn("changed", F.coalesce(F.lag("type").over(dated) != F.col("type"), F.lit(False)))
