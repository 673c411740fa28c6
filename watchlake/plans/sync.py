"""Bringing a stored table in line with a snapshot that lists everything that is valid now."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from watchlake.functions.ranking import with_global_rank
from watchlake.operators import inference as inf
from watchlake.operators import loading as ld
from watchlake.plans import loads
from watchlake.plans import versions as ver
from watchlake.session import stage

#: A change of this column alone does not make a row updated.
UNCOMPARED = "last_updated"
ACTION = "action"


class IncompleteSnapshotError(RuntimeError):
    """The snapshot has a file whose output was not finished."""


@dataclass
class SyncResult:
    """The table afterwards with each row's ``action``, and its new version."""
    rows: DataFrame
    version: ver.Version


def _incoming(files: DataFrame, manifest: DataFrame, schema: list[tuple[str, str]], key: tuple[str, ...]) -> DataFrame:
    """The records that count: typed columns with ``_given``, the columns that the record sets, and
    ``_order``. Of records that share a key, that is the last one by file and record number."""
    records = inf.with_values(loads.parsed_wide(files, manifest)).join(manifest.select("file_id", "load_rank"), "file_id")
    cols, vals = F.col("columns"), F.col("values")
    typed, given = [], []
    for name, type_name in schema:
        raw = ld.raw_value(cols, vals, name)
        value, bad = inf.convert(raw, type_name)
        typed.append(value.alias(name))
        given.append(F.when(F.array_contains(cols, name) & ~bad, F.lit(name)))
    rows = stage(records.select(F.struct("load_rank", "record_no").alias("_order"), *typed,
                                F.array_compact(F.array(*given)).alias("_given")), "incoming")
    keyed = _keyed(key)
    last = rows.where(keyed).groupBy(*key).agg(F.max("_order").alias("_order"))
    return rows.where(keyed).join(last, [*key, "_order"], "left_semi").unionByName(rows.where(~keyed))


def _keyed(key: tuple[str, ...]) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key))


def sync_table(spark: SparkSession, files: DataFrame, manifest: DataFrame, root: str, table: str,
               key: tuple[str, ...] = ("dataset", "entity_id"), load_time: dt.datetime | None = None) -> SyncResult:
    """Update, insert and mark the rows of a stored table by a whole snapshot of it.

    ``manifest`` lists the snapshot's files in ``load_rank`` order; if one is not complete, the job fails
    and changes nothing. Stored rows whose key comes in take the values of all columns that the record's
    file has, NULLs included, but for values that do not fit their column. ``action`` is 'updated' where
    one of them differs from before, except in UNCOMPARED, else 'unchanged'. Rows whose key does not come
    in stay as they are, 'delisted'. New keys are 'inserted', and so is every record that lacks a part of
    its key; stored rows that lack one stay 'unchanged'. The table gets a new version, whose rows are
    written once.
    """
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    missing = [row["path"] for row in manifest.where("NOT complete").select("path").limit(5).collect()]
    if missing:
        raise IncompleteSnapshotError(f"unfinished output: {', '.join(missing)}")
    before = ver.get_version(spark, root, table)
    if before is None:
        raise KeyError(f"there is no table {table}")
    stored = ver.read_version(spark, root, before)
    schema, types = ld.table_schema(stored), dict(stored.dtypes)
    incoming = _incoming(files, manifest, schema, key)
    names = [name for name, _ in schema]
    system = [name for name in stored.columns if name not in names]

    new = incoming.where(_keyed(key)).select(*key, F.struct(*names, "_given", "_order").alias("new"))
    old = stored.where(_keyed(key)).select(*key, F.struct(*stored.columns).alias("old"))
    both = old.join(new, list(key), "full").select("old", "new")
    alone = (stored.where(~_keyed(key)).select(F.struct(*stored.columns).alias("old"), F.lit(None).cast(new.schema["new"].dataType).alias("new"))
             .union(incoming.where(~_keyed(key)).select(F.lit(None).cast(old.schema["old"].dataType), F.struct(*names, "_given", "_order"))))
    given = lambda name: F.array_contains("new._given", name)
    value = {name: F.when(F.col("old").isNull() | given(name), F.col("new")[name].cast(types[name])).otherwise(F.col("old")[name])
             for name in names}
    differs = F.lit(False)
    for name in names:
        if name != UNCOMPARED:
            differs = differs | ~value[name].eqNullSafe(F.col("old")[name])
    lacking = F.expr(" OR ".join(f"old.`{name}` IS NULL" for name in key))
    action = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), F.when(lacking, "unchanged").otherwise("delisted"))
              .when(differs, "updated").otherwise("unchanged"))
    time = F.lit(load_time).cast("timestamp_ntz")
    rows = stage(both.union(alone).select(
        *[F.col("old")[name].alias(name) for name in system], *[value[name].alias(name) for name in names],
        action.alias(ACTION), F.col("new._order").alias("_order")), "synchronised")

    inserted = with_global_rank(rows.where("action = 'inserted'"), ["_order"], "_rank")
    inserted = inserted.withColumns({"object_key": F.lit(before.next_key - 1) + F.col("_rank"), "created_at": time, "updated_at": time})
    kept = rows.where("action <> 'inserted'").withColumn("updated_at", F.when(F.col(ACTION) == "updated", time).otherwise(F.col("updated_at")))
    part, columns = ver.new_part("sync"), [*stored.columns, ACTION]
    kept.select(*columns).unionByName(inserted.select(*columns)).write.parquet(f"{root.rstrip('/')}/{part}")
    known = StructType([*before.struct.fields, StructField(ACTION, StringType())])
    written = spark.read.schema(known).parquet(f"{root.rstrip('/')}/{part}")
    count = written.where("action = 'inserted'").count()
    # The table's own columns do not include the action, which only this run's report reads.
    version = ver.commit(spark, root, before, ver.Version(table, 0, "sync", before.schema, [part], before.next_key + count,
                                                          run_id=uuid.uuid4().hex))
    return SyncResult(written, version)
