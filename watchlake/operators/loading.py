"""Fitting CSV records to typed tables and deciding, per record, what a load does.

The load path keeps records wide: one row per CSV record with its sanitized
``columns`` and normalized ``values`` arrays (see inference.with_values). A target
schema is a short list of (column, type) pairs known when the plan is built, so
reconciling a file to it is one projection: each target column looks up its
position in the file's own header, by name, never by position.

Incremental semantics are set-based. Files load "one after another" in a given
order, and a key inserted by an earlier file counts as stored for later ones. For
a key, that is the same as: records of the key in files after the first file where
the key has an accepted record are skipped; records in that file and before are
not. The first accepted file per key is one grouped aggregate. A file with more
than ``budget`` rejected records stores nothing, which can move a key's first
accepted file later; the plan is then recomputed with those files excluded (the
excluded set only grows, so this ends after at most one pass per failing file,
and is a single pass when no file is over budget).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchlake.operators.inference import SPARK_TYPES, SYSTEM_COLUMNS, convert, render
from watchlake.session import stage

# Key column preference of a table (first present wins; else the first column).
KEY_PREFERENCE = ("id", "entity_id", "record_id", "uid", "uuid")

# A file with more rejected records than this stores nothing.
DEFAULT_ERROR_BUDGET = 100

OUTCOMES = ("inserted", "skipped", "rejected")


def fold_type(dt: T.DataType) -> str:
    """Folded table type of a stored Spark type."""
    if isinstance(dt, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType)):
        return "INTEGER"
    if isinstance(dt, T.LongType):
        return "BIGINT"
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "NUMERIC"
    return "TEXT"


def key_column(columns: list[str]) -> str | None:
    """The key of a table with these data columns (None when it has none)."""
    for k in KEY_PREFERENCE:
        if k in columns:
            return k
    return columns[0] if columns else None


def table_schema(target: DataFrame) -> list[tuple[str, str]]:
    """(column, folded type) of a stored table's data columns, in stored order."""
    return [(f.name, fold_type(f.dataType)) for f in target.schema.fields
            if f.name not in SYSTEM_COLUMNS]


def target_scan(spark: SparkSession, target: DataFrame | None) -> DataFrame:
    """Data columns of a stored table in order, folded types, and the key mark.

    A missing table (None) gives no rows.
    """
    schema = table_schema(target) if target is not None else []
    key = key_column([c for c, _ in schema])
    rows = [(i + 1, c, t, c == key) for i, (c, t) in enumerate(schema)]
    return spark.createDataFrame(rows, "ordinal int, column string, type string, is_key boolean")


def schema_frame(spark: SparkSession, schemas: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """(table_name, ordinal, column, type) of several table schemas."""
    rows = [(t, i + 1, c, ty) for t, cols in schemas.items() for i, (c, ty) in enumerate(cols)]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column string, type string")


def schema_drift(file_columns: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Per (file_id, column): 'common', 'extra' (file only) or 'missing' (target only).

    ``file_columns`` holds (file_id, table_name, column) for files with a header and
    ``target_columns`` (table_name, column). One full outer join per table's files.
    """
    files = file_columns.select("file_id", "table_name").distinct()
    expected = files.join(target_columns.select("table_name", "column"), "table_name")
    have = file_columns.select("file_id", "column", F.lit(True).alias("in_file"))
    want = expected.select("file_id", "column", F.lit(True).alias("in_target"))
    both = have.join(want, ["file_id", "column"], "full")
    status = (F.when(F.col("in_file") & F.col("in_target"), F.lit("common"))
              .when(F.col("in_file"), F.lit("extra")).otherwise(F.lit("missing")))
    return both.select("file_id", "column", status.alias("status"))


def _position(columns: Column, name: str) -> Column:
    return F.array_position(columns, F.lit(name))


def raw_value(columns: Column, values: Column, name: str) -> Column:
    """A record's normalized value for a column name (NULL when the file lacks it)."""
    idx = _position(columns, name)
    return F.when(idx > 0, F.element_at(values, idx.cast("int")))


def reconcile(records: DataFrame, schema: list[tuple[str, str]],
              key: str | None = None) -> DataFrame:
    """Fit wide records (``columns``/``values``) to a target schema by column name.

    Adds one typed column per target column (extra file columns dropped, missing ones
    NULL), ``key_value`` (the key column's normalized text), ``bad_columns`` and
    ``bad_values`` (target order) and ``is_bad``.
    """
    cols, vals = F.col("columns"), F.col("values")
    key = key if key is not None else key_column([c for c, _ in schema])
    typed, bads = [], []
    for name, type_name in schema:
        raw = raw_value(cols, vals, name)
        value, bad = convert(raw, type_name)
        typed.append(value.cast(SPARK_TYPES[type_name]).alias(name))
        bads.append(F.when(bad, F.struct(F.lit(name).alias("column"), raw.alias("value"))))
    bad_list = F.filter(F.array(*bads), lambda x: x.isNotNull()) if bads else \
        F.array().cast("array<struct<column:string,value:string>>")
    key_value = raw_value(cols, vals, key) if key else F.lit(None).cast("string")
    out = records.select("*", key_value.alias("key_value"), *typed, bad_list.alias("_bad"))
    return out.select(
        *[c for c in out.columns if c != "_bad"],
        F.transform("_bad", lambda x: x["column"]).alias("bad_columns"),
        F.transform("_bad", lambda x: x["value"]).alias("bad_values"),
        (F.size("_bad") > 0).alias("is_bad"))


def reconcile_long(records: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Reconciled values in long form: (file_id, record_no, column, value, bad), with
    the converted value rendered as text."""
    cols, vals = F.col("columns"), F.col("values")
    entries = []
    for name, type_name in schema:
        raw = raw_value(cols, vals, name)
        value, bad = convert(raw, type_name)
        entries.append(F.struct(F.lit(name).alias("column"), render(value, type_name).alias("value"),
                                bad.alias("bad")))
    return records.select("file_id", "record_no", F.inline(F.array(*entries)))


def quarantine(reconciled: DataFrame, budget: int = DEFAULT_ERROR_BUDGET) -> DataFrame:
    """Records holding a value that does not fit, with their file's over-budget flag."""
    bad = reconciled.where("is_bad")
    per_file = bad.groupBy("file_id").agg(F.count(F.lit(1)).alias("_bad_records"))
    return bad.join(per_file, "file_id").select(
        "file_id", "record_no", F.col("bad_columns").alias("columns"),
        F.col("bad_values").alias("values"), (F.col("_bad_records") > budget).alias("over_budget"))


def fit_tables(records: DataFrame, schemas: dict[str, list[tuple[str, str]]], keys: dict[str, str | None]) -> DataFrame:
    """What the records of many tables (``table_name``, ``columns``, ``values``) mean for their tables:
    ``key_value``, and ``bad_columns`` with ``bad_values`` and ``is_bad``, as in ``reconcile``.

    Tables that have a column of the same name and type share its check, so the plan grows with the
    distinct columns and not with the tables.
    """
    cols, vals, table = F.col("columns"), F.col("values"), F.col("table_name")
    owners: dict[tuple[str, str], list[str]] = {}
    for name, schema in schemas.items():
        for column in schema:
            owners.setdefault(tuple(column), []).append(name)
    bads = []
    for (name, type_name), tables in owners.items():
        raw = raw_value(cols, vals, name)
        bad = convert(raw, type_name)[1]
        bad = bad if len(tables) == len(schemas) else table.isin(*tables) & bad
        bads.append(F.when(bad, F.struct(F.lit(name).alias("column"), raw.alias("value"))))
    empty = F.array().cast("array<struct<column:string,value:string>>")
    bad_list = F.filter(F.array(*bads), lambda x: x.isNotNull()) if bads else empty
    chosen = F.lit(None).cast("string")
    for key in sorted({key for key in keys.values() if key}):
        chosen = F.when(table.isin(*[t for t, k in keys.items() if k == key]), raw_value(cols, vals, key)).otherwise(chosen)
    return records.select("table_name", "load_rank", "file_id", "record_no", chosen.alias("key_value"),
                          bad_list.alias("_bad")).select(
        "table_name", "load_rank", "file_id", "record_no", "key_value",
        F.transform("_bad", lambda x: x["column"]).alias("bad_columns"),
        F.transform("_bad", lambda x: x["value"]).alias("bad_values"), (F.size("_bad") > 0).alias("is_bad"))


def plan_outcomes(records: DataFrame, stored_keys: DataFrame | None, incremental: bool = True,
                  budget: int = DEFAULT_ERROR_BUDGET) -> tuple[DataFrame, set, list[dict]]:
    """Decide each record's outcome: 'inserted', 'skipped' or 'rejected'.

    ``records``: table_name, load_rank (file order), file_id, record_no, key_value,
    is_bad. ``stored_keys``: (table_name, key_value) already stored, or None.
    Returns the records with ``outcome``, the set of file ids over budget (their
    'inserted' records are not stored and count as rejected) and the per-file counts
    (file_id, rows_read, inserted, skipped, rejected, over_budget) of the final plan;
    each planning pass is one aggregate whose per-file rows reach the driver.
    """
    records = stage(records, "fitted-records")
    recs = records.withColumn("stored", F.lit(False))
    if incremental and stored_keys is not None:
        # Of the stored keys only those that come in again are kept, so a load much smaller than its table
        # reads the table's keys without shuffling them.
        keys = ["table_name", "key_value"]
        stored = stage(stored_keys.join(records.select(*keys).distinct(), keys, "left_semi").distinct(), "known-keys")
        recs = records.join(stored.withColumn("stored", F.lit(True)), keys, "left")
        recs = recs.withColumn("stored", F.coalesce(F.col("stored"), F.lit(False)))
    excluded: set = set()
    while True:
        marked = _with_failed(recs, excluded)
        if incremental:
            accepted = marked.where("key_value IS NOT NULL AND NOT stored AND NOT is_bad AND NOT failed")
            first = accepted.groupBy("table_name", "key_value").agg(
                F.min("load_rank").alias("first_rank"))
            planned = marked.join(first, ["table_name", "key_value"], "left")
            skipped = F.col("key_value").isNotNull() & (
                F.col("stored") | (F.col("first_rank").isNotNull()
                                   & (F.col("load_rank") > F.col("first_rank"))))
        else:
            planned = marked.withColumn("first_rank", F.lit(None).cast("bigint"))
            skipped = F.lit(False)
        outcome = (F.when(skipped, F.lit("skipped")).when(F.col("is_bad"), F.lit("rejected"))
                   .otherwise(F.lit("inserted")))
        planned = planned.withColumn("outcome", outcome)
        counts = {r["file_id"]: r.asDict() for r in outcome_counts(planned).collect()}
        over = {f for f, c in counts.items() if c["rejected"] > budget}
        if over <= excluded or not incremental:
            excluded |= over
            break
        excluded |= over
    if excluded:
        planned = _with_failed(planned.drop("failed"), excluded)
        planned = planned.withColumn("outcome", F.when(
            F.col("failed") & (F.col("outcome") == "inserted"), F.lit("rejected")).otherwise(F.col("outcome")))
        for f in excluded:
            counts[f]["rejected"] += counts[f]["inserted"]
            counts[f]["inserted"] = 0
    for f, c in counts.items():
        c["over_budget"] = f in excluded
    return planned.drop("first_rank", "failed"), excluded, list(counts.values())


def _with_failed(records: DataFrame, files: set) -> DataFrame:
    """``records`` with ``failed``: whether their file is one of ``files``."""
    if not files:
        return records.withColumn("failed", F.lit(False))
    listed = records.sparkSession.createDataFrame([(f, True) for f in sorted(files)], "file_id bigint, failed boolean")
    return records.join(listed, "file_id", "left").withColumn("failed", F.coalesce("failed", F.lit(False)))


def outcome_counts(planned: DataFrame) -> DataFrame:
    """Per file: rows_read, inserted, skipped and rejected."""
    o = F.col("outcome")
    return planned.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(o == "inserted").alias("inserted"),
        F.count_if(o == "skipped").alias("skipped"),
        F.count_if(o == "rejected").alias("rejected"))


def key_offsets(file_rows: list[tuple[int, int]]) -> dict[int, int]:
    """Per file id (ascending), the surrogate-key offset of its record 0, so that keys
    increase with (file_id, record_no). ``file_rows`` is (file_id, max record_no)."""
    offsets, running = {}, 0
    for fid, n in sorted(file_rows):
        offsets[fid] = running
        running += int(n or 0)
    return offsets


def audit(rows: DataFrame, base_key: int, offsets: dict[int, int], load_time) -> DataFrame:
    """Add object_key (base + file offset + record_no), created_at and updated_at.

    The offsets (one per file) are joined as a small frame; the planner broadcasts
    it when it is small and shuffles otherwise.
    """
    spark = rows.sparkSession
    table = spark.createDataFrame(sorted(offsets.items()), "file_id bigint, _offset bigint")
    ts = F.lit(load_time).cast("timestamp_ntz")
    joined = rows.join(table, "file_id", "left")
    key = F.lit(base_key).cast("bigint") + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("record_no")
    return joined.select(*rows.columns, key.alias("object_key"), ts.alias("created_at"),
                         ts.alias("updated_at"))
