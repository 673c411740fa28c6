"""Loading snapshot CSV files into typed tables (append, replace or incremental).

A load takes a file listing and a manifest of the files to load, with their target
table and load order. All tables are loaded together, in steps whose number does not
grow with the tables:

1. parse only the manifest's files, once, as wide records;
2. settle the tables' schemas: an existing table's columns and types win; those of an
   absent table are inferred from its first loadable file, or from all values of all
   its files when the caller lifts the limits;
3. decide each record's outcome (loading.plan_outcomes) and count per file;
4. write the set-aside records with their reasons, then all rows to insert, below one
   new folder with a part for each table;
5. create each table's next version (see ``versions``).

A load that stops before the last step changes no table. One that stops during it has
finished some tables and not touched the others; when it is run again, files of finished
tables are left out.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchlake.operators import inference as inf
from watchlake.operators import loading as ld
from watchlake.plans import versions as ver
from watchlake.session import stage
from watchlake.sources import snapshots as snap
from watchlake.sources.storage import children

QUARANTINE_FOLDER = "_quarantine"
MODES = ("append", "replace", "incremental")
#: The folders of one write are named by the table's place in the load.
PART = "_table"


@dataclass
class LoadResult:
    """Per-file results (one row per manifest file) and the tables' new versions."""
    files: DataFrame
    tables: dict[str, ver.Version]


@dataclass
class LoadPlan:
    """What a load would do: its parsed ``records``, the ``planned`` outcome of each, the counts per
    file, the files over budget, and each table's columns and types."""
    status: DataFrame
    records: DataFrame
    planned: DataFrame
    counts: list[dict]
    over: set
    schemas: dict[str, list[tuple[str, str]]]
    budget: int

    def files(self) -> DataFrame:
        """One row per manifest file: file_id, path, folder, table_name, rows_read, inserted, skipped,
        rejected, schema_columns, status, error."""
        spark = self.status.sparkSession
        fields = ("file_id", "rows_read", "inserted", "skipped", "rejected", "over_budget")
        counts = spark.createDataFrame(
            [tuple(c[f] for f in fields) for c in self.counts],
            "file_id bigint, rows_read bigint, inserted bigint, skipped bigint, rejected bigint, over_budget boolean")
        error = F.coalesce("reason", F.when(
            F.col("over_budget"), F.lit(f"more than {self.budget} records with values that do not fit their column")))
        n = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
        return self.status.join(counts, "file_id", "left").select(
            "file_id", "path", "folder", "table_name", "load_rank", n("rows_read"), n("inserted"), n("skipped"),
            n("rejected"), "schema_columns",
            F.when(error.isNotNull(), "failed").otherwise("success").alias("status"), error.alias("error"))


def with_load_order(manifest: DataFrame, mapping: dict | None = None,
                    files: DataFrame | None = None) -> DataFrame:
    """Manifest rows with table_name (route_files) and load_rank: folder, then path.

    The ordering window runs over manifest rows (one per file), never over records.
    """
    if "table_name" not in manifest.columns:
        routes = snap.route_files(files if files is not None else manifest, mapping)
        manifest = manifest.join(routes.select("file_id", "table_name"), "file_id", "left")
    w = Window.orderBy("folder", "path")
    return manifest.withColumn("load_rank", F.row_number().over(w).cast("bigint"))


def parse_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parsed records (header extras: sanitized columns) of the manifest's files only."""
    chosen = files.join(manifest.select("file_id"), "file_id", "left_semi")
    return snap.snapshot_records(chosen, inf.HEADER_EXTRAS)


def parsed_wide(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parsed records with normalized ``values``, written once to the checkpoint folder.

    The cut keeps the CSV-splitting expressions out of every later plan (they would
    otherwise be re-derived for each reference) and lets a lost executor's work be
    re-read instead of re-parsed. Header rows (record_no 0) are kept.
    """
    records = parse_files(files, manifest)
    vals = F.transform(F.col("columns"), lambda _c, i: inf.normalize_value(
        F.try_element_at(F.col("cells"), i + 1)))
    return stage(records.select("file_id", "record_no", "columns", vals.alias("values")), "parsed-records")


def quarantine_path(root: str) -> str:
    """Where loads put the records that they set aside, with their files and reasons."""
    return f"{root.rstrip('/')}/{QUARANTINE_FOLDER}"


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set-aside records of finished loads; of a file that was tried again, those of its last load."""
    records = spark.read.schema("table string, number int, run_id string").json(f"{root.rstrip('/')}/{ver.RECORDS}/*/*.json")
    finished = records.where("run_id <> ''").withColumnRenamed("table", "table_name")
    rows = spark.read.parquet(quarantine_path(root)).join(finished, ["run_id", "table_name"])
    last = rows.groupBy("table_name", "file_id").agg(F.max("number").alias("number"))
    return rows.join(last, ["table_name", "file_id", "number"], "left_semi").drop("number")


def write_quarantine(plan: LoadPlan, root: str, run_id: str) -> None:
    """Write the records that a load sets aside; they count once a version names its ``run_id``."""
    reason = F.when(F.size("bad_columns") > 0, F.lit("values do not fit their column types")).otherwise(
        F.lit(f"file has more than {plan.budget} rejected records"))
    plan.planned.where("outcome = 'rejected'").select(
        "table_name", "file_id", "record_no", F.col("bad_columns").alias("columns"), F.col("bad_values").alias("values"),
        reason.alias("reason"), F.lit(run_id).alias("run_id")).write.mode("append").parquet(quarantine_path(root))


def _file_status(manifest: DataFrame, heads: DataFrame) -> DataFrame:
    """Per manifest file: has_header, schema_columns and the reason it cannot load."""
    info = manifest.join(heads, "file_id", "left")
    reason = (F.when(F.col("length") == 0, F.lit("empty file"))
              .when(~F.col("complete"), F.lit("incomplete output: no _SUCCESS marker in its folder"))
              .when(F.col("columns").isNull(), F.lit("no header line")))
    return info.select("*", F.coalesce(F.size("columns"), F.lit(0)).cast("int").alias("schema_columns"),
                       reason.alias("reason"))


def infer_tables(records: DataFrame, loadable: DataFrame, tables: list[str], rows: int | None = inf.DEFAULT_SAMPLE_ROWS,
                 per_column: int | None = inf.DEFAULT_SAMPLE_PER_COLUMN) -> dict[str, list[tuple[str, str]]]:
    """Columns and voted types of new tables.

    The columns are those of a table's first file. Their types rest on the first ``rows`` records of
    that file and ``per_column`` values a column, or, with both None, on every value of all files of
    the table, whose counts are added up.
    """
    if not tables:
        return {}
    files = loadable.where(F.col("table_name").isin(*tables)).select("file_id", "table_name", "load_rank")
    first = files.groupBy("table_name").agg(F.min_by("file_id", "load_rank").alias("file_id"))
    sampled = files if rows is None and per_column is None else first
    counts = inf.class_counts(inf.inference_sample(records.join(sampled, "file_id", "left_semi"), rows, per_column))
    counts = counts.join(sampled.select("file_id", "table_name"), "file_id").groupBy("table_name", "column").agg(
        *[F.sum(c).alias(c) for c in inf.COUNT_COLUMNS])
    heads = records.where("record_no = 0").join(first, "file_id").select(
        "table_name", F.posexplode("columns").alias("pos", "column"))
    n = lambda c: F.coalesce(F.col(c), F.lit(0))
    voted = heads.join(counts, ["table_name", "column"], "left").select("table_name", "pos", "column", inf.vote(
        n("total"), n("integers"), n("large"), n("decimals"), n("booleans"), n("texts")).alias("type"))
    schemas: dict[str, list[tuple[str, str]]] = {}
    for row in sorted(voted.collect(), key=lambda row: row["pos"]):
        schemas.setdefault(row["table_name"], []).append((row["column"], row["type"]))
    return schemas


def plan_load(files: DataFrame, manifest: DataFrame, existing: dict[str, DataFrame], incremental: bool = True,
              budget: int = ld.DEFAULT_ERROR_BUDGET, schemas: dict | None = None, types: dict[str, str] | None = None,
              key: str | None = None, rows: int | None = inf.DEFAULT_SAMPLE_ROWS,
              per_column: int | None = inf.DEFAULT_SAMPLE_PER_COLUMN) -> LoadPlan:
    """Decide what loading the manifest's files into the ``existing`` tables does; no table is written.

    ``manifest``: file_id, path, folder, length, complete, table_name, load_rank. The other
    parameters are those of ``run_load``.
    """
    # Not cached: Spark would take the cached result of an earlier load, which knew fewer files.
    manifest = manifest.checkpoint(eager=True)
    records = parsed_wide(files, manifest)
    status = _file_status(manifest, records.where("record_no = 0").select("file_id", "columns")).checkpoint(eager=True)
    loadable = status.where("reason IS NULL AND table_name IS NOT NULL")
    tables = sorted(row[0] for row in loadable.select("table_name").distinct().collect())
    known = {t: ld.table_schema(existing[t]) if t in existing else schemas[t] for t in tables
             if t in existing or t in (schemas or {})}
    inferred = infer_tables(records, loadable, [t for t in tables if t not in known], rows, per_column)
    settled = known | {t: [(c, (types or {}).get(c, type_name)) for c, type_name in columns]
                       for t, columns in inferred.items()}
    keys = {t: key or ld.key_column([c for c, _ in schema]) for t, schema in settled.items()}
    for table, name in keys.items():
        if incremental and key is None and name not in ld.KEY_PREFERENCE:
            warnings.warn(f"{table} has no id column; its rows are told apart by {name}", stacklevel=3)
    data = records.where("record_no > 0").join(loadable.select("file_id", "table_name", "load_rank"), "file_id")
    stored = None
    for table in tables if incremental else []:
        if table in existing and keys[table] is not None:
            own = existing[table].select(F.lit(table).alias("table_name"), F.col(keys[table]).cast("string").alias("key_value"))
            stored = own if stored is None else stored.union(own)
    planned, over, counts = ld.plan_outcomes(ld.fit_tables(data, settled, keys), stored, incremental, budget)
    return LoadPlan(status, data, planned, counts, over, settled, budget)


def stored_struct(schema: list[tuple[str, str]]) -> StructType:
    columns = ", ".join(f"`{name}` {inf.SPARK_TYPES[type_name]}" for name, type_name in schema)
    return StructType.fromDDL(f"object_key bigint, {columns}, created_at timestamp_ntz, updated_at timestamp_ntz")


def _alike(structs: dict[str, StructType]) -> list[list[str]]:
    """The tables in groups in which columns of one name have one type; mostly there is one group."""
    groups: list[tuple[list[str], dict]] = []
    for table, struct in structs.items():
        own = {field.name.lower(): (field.name, field.dataType) for field in struct}
        for names, columns in groups:
            if all(columns.get(name, column) == column for name, column in own.items()):
                break
        else:
            groups.append((names := [], columns := {}))
        names.append(table)
        columns.update(own)
    return [names for names, _ in groups]


def file_keys(plan: LoadPlan, bases: dict[str, int]) -> dict[int, int]:
    """For each file, the number that its records' surrogate keys follow: the keys of a table go on from
    its ``bases`` by file and record number."""
    running, keys = dict(bases), {}
    tables = {row["file_id"]: row["table_name"] for row in plan.status.select("file_id", "table_name").collect()}
    for count in sorted(plan.counts, key=lambda count: count["file_id"]):
        table = tables[count["file_id"]]
        keys[count["file_id"]] = running[table]
        running[table] += count["rows_read"]
    return keys


def write_rows(plan: LoadPlan, root: str, structs: dict[str, StructType], keys: dict[int, int],
               load_time: dt.datetime) -> dict[str, list[str]]:
    """Write the rows to insert with their audit columns; returns the new folders of each table.

    A surrogate key is the file's number in ``keys`` plus the record number. Tables whose columns agree
    are written by one job.
    """
    spark, order = plan.records.sparkSession, list(structs)
    numbers = spark.createDataFrame(sorted(keys.items()), "file_id bigint, _base bigint")
    places = spark.createDataFrame([(table, i) for i, table in enumerate(order)], f"table_name string, {PART} int")
    inserted = plan.planned.where("outcome = 'inserted'").select("file_id", "record_no")
    rows = plan.records.join(inserted, ["file_id", "record_no"]).join(numbers, "file_id").join(places, "table_name")
    parts: dict[str, list[str]] = {table: [] for table in order}
    time = F.lit(load_time).cast("timestamp_ntz")
    for names in _alike(structs):
        types = {column: type_name for table in names for column, type_name in plan.schemas[table]}
        stored = {field.name: field.dataType for table in names for field in structs[table]}
        # Texts are looked up in a step of their own, as every conversion uses its text several times.
        texts = [ld.raw_value(F.col("columns"), F.col("values"), column).alias(f"_text{i}") for i, column in enumerate(types)]
        data = [inf.convert(F.col(f"_text{i}"), type_name)[0].cast(stored[column]).alias(column)
                for i, (column, type_name) in enumerate(types.items())]
        part = ver.new_part("load")
        own = rows.where(F.col(PART).isin(*[order.index(table) for table in names]))
        own = own.select(PART, (F.col("_base") + F.col("record_no")).alias("object_key"), *texts).select(
            PART, "object_key", *data, time.alias("created_at"), time.alias("updated_at"))
        own.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{root.rstrip('/')}/{part}")
        for folder in children(spark, f"{root.rstrip('/')}/{part}"):
            if folder.startswith(f"{PART}="):
                parts[order[int(folder.partition("=")[2])]].append(f"{part}/{folder}")
    return parts


def not_loaded(spark: SparkSession, files: DataFrame, manifest: DataFrame, root: str,
               resume: bool = True) -> tuple[DataFrame, dict[str, ver.Version | None]]:
    """The manifest, with the files' modification times, and the newest versions of its tables. With
    ``resume``, files that the tables' rows already come from are left out."""
    changed = F.col("modified").cast("string") if "modified" in files.columns else F.lit(None).cast("string")
    manifest = manifest.drop("modified").join(files.select("file_id", changed.alias("modified")), "file_id", "left")
    names = [row[0] for row in manifest.where("table_name IS NOT NULL").select("table_name").distinct().collect()]
    versions = {table: ver.get_version(spark, root, table) for table in names}
    if resume:
        done = ver.loaded_files(spark, root, [version for version in versions.values() if version])
        same = [F.col(f"m.{c}").eqNullSafe(F.col(f"d.{c}")) for c in ("table_name", "path", "modified")]
        same.append(F.col("m.file_id") == F.col("d.file_id"))
        manifest = manifest.alias("m").join(done.alias("d"), same, "left_anti")
    return manifest, versions


def run_load(spark: SparkSession, files: DataFrame, manifest: DataFrame, root: str,
             mode: str = "incremental", budget: int = ld.DEFAULT_ERROR_BUDGET,
             load_time: dt.datetime | None = None, resume: bool = True, schemas: dict | None = None,
             types: dict[str, str] | None = None, key: str | None = None,
             rows: int | None = inf.DEFAULT_SAMPLE_ROWS,
             per_column: int | None = inf.DEFAULT_SAMPLE_PER_COLUMN) -> LoadResult:
    """Load the manifest's files into the tables under ``root``.

    ``manifest``: file_id, path, folder, length, complete, table_name, load_rank. New tables have the
    (column, type) list that ``schemas`` holds for them, or inferred columns, of which ``types`` sets
    single types; ``rows`` and ``per_column`` limit the values that types are inferred from, and None
    lifts a limit. ``key`` names the key column of all tables; without it, a table that has no id
    column is keyed by its first column, with a warning. An incremental load leaves out files that
    the stored rows already come from, told by id, path and modification time, unless ``resume`` is
    off; files over ``budget`` are tried again. The result has one row per file (``LoadPlan.files``).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    run_id = uuid.uuid4().hex
    manifest, before = not_loaded(spark, files, manifest, root, resume and mode == "incremental")
    existing = {} if mode == "replace" else {
        table: ver.read_version(spark, root, version) for table, version in before.items() if version}
    plan = plan_load(files, manifest, existing, mode == "incremental", budget, schemas, types, key, rows, per_column)

    write_quarantine(plan, root, run_id)
    structs = {table: before[table].struct if table in existing else stored_struct(schema)
               for table, schema in plan.schemas.items()}
    bases = {table: before[table].next_key - 1 if before[table] else 0 for table in structs}
    parts = write_rows(plan, root, structs, file_keys(plan, bases), load_time)

    rows_read, dealt = dict.fromkeys(structs, 0), {table: [] for table in structs}
    read = {count["file_id"]: count["rows_read"] for count in plan.counts}
    for row in plan.status.select("table_name", "reason", "file_id", "path", "modified").collect():
        if row["table_name"] in structs:
            rows_read[row["table_name"]] += read.get(row["file_id"], 0)
            if row["reason"] is None and row["file_id"] not in plan.over:
                dealt[row["table_name"]].append({name: row[name] for name in ("file_id", "path", "modified")})
    after = {}
    for table, struct in structs.items():
        kept = before[table] if table in existing else None
        after[table] = ver.commit(spark, root, before[table], ver.Version(
            table, 0, mode, struct.json(), [*(kept.parts if kept else []), *parts[table]],
            bases[table] + rows_read[table] + 1, dealt[table], kept.loads if kept else [], run_id))
    return LoadResult(plan.files().checkpoint(eager=True), after)


def file_summary(per_file: DataFrame) -> DataFrame:
    """Per-file report: file, table, status, inserted count, header column count, error."""
    return per_file.select("file_id", F.col("path").alias("filename"), "table_name", "status",
                           F.col("inserted").alias("inserted_count"), "schema_columns", "error")


def run_status(succeeded, failed):
    """'success' when nothing failed, 'failed' when nothing succeeded, else 'partial'."""
    return (F.when(failed == 0, F.lit("success")).when(succeeded == 0, F.lit("failed"))
            .otherwise(F.lit("partial")))


def run_summary(per_file: DataFrame) -> DataFrame:
    """One row for a one-folder load: folder, files succeeded and failed, total
    inserted, and the run status derived from the file statuses."""
    agg = per_file.groupBy("folder").agg(
        F.count_if(F.col("status") == "success").alias("files_succeeded"),
        F.count_if(F.col("status") == "failed").alias("files_failed"),
        F.sum("inserted").cast("bigint").alias("total_inserted"))
    return agg.select("folder", "files_succeeded", "files_failed", "total_inserted",
                      run_status(F.col("files_succeeded"), F.col("files_failed")).alias("status"))


def folder_table_summary(per_file: DataFrame) -> DataFrame:
    """Per (folder, table): files and summed inserted, skipped and rejected counts."""
    return per_file.groupBy("folder", "table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("inserted").cast("bigint").alias("inserted"),
        F.sum("skipped").cast("bigint").alias("skipped"),
        F.sum("rejected").cast("bigint").alias("rejected"))


def table_key_stats(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Per stored table: rows, rows with a NULL key and distinct non-NULL keys."""
    frames = []
    for table in tables:
        df = ver.read_table(spark, root, table)
        if df is None:
            continue
        key = ld.key_column([c for c, _ in ld.table_schema(df)])
        k = F.col(key).cast("string")
        frames.append(df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                             F.count_if(k.isNull()).alias("null_key_rows"),
                             F.count_distinct(k).alias("distinct_keys")))
    if not frames:
        return spark.createDataFrame([], "table_name string, rows bigint, null_key_rows bigint, "
                                         "distinct_keys bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
