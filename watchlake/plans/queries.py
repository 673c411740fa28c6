"""Named jobs over a table folder: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Parameters keep the
defaults documented on each underlying operator.
"""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as _F

from watchlake.operators import catalog as _cat
from watchlake.operators import entities as _ent
from watchlake.operators import history as _hist
from watchlake.operators import inference as _inf
from watchlake.operators import loading as _ld
from watchlake.operators import resolution as _res
from watchlake.operators import screening as _scr
from watchlake.plans import loads as _loads
from watchlake.plans import profiles as _prof
from watchlake.plans import reports as _rep
from watchlake.plans import sync as _sync
from watchlake.plans import workflow as _flow
from watchlake.session import fresh_dir
from watchlake.sources import feeds as _feeds
from watchlake.sources import snapshots as _snap
from watchlake.sources.catalog import catalog_scan as _catalog_scan
from watchlake.sources.tables import read_table


def statement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Listed time ranges of every entity, with its late and reversed statements."""
    return _hist.statement_history(read_table(spark, folder, "statements"))


def resolve_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of entities that denote the same person or organisation across lists."""
    return _res.resolve_entities(read_table(spark, folder, "statements"))


def merged_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """One record for each person or organisation, with what all lists say about it."""
    return _res.merged_watchlist(read_table(spark, folder, "statements"))


def listing_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Entities listed, added and removed per sanction program and month."""
    return _hist.listing_trends(read_table(spark, folder, "statements"))


def screen_names(spark: SparkSession, folder: str) -> DataFrame:
    """Listed entities whose names match those of the stored entities, which stand for a party list."""
    return _scr.screen_names(_target(spark, folder), read_table(spark, folder, "statements"))


def screen_history(spark: SparkSession, folder: str) -> DataFrame:
    """When the matches of each stored entity were listed, before, while or after it was stored."""
    return _scr.screen_history(_target(spark, folder), read_table(spark, folder, "statements"))


# ---- catalog -------------------------------------------------------------------------


def _index(spark, folder):
    return read_table(spark, folder, "datasets_index")


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows in index order; missing counts as 0."""
    return _catalog_scan(_index(spark, folder))


def source_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Source datasets with targets and a manageable entity count."""
    return _cat.source_datasets(_index(spark, folder))


def top_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 selected source datasets with the most targets, ties in index order."""
    return _cat.top_datasets(_index(spark, folder))


def named_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows named by the category map's datasets, in index order."""
    cmap = read_table(spark, folder, "category_map")
    return _cat.named_datasets(_index(spark, folder), _cat.default_names(cmap))


def category_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Publishing categories expanded to the catalog datasets they name."""
    return _cat.category_datasets(_index(spark, folder), read_table(spark, folder, "category_map"))


def choose_resource(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's feed: the simple CSV if listed, else the nested JSON."""
    return _cat.choose_resource(_index(spark, folder))


def classify_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword class of each dataset from its name, title and tags."""
    return _cat.classify_datasets(_index(spark, folder))


def smallest_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The ten smallest source datasets with targets, for trial runs."""
    return _cat.smallest_datasets(_index(spark, folder))


def top_datasets_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword class: dataset count and its five largest datasets."""
    return _cat.top_datasets_per_class(_index(spark, folder))


# ---- feeds and entity records --------------------------------------------------------


def _files(spark, folder):
    return read_table(spark, folder, "flat_feed_files")


def _lines(spark, folder):
    return read_table(spark, folder, "nested_feed_lines")


def compressed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed flat-feed files decompressed by extension."""
    return _feeds.compressed_scan(_files(spark, folder))


def zip_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The largest CSV member of each zip feed archive."""
    return _feeds.zip_scan(_files(spark, folder))


def nul_scrub(spark: SparkSession, folder: str) -> DataFrame:
    """Decompressed feed bytes with NUL bytes removed."""
    return _feeds.nul_scrub(_files(spark, folder))


def encoding_fallback_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scrubbed feed files decoded as UTF-8, else ISO-8859-1."""
    return _feeds.encoding_fallback_scan(_files(spark, folder))


def dialect_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Delimiter and header of each readable feed file."""
    return _ent.dialect_scan(_files(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed file as header-named raw text cells."""
    return _ent.csv_scan(_files(spark, folder))


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Entity column name of each feed header cell."""
    return _ent.normalize_columns(_files(spark, folder))


def csv_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse entity records of the flat feeds, one row per field."""
    return _ent.csv_entities(_files(spark, folder), _index(spark, folder))


def jsonl_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Nested-feed lines that hold one JSON object, parsed."""
    return _ent.jsonl_scan(_lines(spark, folder))


def flatten_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Nested-feed objects as sparse entity records, one row per field."""
    return _ent.flatten_properties(_lines(spark, folder))


def attach_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Source and catalog provenance of every nested-feed entity."""
    return _ent.attach_provenance(_lines(spark, folder), _index(spark, folder))


def require_name(spark: SparkSession, folder: str) -> DataFrame:
    """Flat and nested entity records that have a name."""
    recs = _ent.all_records(_files(spark, folder), _lines(spark, folder), _index(spark, folder))
    return _ent.require_name_report(recs)


def _union(spark, folder):
    return _ent.union_records(_files(spark, folder), _lines(spark, folder), _index(spark, folder))


def union_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Named records of every dataset's chosen feed, numbered in extraction order."""
    return _ent.union_entities(_union(spark, folder))


def column_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per extracted column: entities having it and their share."""
    return _ent.column_coverage(_union(spark, folder))


def column_order(spark: SparkSession, folder: str) -> DataFrame:
    """Column order of the extracted entity table."""
    return _ent.column_order(_union(spark, folder))


def entity_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted entities per type, most common first."""
    return _ent.entity_type_breakdown(_union(spark, folder))


def preview_entities(spark: SparkSession, folder: str) -> DataFrame:
    """First five entities of each dataset with name, type and country."""
    return _ent.preview_entities(_union(spark, folder))


# ---- snapshots and type inference ----------------------------------------------------


def _snapshot_files(spark, folder):
    return read_table(spark, folder, "snapshot_files")


def _snapshot_records(spark, folder):
    return _snap.snapshot_records(_snapshot_files(spark, folder), _inf.HEADER_EXTRAS)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest dated snapshot folder and its file count."""
    return _snap.latest_snapshot(_snapshot_files(spark, folder))


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed category CSV files of the newest snapshot."""
    return _snap.snapshot_manifest(_snapshot_files(spark, folder)).select(
        "file_id", "path", "category", "length", "complete")


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Target table of each snapshot CSV file."""
    return _snap.route_files(_snapshot_files(spark, folder))


def sanitize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Safe, unique table column names of each snapshot CSV header."""
    return _inf.sanitize_columns(_snapshot_records(spark, folder))


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed snapshot CSV cells with blanks and null tokens as NULL."""
    return _inf.normalize_nulls(_snapshot_records(spark, folder))


def inference_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Head values of each snapshot CSV column used for type inference."""
    return _inf.inference_sample(_snapshot_records(spark, folder))


def value_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled values of each snapshot CSV column counted by value class."""
    return _inf.value_class_profile(_snapshot_records(spark, folder)).drop("col_no")


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Voted column type of each snapshot CSV column (head sample)."""
    return _inf.infer_schema(_snapshot_records(spark, folder))


def infer_schema_full(spark: SparkSession, folder: str) -> DataFrame:
    """Voted column type of each snapshot CSV column over every value."""
    return _inf.infer_schema_full(_snapshot_records(spark, folder))


def cast_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot CSV cells converted to their inferred types, with bad flags."""
    return _inf.cast_to_schema(_snapshot_records(spark, folder))


def column_type_history(spark: SparkSession, folder: str) -> DataFrame:
    """How the type of each table column develops from snapshot to snapshot, by all values."""
    files = _snapshot_files(spark, folder)
    manifest = _loads.with_load_order(_snap.manifest_all(files).where("complete"), files=files)
    return _prof.type_history(_prof.profile_files(files, manifest, fresh_dir(spark, "profiles")))


# ---- loading -------------------------------------------------------------------------


# Load time used by the named loading jobs, so their audit columns are repeatable.
LOAD_TIME = _dt.datetime(2025, 7, 1, 0, 0, 0)
SANCTIONS = "sanctions"
TARGET_TABLE = "watchlist_sanctions_entities"


def _target(spark, folder):
    return read_table(spark, folder, "loaded_entities")


def _sanctions_manifest(files, latest_only: bool):
    manifest = _snap.manifest_all(files).where(_F.col("category") == SANCTIONS)
    if latest_only:
        manifest = manifest.where(_F.col("folder") == _snap.latest_folder(files))
    return _loads.with_load_order(manifest, files=files)


def _sanctions_records(spark, folder, latest_only: bool):
    files = _snapshot_files(spark, folder)
    manifest = _sanctions_manifest(files, latest_only)
    return _inf.with_values(_loads.parsed_wide(files, manifest))


def _target_schema(spark, folder):
    return _ld.table_schema(_target(spark, folder))


def target_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Data columns, folded types and key of the stored entity table."""
    return _ld.target_scan(spark, _target(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Sanctions file columns compared with the stored table's columns."""
    files = _snapshot_files(spark, folder)
    manifest = _sanctions_manifest(files, latest_only=False)
    records = _loads.parse_files(files, manifest)
    file_cols = _inf.sanitize_columns(records).select(
        "file_id", _F.lit(TARGET_TABLE).alias("table_name"), "column")
    target_cols = _ld.schema_frame(spark, {TARGET_TABLE: _target_schema(spark, folder)})
    return _ld.schema_drift(file_cols, target_cols)


def reconcile_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Sanctions file values fitted to the stored table by column name."""
    return _ld.reconcile_long(_sanctions_records(spark, folder, latest_only=False),
                              _target_schema(spark, folder))


def _new_records(spark, folder, stage=lambda fitted: fitted):
    schema = _target_schema(spark, folder)
    key = _ld.key_column([c for c, _ in schema])
    fitted = _ld.reconcile(_sanctions_records(spark, folder, latest_only=True), schema, key)
    stored = _target(spark, folder).select(_F.col(key).cast("string").alias("key_value")).where(
        _F.col("key_value").isNotNull()).distinct()
    return stage(fitted).join(stored, "key_value", "left_anti")


def new_records(spark: SparkSession, folder: str) -> DataFrame:
    """Latest sanctions records whose key is not stored yet."""
    return _new_records(spark, folder).select("file_id", "record_no", "key_value")


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sanctions records holding values that do not fit their column."""
    schema = _target_schema(spark, folder)
    fitted = _ld.reconcile(_sanctions_records(spark, folder, latest_only=False), schema)
    return _ld.quarantine(fitted)


def audit_columns(spark: SparkSession, folder: str, load_time=LOAD_TIME) -> DataFrame:
    """Surrogate keys and load times for the records about to be stored."""
    def stage(fitted):
        # Written first: planning a join or filter over the wide typed projection takes minutes.
        path = fresh_dir(spark, "fitted")
        fitted.select("file_id", "record_no", "key_value", "is_bad").write.parquet(path)
        return spark.read.parquet(path)

    accepted = _new_records(spark, folder, stage).where("NOT is_bad")
    base = _target(spark, folder).agg(_F.max("object_key")).first()[0] or 0
    sizes = [(r[0], r[1]) for r in accepted.groupBy("file_id").agg(_F.max("record_no")).collect()]
    audited = _ld.audit(accepted, base, _ld.key_offsets(sizes), load_time)
    return audited.select("file_id", "record_no", "object_key", "created_at", "updated_at")


_METRIC_COLUMNS = ("file_id", "path", "rows_read", "inserted", "skipped", "rejected")


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file counts of an incremental load of the latest sanctions files, of which nothing is written."""
    files = _snapshot_files(spark, folder)
    plan = _loads.plan_load(files, _sanctions_manifest(files, latest_only=True), {TARGET_TABLE: _target(spark, folder)})
    return plan.files().select(*_METRIC_COLUMNS)


# ---- whole-snapshot loads ------------------------------------------------------------


def _dated_records(spark, folder):
    """Records of every dated snapshot with their category and folder, headers included."""
    files = _snapshot_files(spark, folder)
    manifest = _snap.manifest_all(files).where("complete")
    # Copies deeper in a dated folder, such as an archive, are not that date's snapshot.
    output = _F.concat_ws("/", "folder", _F.concat("category", _F.lit(_snap.OUTPUT_SUFFIX)))
    manifest = manifest.where((_F.col("path") == output) | (_snap.parent_dir(_F.col("path")) == output))
    return _loads.parsed_wide(files, manifest).join(manifest.select("file_id", "category", "folder"), "file_id")


def entity_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed for each entity between successive dated snapshots of each category."""
    records = _dated_records(spark, folder)
    return _hist.entity_changes(records.where("record_no > 0"), _hist.snapshot_pairs(records.where("record_no = 0")))


def screening_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of the stored entities, which stand for a party list, that each category's newest snapshot brings or ends."""
    records = _dated_records(spark, folder)
    names = _scr.snapshot_names(records.where("record_no > 0"), _hist.snapshot_pairs(records.where("record_no = 0")))
    return _scr.screening_delta(_target(spark, folder), names)


# ---- reports over a stored table -----------------------------------------------------


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per entity type of the stored table, with the total."""
    return _rep.table_stats(_target(spark, folder))


def count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per country value."""
    return _rep.count_by(_target(spark, folder), "country")


def count_by_program(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per sanction program value."""
    return _rep.count_by(_target(spark, folder), "sanction_program")


def name_search(spark: SparkSession, folder: str) -> DataFrame:
    """First ten stored entities whose name contains the default search text."""
    return _rep.name_search(_target(spark, folder), _rep.DEFAULT_NAME_PATTERN)


def recent_additions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored entities created in the week before the default date."""
    return _rep.recent_additions(_target(spark, folder), _rep.DEFAULT_AS_OF)


def lookup_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table rewritten clustered for lookups."""
    path = fresh_dir(spark, "lookup-layout")
    _rep.write_lookup_layout(_target(spark, folder), path)
    return spark.read.parquet(path)


# ---- relational sink -----------------------------------------------------------------


# An embedded, in-memory database that only this process sees (no server).
EMBEDDED_DB_URL = "jdbc:derby:memory:watchlake_{name};create=true"
EMBEDDED_DB_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


# ---- extraction and publishing -------------------------------------------------------


# Run date of the named publishing jobs.
RUN_DATE = "20250701"


def _extraction_path(spark, label):
    return fresh_dir(spark, label)


# A header spelling of the flat feeds, and columns whose values are digits but not numbers.
ALIASES = {"schema": "entity_type"}
TEXT_COLUMNS = {"registrationnumber": "TEXT", "identifiers": "TEXT"}


def extract_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every indexed dataset extracted into one typed table, read back in long form."""
    return _flow.extract_to_table(spark, _files(spark, folder), _lines(spark, folder), _index(spark, folder),
                                  fresh_dir(spark, "tables-extract"), "watchlist_entities", ALIASES, TEXT_COLUMNS,
                                  load_time=LOAD_TIME).cells()


# ---- streaming -----------------------------------------------------------------------
