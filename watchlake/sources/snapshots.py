"""Published snapshot trees: dated folders of per-category CSV outputs.

Input is a file listing of the published tree, one row per file: ``file_id``,
``path`` (relative, '/'-separated), ``length``, ``content``. Folder selection,
the allowed-file manifest and table routing are pure metadata expressions over
that listing; no file content is touched until the load parses the chosen files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.text import base_name, table_name_from_file
from watchlake.sources import csvtext
from watchlake.sources.feeds import decode_text

# Publishing categories whose '<category>_entities.csv' outputs the loaders accept.
CATEGORIES = ("sanctions", "pep", "debarment_exclusions", "wanted_lists", "regulatory", "wikidata")
OUTPUT_SUFFIX = "_entities.csv"
SUCCESS_MARKER = "_SUCCESS"
TABLE_PREFIX = "watchlist_"


class NoSnapshotError(RuntimeError):
    """Raised when a listing holds no dated snapshot folder, or a folder no allowed file."""


def top_folder(path: Column) -> Column:
    return F.substring_index(path, "/", 1)


def parent_dir(path: Column) -> Column:
    """Directory part of a path ('' for a top-level file)."""
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def parent_name(path: Column) -> Column:
    return F.substring_index(parent_dir(path), "/", -1)


def is_snapshot_folder(name: Column) -> Column:
    return name.rlike(r"^[0-9]{8}\z")


def snapshot_folders(files: DataFrame) -> DataFrame:
    """Dated folders with their file counts (one row per eight-digit top-level folder)."""
    folders = files.select(top_folder(F.col("path")).alias("folder"))
    return (folders.where(is_snapshot_folder(F.col("folder")) & F.col("path").contains("/"))
            .groupBy("folder").agg(F.count(F.lit(1)).cast("bigint").alias("files")))


def latest_snapshot(files: DataFrame) -> DataFrame:
    """The greatest eight-digit top-level folder (as text) and its file count.

    Raises NoSnapshotError when the listing holds no such folder.
    """
    folders = snapshot_folders(files)
    best = folders.agg(F.max("folder").alias("folder")).first()
    if best is None or best["folder"] is None:
        raise NoSnapshotError("no eight-digit snapshot folder found")
    return folders.where(F.col("folder") == F.lit(best["folder"]))


def latest_folder(files: DataFrame) -> str:
    return latest_snapshot(files).first()["folder"]


def allowed_names(categories=CATEGORIES) -> list[str]:
    return [c + OUTPUT_SUFFIX for c in categories]


def manifest_all(files: DataFrame, categories=CATEGORIES) -> DataFrame:
    """Allowed category files of every dated folder.

    A file is listed when its base name is allowed, or when it is a '.csv' part file
    inside a directory with an allowed name. Part files are complete when their
    directory also holds a _SUCCESS marker; plain allowed files always are.
    Columns: file_id, path, folder, category, length, complete.
    """
    allowed = allowed_names(categories)
    base = base_name(F.col("path"))
    parent = parent_name(F.col("path"))
    listed = files.select(
        "file_id", "path", "length", top_folder(F.col("path")).alias("folder"),
        parent_dir(F.col("path")).alias("dir"), base.alias("base"), parent.alias("parent"))
    listed = listed.where(is_snapshot_folder(F.col("folder")) & F.col("path").contains("/"))
    # A marker makes its whole directory complete; markers are per directory, so
    # the window never spans more than one directory's files.
    has_marker = F.max((F.col("base") == SUCCESS_MARKER).cast("int")).over(Window.partitionBy("dir"))
    listed = listed.withColumn("dir_complete", has_marker == 1)
    plain = F.col("base").isin(*allowed)
    part = (~plain & F.col("parent").isin(*allowed) & F.lower(F.col("base")).endswith(".csv"))
    kept = listed.where(plain | part)
    category = F.regexp_replace(F.when(plain, F.col("base")).otherwise(F.col("parent")),
                                OUTPUT_SUFFIX.replace(".", r"\.") + r"\z", "")
    return kept.select("file_id", "path", "folder", category.alias("category"),
                       F.col("length").cast("bigint").alias("length"),
                       (plain | F.col("dir_complete")).alias("complete"))


def snapshot_manifest(files: DataFrame, folder: str | None = None,
                      categories=CATEGORIES) -> DataFrame:
    """Allowed category files of one snapshot folder (default: the latest).

    Raises NoSnapshotError when the folder lists no allowed file.
    """
    folder = folder or latest_folder(files)
    listed = manifest_all(files, categories).where(F.col("folder") == F.lit(folder))
    if listed.isEmpty():
        raise NoSnapshotError(f"no allowed CSV file under {folder}/")
    return listed


def default_mapping(categories=CATEGORIES) -> dict[str, str]:
    """Each '<category>_entities.csv' output name to its 'watchlist_<category>_entities' table."""
    return {c + OUTPUT_SUFFIX: TABLE_PREFIX + c + "_entities" for c in categories}


def route_files(files: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Target table of every '.csv' file: mapped by output name first, else derived.

    The output name is the base name, or for a part file inside a directory whose
    name ends in '.csv', that directory's name.
    """
    mapping = default_mapping() if mapping is None else mapping
    base = base_name(F.col("path"))
    parent = parent_name(F.col("path"))
    name = F.when(F.lower(parent).endswith(".csv"), parent).otherwise(base)
    csvs = files.where(F.lower(base).endswith(".csv")).select("file_id", name.alias("name"))
    if mapping:
        lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        mapped = F.try_element_at(lookup, F.col("name"))
    else:
        mapped = F.lit(None).cast("string")
    return csvs.select("file_id", "name",
                       F.coalesce(mapped, table_name_from_file(F.col("name"))).alias("table_name"),
                       mapped.isNotNull().alias("mapped"))


def snapshot_texts(files: DataFrame) -> DataFrame:
    """(file_id, text) of every '.csv' file, decoded (UTF-8, else ISO-8859-1), BOM removed."""
    csvs = files.where(F.lower(base_name(F.col("path"))).endswith(".csv"))
    _, text = decode_text(F.col("content"))
    return csvs.select("file_id", F.regexp_replace(text, "^﻿", "").alias("text"))


def snapshot_records(files: DataFrame, header_extras: dict | None = None) -> DataFrame:
    """Parsed records of every '.csv' snapshot file (see csvtext.csv_records)."""
    return csvtext.csv_records(snapshot_texts(files), header_extras=header_extras)


# DuckDB statement of latest_snapshot over a listing registered as snapshot_files.
LATEST_SNAPSHOT_SQL = """
SELECT split_part(path, '/', 1) AS folder, count(*) AS files
FROM snapshot_files
WHERE regexp_full_match(split_part(path, '/', 1), '[0-9]{8}') AND contains(path, '/')
GROUP BY 1 ORDER BY 1 DESC LIMIT 1
"""
