"""Sparse entity records from flat and nested feeds, and their column statistics.

A record is one row: ``kind`` ('flat' or 'nested'), ``file_id`` (flat only),
``record_id`` (record number or line id), ``dataset`` and ``url`` of the feed it
came from, and ``entries``: an ordered array of (field, value). Provenance comes
first, then the feed's fields in source order; a later value of the same field
replaces the earlier one but keeps its position (as a dict update would). Keeping
a record in one row means building, filtering and rendering it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.ranking import with_global_rank
from watchlake.functions.text import entity_column, ustrip
from watchlake.operators.catalog import choose_resource
from watchlake.sources import csvtext, feeds

# Provenance fields set before a record's own fields.
PROVENANCE_FIELDS = ("source", "dataset", "dataset_title", "last_updated")
# Fields that lead the extracted table's column order when present.
CORE_FIELDS = ("source", "dataset", "dataset_title", "name", "entity_id", "entity_type")
DEFAULT_SOURCE_LABEL = "lists"

ENTRY = "struct<field:string,value:string>"

# Marks the values of a JSON text before Spark parses it: a string gets it at its end, and a number
# becomes a string that starts with it. So both keep their spelling and can be told from lists and
# objects. A text that holds the mark itself is still read back as it was.
_MARK = "\ue000"
_VALUES = r'"((?:[^"\\]|\\.)*+)"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'
_JSONL_SCHEMA = "array<struct<" + ",".join(f"`{name}{_MARK}`:string" for name in ("id", "schema", "properties")) + ">>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _entry(field: Column, value: Column) -> Column:
    return F.struct(field.alias("field"), value.alias("value"))


def dedupe_entries(raw: Column) -> Column:
    """Each field at its first position, with the value of its last occurrence (as
    successive dict updates would leave it).

    A single ``aggregate`` fold whose lambdas only use lambda variables, so the input
    array is evaluated once even where the optimizer substitutes it into a filter.
    """
    empty = F.struct(F.array().cast("array<string>").alias("names"),
                     F.array().cast("array<string>").alias("values"))

    def step(acc, e):
        pos = F.array_position(acc["names"], e["field"])
        replaced = F.struct(acc["names"].alias("names"),
                            F.transform(acc["values"], lambda v, j: F.when(j + 1 == pos, e["value"])
                                        .otherwise(v)).alias("values"))
        appended = F.struct(F.concat(acc["names"], F.array(e["field"])).alias("names"),
                            F.concat(acc["values"], F.array(e["value"])).alias("values"))
        return F.when(pos > 0, replaced).otherwise(appended)

    def finish(acc):
        return F.transform(acc["names"], lambda name, i: _entry(
            name, F.try_element_at(acc["values"], i + 1)))

    return F.aggregate(raw, empty, step, finish)


def field_value(entries: Column, field: str) -> Column:
    """Value of one field in a record's entries (NULL when absent)."""
    return F.try_element_at(F.filter(entries, lambda x: x["field"] == field), F.lit(1))["value"]


def has_field(entries: Column, field: str) -> Column:
    return F.exists(entries, lambda x: x["field"] == field)


def provenance(index: DataFrame, source_label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """(dataset, prov) per catalog dataset: the four provenance entries."""
    return index.select(
        F.col("name").alias("dataset"),
        F.array(_entry(F.lit("source"), F.lit(source_label)),
                _entry(F.lit("dataset"), F.coalesce(F.col("name"), F.lit(""))),
                _entry(F.lit("dataset_title"), F.coalesce(F.col("title"), F.lit(""))),
                _entry(F.lit("last_updated"), F.coalesce(F.col("updated_at"), F.lit("")))
                ).alias("prov"))


def _missing_provenance(source_label: str) -> Column:
    return F.array(_entry(F.lit("source"), F.lit(source_label)),
                   *[_entry(F.lit(f), F.lit("")) for f in PROVENANCE_FIELDS[1:]])


def _with_provenance(df: DataFrame, index: DataFrame, source_label: str) -> DataFrame:
    joined = df.join(provenance(index, source_label), "dataset", "left")
    return joined.withColumn("prov", F.coalesce(F.col("prov"), _missing_provenance(source_label)))


# ---- flat feeds ----------------------------------------------------------------------

def feed_records(files: DataFrame, header_extras: dict | None = None) -> DataFrame:
    """Parsed records of all flat-feed files in one pass (see csvtext.csv_records)."""
    return csvtext.csv_records(feeds.encoding_fallback_scan(files), header_extras=header_extras)


def dialect_scan(files: DataFrame) -> DataFrame:
    """Per readable feed file: delimiter, whether it has a header, and the header cells."""
    return csvtext.dialect_of(feed_records(files))


def csv_scan(files: DataFrame) -> DataFrame:
    """Every landed feed file as header-named raw text cells, one row per cell."""
    return csvtext.long_cells(feed_records(files))


def normalize_columns(files: DataFrame) -> DataFrame:
    """Per feed file and header position: the raw header and its entity column name."""
    heads = feed_records(files).where(F.col("record_no") == 0)
    cells = heads.select("file_id", F.posexplode("header").alias("pos", "header"))
    return cells.select("file_id", (F.col("pos") + 1).cast("int").alias("col_no"), "header",
                        entity_column(F.col("header")).alias("column"))


def flat_records(files: DataFrame, index: DataFrame, source_label: str = DEFAULT_SOURCE_LABEL,
                 aliases: dict[str, str] | None = None) -> DataFrame:
    """One sparse record per data record of every flat-feed file.

    Entity column names are derived once per file from its header; each record then
    only pairs those names with its trimmed cells.
    """
    parsed = feed_records(files, {"fields": lambda h: F.transform(h, lambda cell: entity_column(cell, aliases))})
    data = csvtext.data_records(parsed).join(files.select("file_id", "dataset", "url"), "file_id")
    recs = _with_provenance(data, index, source_label)
    pairs = F.filter(
        F.transform(F.col("fields"), lambda f, i: _entry(
            f, ustrip(F.try_element_at(F.col("cells"), i + 1)))),
        lambda e: e["field"].isNotNull() & e["value"].isNotNull() & (e["value"] != ""))
    raw = recs.select("file_id", "record_no", "dataset", "url",
                      F.concat(F.col("prov"), pairs).alias("raw"))
    return raw.select(F.lit("flat").alias("kind"), "file_id",
                      F.col("record_no").alias("record_id"), "dataset", "url",
                      _dedupe(F.col("raw")).alias("entries"))


def _dedupe(raw: Column) -> Column:
    return dedupe_entries(raw)


def csv_entities(files: DataFrame, index: DataFrame,
                 source_label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Flat-feed records in long form: one row per (file_id, record_no, field)."""
    recs = flat_records(files, index, source_label)
    return recs.select("file_id", F.col("record_id").alias("record_no"),
                       F.inline("entries"))


# ---- nested feeds --------------------------------------------------------------------

def _parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object each, parsed as ``j`` (id, schema, properties).

    Read as the only item of a list, a line with anything after its object is invalid.
    Properties that are not an object count as none.
    """
    marked = F.regexp_replace("line", _VALUES, f'"$1{_MARK}$2"')
    items = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), _JSONL_SCHEMA, _STRICT_JSON)
    out = lines.select("line_id", "dataset", "url", "line", items.alias("items"))
    out = out.where(ustrip(F.col("line")).startswith("{") & (F.size("items") == 1) & F.get("items", F.lit(0)).isNotNull())
    item = F.get("items", F.lit(0))
    given = item[f"properties{_MARK}"]
    properties = F.when(given.endswith("}"), F.from_json(given, "map<string,string>", _STRICT_JSON))
    return out.select("line_id", "dataset", "url", "line",
                      F.struct(as_written(item[f"id{_MARK}"]).alias("id"), as_written(item[f"schema{_MARK}"]).alias("schema"),
                               properties.alias("properties")).alias("j"))


def as_written(value: Column) -> Column:
    """A marked JSON value as text: a string's content, a number as it is spelled, else compact JSON."""
    inner = F.regexp_replace(F.regexp_replace(value, f'"{_MARK}([-0-9][^"{_MARK}]*)"', "$1"), f'{_MARK}"', '"')
    return (F.when(value.endswith(_MARK), F.substring(value, F.lit(1), F.length(value) - 1))
            .when(value.startswith(_MARK), F.substring(value, 2, 2 ** 31 - 1)).otherwise(inner))


def key_text(key: Column) -> Column:
    """A marked key of a JSON object as it was."""
    return F.substring(key, F.lit(1), F.length(key) - 1)


def jsonl_scan(lines: DataFrame) -> DataFrame:
    """Nested-feed lines that hold one JSON object: id, schema and the property map."""
    properties = F.map_from_entries(F.transform(F.map_entries("j.properties"), lambda kv: F.struct(
        key_text(kv["key"]), as_written(kv["value"]))))
    return _parsed_lines(lines).select(
        "line_id", "dataset", F.col("j.id").alias("id"), F.col("j.schema").alias("schema"),
        F.coalesce(properties, F.create_map().cast("map<string,string>")).alias("properties"))


def property_text(value: Column) -> Column:
    """Text of one marked property value, NULL when it adds nothing.

    Lists give their trimmed non-empty items joined with '; ' (order and repeats
    kept); strings are trimmed; numbers, booleans and objects keep their JSON text.
    """
    items = F.from_json(value, "array<string>")
    joined = F.array_join(F.filter(F.transform(items, lambda item: ustrip(as_written(item))),
                                   lambda x: x.isNotNull() & (x != "")), "; ")
    text = F.when(value.endswith("]"), joined).otherwise(ustrip(as_written(value)))
    return F.when(text != "", text)


def nested_entries(parsed: Column) -> Column:
    """Entries of a parsed nested entity: entity_id, entity_type, then properties."""
    base = F.array(_entry(F.lit("entity_id"), F.coalesce(parsed["id"], F.lit(""))),
                   _entry(F.lit("entity_type"), F.coalesce(parsed["schema"], F.lit(""))))
    props = F.coalesce(parsed["properties"], F.create_map().cast("map<string,string>"))
    prop_entries = F.filter(
        F.transform(F.map_entries(props), lambda kv: _entry(entity_column(key_text(kv["key"])),
                                                            property_text(kv["value"]))),
        lambda e: e["field"].isNotNull() & e["value"].isNotNull())
    return F.concat(base, prop_entries)


def flatten_properties(lines: DataFrame) -> DataFrame:
    """Nested-feed objects as sparse records in long form: one row per (line_id, field)."""
    recs = _parsed_lines(lines).select("line_id", nested_entries(F.col("j")).alias("raw"))
    return recs.select("line_id", F.inline(_dedupe(F.col("raw"))))


def attach_provenance(lines: DataFrame, index: DataFrame,
                      source_label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """Per kept nested line: source and its catalog dataset's name, title and update time."""
    recs = _with_provenance(_parsed_lines(lines).select("line_id", "dataset"), index, source_label)
    return recs.select("line_id", *[F.col("prov")[i]["value"].alias(f)
                                    for i, f in enumerate(PROVENANCE_FIELDS)])


def nested_records(lines: DataFrame, index: DataFrame,
                   source_label: str = DEFAULT_SOURCE_LABEL) -> DataFrame:
    """One sparse record per nested-feed object line."""
    parsed = _with_provenance(_parsed_lines(lines), index, source_label)
    raw = parsed.select("line_id", "dataset", "url",
                        F.concat(F.col("prov"), nested_entries(F.col("j"))).alias("raw"))
    return raw.select(F.lit("nested").alias("kind"), F.lit(None).cast("bigint").alias("file_id"),
                      F.col("line_id").alias("record_id"), "dataset", "url",
                      _dedupe(F.col("raw")).alias("entries"))


# ---- selection and union -------------------------------------------------------------

def has_name(entries: Column) -> Column:
    name = field_value(entries, "name")
    return name.isNotNull() & (ustrip(name) != "")


def all_records(files: DataFrame, lines: DataFrame, index: DataFrame, source_label: str = DEFAULT_SOURCE_LABEL,
                aliases: dict[str, str] | None = None) -> DataFrame:
    return flat_records(files, index, source_label, aliases).unionByName(
        nested_records(lines, index, source_label))


def require_name(records: DataFrame) -> DataFrame:
    """Records whose name field is non-empty after trimming."""
    return records.where(has_name(F.col("entries")))


def require_name_report(records: DataFrame) -> DataFrame:
    named = require_name(records)
    return named.select("kind", "file_id", "record_id",
                        field_value(F.col("entries"), "name").alias("name"))


def chosen_records(records: DataFrame, index: DataFrame) -> DataFrame:
    """Named records that come from their dataset's chosen feed (url and format match)."""
    chosen = choose_resource(index).select(
        F.col("name").alias("dataset"), F.col("url").alias("chosen_url"), "format", "pos")
    kind_format = F.when(F.col("kind") == "flat", F.lit("csv")).otherwise(F.lit("json"))
    named = require_name(records).withColumn("format", kind_format)
    joined = named.join(chosen, ["dataset", "format"])
    return joined.where(F.col("url") == F.col("chosen_url")).drop("chosen_url", "format")


def record_order(pos: str = "pos") -> list[Column]:
    """Extraction order: dataset index position (unknown datasets last, by name), flat
    before nested, then file and record number or line id."""
    return [F.asc_nulls_last(pos), F.asc("dataset"),
            F.when(F.col("kind") == "flat", 0).otherwise(1).asc(),
            F.asc_nulls_first("file_id"), F.asc("record_id")]


def order_key(pos: str = "pos") -> Column:
    """A sortable struct equal to the extraction order (for min/max aggregates)."""
    return F.struct(F.when(F.col(pos).isNull(), 1).otherwise(0).alias("k0"), F.col(pos).alias("k1"),
                    F.col("dataset").alias("k2"),
                    F.when(F.col("kind") == "flat", 0).otherwise(1).alias("k3"),
                    F.coalesce(F.col("file_id"), F.lit(-1)).alias("k4"),
                    F.col("record_id").alias("k5"))


def chosen_feeds(landed: DataFrame, index: DataFrame, feed_format: str) -> DataFrame:
    """Landed files or lines of one format that are their dataset's chosen feed."""
    chosen = choose_resource(index).where(F.col("format") == feed_format)
    return landed.join(chosen.select(F.col("name").alias("dataset"), "url"), ["dataset", "url"], "left_semi")


def union_records(files: DataFrame, lines: DataFrame, index: DataFrame, source_label: str = DEFAULT_SOURCE_LABEL,
                  aliases: dict[str, str] | None = None) -> DataFrame:
    """Named records of every dataset's chosen feed, with their catalog position.

    Other feeds are left out before they are decompressed and parsed.
    """
    records = all_records(chosen_feeds(files, index, "csv"), chosen_feeds(lines, index, "json"), index, source_label, aliases)
    return chosen_records(records, index)


def union_entities(records: DataFrame) -> DataFrame:
    """Chosen records in long form with a 1-based global sequence number ``seq``."""
    ranked = with_global_rank(records, record_order(), "seq")
    return ranked.select("seq", "kind", "file_id", "record_id", F.inline("entries"))


# ---- column statistics ---------------------------------------------------------------

def _field_rows(records: DataFrame) -> DataFrame:
    return records.select(order_key().alias("okey"),
                          F.posexplode("entries").alias("fpos", "e")).select(
        "okey", "fpos", F.col("e.field").alias("field"))


def column_coverage(records: DataFrame) -> DataFrame:
    """Per field: records having it, total records and the percentage (one decimal)."""
    total = records.count()
    counts = _field_rows(records).groupBy("field").agg(F.count(F.lit(1)).alias("entities"))
    exact = (F.col("entities") * 100).cast("decimal(38,6)") / F.lit(total)
    pct = F.round(exact, 1) if total else F.lit(None)
    return counts.select("field", "entities", F.lit(total).cast("bigint").alias("total"),
                         pct.cast("double").alias("percent"))


def field_stats(records: DataFrame) -> DataFrame:
    """Per field: record count and first appearance (record order, then field position)."""
    return _field_rows(records).groupBy("field").agg(
        F.count(F.lit(1)).alias("entities"),
        F.min(F.struct("okey", "fpos")).alias("first"))


def column_order_of(stats: DataFrame) -> DataFrame:
    """Column order: core fields first (when present), then by count, ties by first appearance.

    ``stats`` has one row per field, so the ordering window is bounded by the number
    of distinct fields, not by records.
    """
    core = F.create_map(*[x for i, f in enumerate(CORE_FIELDS) for x in (F.lit(f), F.lit(i))])
    rank = F.coalesce(F.try_element_at(core, F.col("field")), F.lit(len(CORE_FIELDS)))
    w = Window.orderBy(rank, F.desc("entities"), F.asc("first"))
    return stats.select(F.row_number().over(w).cast("int").alias("position"), "field",
                        F.col("entities").cast("bigint").alias("entities"))


def column_order(records: DataFrame) -> DataFrame:
    return column_order_of(field_stats(records))


def entity_type_breakdown(records: DataFrame, k: int = 10) -> DataFrame:
    """Records per entity type ('Unknown' when absent), top k by count, ties by first seen."""
    typ = F.coalesce(field_value(F.col("entries"), "entity_type"), F.lit("Unknown"))
    counts = (records.select(typ.alias("entity_type"), order_key().alias("okey"))
              .groupBy("entity_type").agg(F.count(F.lit(1)).alias("entities"),
                                          F.min("okey").alias("first")))
    top = counts.orderBy(F.desc("entities"), F.asc("first")).limit(k)
    w = Window.orderBy(F.desc("entities"), F.asc("first"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entity_type",
                      F.col("entities").cast("bigint"))


def preview_entities(records: DataFrame, k: int = 5) -> DataFrame:
    """First k records of each feed dataset: name, type and country ('N/A' when absent)."""
    w = Window.partitionBy("dataset").orderBy(*record_order())
    ranked = records.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    name = field_value(F.col("entries"), "name")
    first_name = F.when(F.col("kind") == "nested", F.substring_index(name, "; ", 1)).otherwise(name)
    na = F.lit("N/A")
    return ranked.select("dataset", F.col("rank").cast("int"),
                         F.coalesce(first_name, na).alias("name"),
                         F.coalesce(field_value(F.col("entries"), "entity_type"), na).alias("entity_type"),
                         F.coalesce(field_value(F.col("entries"), "country"), na).alias("country"))
