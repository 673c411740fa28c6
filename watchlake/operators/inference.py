"""Column naming, null handling, value classes, type vote and typed conversion for
CSV files bound for typed tables.

All rules are JVM expressions. Records stay wide (one row per CSV record with its
cells in an array) through the load path; the long forms below (one row per cell)
exist for reporting and are derived by ``inline`` without a shuffle.

Value classes (first match wins, on trimmed non-null values):

* integer: optional '-', then ASCII digits; *large* when the magnitude exceeds
  2,147,483,647;
* decimal: optional sign, digits with at most one '.', an optional exponent, and
  it must contain '.', 'e' or 'E';
* date: digits shaped 4-2-2, 4/2/2, 2/2/4 or 2-2-4 (no calendar check);
* boolean: true, false, yes, no, t, f in any case;
* text: holds a letter, a space, a quote, one of ()[]{} or one of &#@;
* other: anything else ('+5', '1,000').

Type vote over n sampled values, first rule that holds: n = 0 or any text value:
TEXT; integers >= 95%: BIGINT if any is large, else INTEGER; decimals >= 80% or
integers + decimals >= 95%: NUMERIC; booleans >= 95%: BOOLEAN; else TEXT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.text import MAX_NAME_LENGTH, NULL_TOKENS, table_column, ustrip
from watchlake.session import stage
from watchlake.sources.csvtext import data_records

# Column names every typed table reserves for its surrogate key and audit times.
SYSTEM_COLUMNS = ("object_key", "created_at", "updated_at")

# Folded table types and their Spark types.
SPARK_TYPES = {"TEXT": "string", "INTEGER": "int", "BIGINT": "bigint", "NUMERIC": "double",
               "BOOLEAN": "boolean"}

# Texts stored longer than this are cut to MAX_TEXT - 3 characters plus '...'.
MAX_TEXT = 65535

# Tokens that convert to a true BOOLEAN (any case); every other value is false.
TRUE_TOKENS = ("true", "yes", "1", "t")
BOOLEAN_TOKENS = ("true", "false", "yes", "no", "t", "f")

INTEGER_RE = r"^-?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_RE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}"
           r"|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}-[0-9]{2}-[0-9]{4})\z")
TEXT_RE = r"[\p{L} '\"()\[\]{}&#@]"

CLASSES = ("integer", "decimal", "date", "boolean", "text", "other")

DEFAULT_SAMPLE_ROWS = 2000
DEFAULT_SAMPLE_PER_COLUMN = 500


# ---- names -----------------------------------------------------------------------------

def unique_names(names: Column, reserved=SYSTEM_COLUMNS) -> Column:
    """Make an array of names unique in order: a name equal to an earlier one or to a
    reserved name gets the first free suffix '_2', '_3', ..., its base shortened so the
    result stays within the name length limit."""
    taken_extra = F.array(*[F.lit(r) for r in reserved])

    def step(acc, name):
        taken = F.concat(acc, taken_extra)

        def candidate(k):
            suffix = F.concat(F.lit("_"), k.cast("string"))
            return F.concat(name.substr(F.lit(1), F.lit(MAX_NAME_LENGTH) - F.length(suffix)), suffix)

        free = F.filter(F.transform(F.sequence(F.lit(2), F.size(acc) + F.lit(len(reserved) + 2)),
                                    candidate), lambda c: ~F.array_contains(taken, c))
        chosen = F.when(F.array_contains(taken, name), F.try_element_at(free, F.lit(1))).otherwise(name)
        return F.concat(acc, F.array(chosen))

    return F.aggregate(names, F.array().cast("array<string>"), step)


def sanitized_header(header: Column) -> Column:
    """Safe, unique table column names for an array of raw header cells."""
    return unique_names(F.transform(header, table_column))


HEADER_EXTRAS = {"columns": sanitized_header}


def sanitize_columns(records: DataFrame) -> DataFrame:
    """Per file with a header, per position: raw header cell and its table column name."""
    heads = records.where(F.col("record_no") == 0)
    cells = heads.select("file_id", F.posexplode(F.arrays_zip(
        F.col("header").alias("header"), F.col("columns").alias("column"))).alias("pos", "h"))
    return cells.select("file_id", (F.col("pos") + 1).cast("int").alias("col_no"),
                        F.col("h.header").alias("header"), F.col("h.column").alias("column"))


# ---- values ----------------------------------------------------------------------------

def normalize_value(cell: Column) -> Column:
    """Trimmed cell; NULL when missing, blank or a null token (any case)."""
    t = ustrip(cell)
    return F.when(cell.isNotNull() & (t != "") & ~F.lower(t).isin(*NULL_TOKENS), t)


def with_values(records: DataFrame) -> DataFrame:
    """Data records with ``values``: normalized cells aligned with ``columns``
    (short records padded with NULL, surplus cells dropped). Records that already
    carry ``values`` pass through."""
    if "values" in records.columns:
        return records.where(F.col("record_no") > 0)
    vals = F.transform(F.col("columns"), lambda _c, i: normalize_value(
        F.try_element_at(F.col("cells"), i + 1)))
    return data_records(records).withColumn("values", vals)


def normalize_nulls(records: DataFrame) -> DataFrame:
    """Long form: one row per (file_id, record_no, column) with its normalized value."""
    wide = with_values(records)
    return wide.select("file_id", "record_no", F.inline(F.arrays_zip(
        F.col("columns").alias("column"), F.col("values").alias("value"))))


def inference_sample(records: DataFrame, rows: int | None = DEFAULT_SAMPLE_ROWS,
                     per_column: int | None = DEFAULT_SAMPLE_PER_COLUMN) -> DataFrame:
    """Values used for inference: non-NULL values of the first ``rows`` data records,
    at most ``per_column`` per (file_id, column) in record order, numbered from 1.

    With both limits None every non-NULL value is returned and ``sample_no`` is the
    record number (no window is needed).
    """
    wide = with_values(records)
    if rows is not None:
        wide = wide.where(F.col("record_no") <= rows)
    cells = wide.select("file_id", "record_no", F.inline(F.arrays_zip(
        F.col("columns").alias("column"), F.col("values").alias("value"))))
    cells = cells.where(F.col("value").isNotNull())
    if per_column is None:
        return cells.select("file_id", "column", F.col("record_no").cast("int").alias("sample_no"),
                            "value")
    w = Window.partitionBy("file_id", "column").orderBy("record_no")
    ranked = cells.withColumn("sample_no", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("sample_no") <= per_column).select("file_id", "column", "sample_no",
                                                                 "value")


def is_large_integer(v: Column) -> Column:
    digits = F.regexp_replace(v, "^-?0*", "")
    return (F.length(digits) > 10) | ((F.length(digits) == 10) & (digits > F.lit("2147483647")))


def value_class(v: Column) -> Column:
    """Class of a trimmed non-null value (see module doc)."""
    return (F.when(v.rlike(INTEGER_RE), F.lit("integer"))
            .when(v.rlike(DECIMAL_RE) & v.rlike("[.eE]"), F.lit("decimal"))
            .when(v.rlike(DATE_RE), F.lit("date"))
            .when(F.lower(v).isin(*BOOLEAN_TOKENS), F.lit("boolean"))
            .when(v.rlike(TEXT_RE), F.lit("text"))
            .otherwise(F.lit("other")))


def class_counts(values: DataFrame, keys=("file_id", "column")) -> DataFrame:
    """Per key: total and per-class counts of a (keys..., value) frame; NULLs do not count."""
    known = F.when(F.col("value").isNotNull(), value_class(F.col("value")))
    cls = values.select(*keys, F.col("value"), known.alias("cls"))
    c = F.col("cls")
    return cls.groupBy(*keys).agg(
        F.count("value").alias("total"),
        F.count_if(c == "integer").alias("integers"),
        F.count_if((c == "integer") & is_large_integer(F.col("value"))).alias("large"),
        F.count_if(c == "decimal").alias("decimals"),
        F.count_if(c == "date").alias("dates"),
        F.count_if(c == "boolean").alias("booleans"),
        F.count_if(c == "text").alias("texts"),
        F.count_if(c == "other").alias("others"))


COUNT_COLUMNS = ("total", "integers", "large", "decimals", "dates", "booleans", "texts", "others")


def value_class_profile(records: DataFrame, rows: int | None = DEFAULT_SAMPLE_ROWS,
                        per_column: int | None = DEFAULT_SAMPLE_PER_COLUMN) -> DataFrame:
    """Per (file_id, column) of every header: sampled value counts by class (0 when none).

    The header takes part as a record without values, so that files are parsed once and columns
    without any value are counted too.
    """
    value = lambda i: F.when(F.col("record_no") > 0, normalize_value(F.try_element_at(F.col("cells"), i + 1)))
    wide = records.where(F.col("record_no") <= rows if rows is not None else F.col("record_no").isNotNull())
    cells = wide.select("file_id", "record_no", F.posexplode(F.arrays_zip(
        F.col("columns").alias("column"), F.transform("columns", lambda _c, i: value(i)).alias("value"))).alias("pos", "cell"))
    cells = cells.select("file_id", "record_no", (F.col("pos") + 1).cast("int").alias("col_no"), "cell.*")
    if per_column is not None:
        before = F.count("value").over(Window.partitionBy("file_id", "col_no").orderBy("record_no"))
        cells = cells.withColumn("value", F.when(before <= per_column, F.col("value")))
    return class_counts(cells, ("file_id", "col_no", "column"))


def vote(total: Column, integers: Column, large: Column, decimals: Column, booleans: Column,
         texts: Column) -> Column:
    """Folded type from class counts (exact integer comparisons)."""
    return (F.when((total == 0) | (texts > 0), F.lit("TEXT"))
            .when(integers * 100 >= total * 95,
                  F.when(large > 0, F.lit("BIGINT")).otherwise(F.lit("INTEGER")))
            .when((decimals * 100 >= total * 80) | ((integers + decimals) * 100 >= total * 95),
                  F.lit("NUMERIC"))
            .when(booleans * 100 >= total * 95, F.lit("BOOLEAN"))
            .otherwise(F.lit("TEXT")))


def infer_schema(records: DataFrame, rows: int | None = DEFAULT_SAMPLE_ROWS,
                 per_column: int | None = DEFAULT_SAMPLE_PER_COLUMN) -> DataFrame:
    """Per file column: ordinal (its header position), sanitized name and voted type."""
    prof = value_class_profile(records, rows, per_column)
    return prof.select("file_id", F.col("col_no").alias("ordinal"), "column",
                       vote(F.col("total"), F.col("integers"), F.col("large"), F.col("decimals"),
                            F.col("booleans"), F.col("texts")).alias("type"))


def infer_schema_full(records: DataFrame) -> DataFrame:
    """Type vote over every value of every record (no head sample)."""
    return infer_schema(records, rows=None, per_column=None)


# ---- conversion -----------------------------------------------------------------------

def cap_text(v: Column) -> Column:
    """Texts of more than MAX_TEXT characters end in '...'."""
    return F.when(F.length(v) > MAX_TEXT,
                  F.concat(F.substring(v, 1, MAX_TEXT - 3), F.lit("..."))).otherwise(v)


def convert(v: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, bad) for a normalized value and a folded type known when planning.

    NULL stays NULL and is never bad; BOOLEAN never fails.
    """
    if type_name in ("INTEGER", "BIGINT"):
        typed = F.when(v.rlike(INTEGER_RE), v.try_cast(SPARK_TYPES[type_name]))
    elif type_name == "NUMERIC":
        typed = F.when(v.rlike(INTEGER_RE) | (v.rlike(DECIMAL_RE) & v.rlike("[.eE]")),
                       v.try_cast("double"))
    elif type_name == "BOOLEAN":
        typed = F.when(v.isNotNull(), F.lower(v).isin(*TRUE_TOKENS))
    else:
        typed = cap_text(v)
    return typed, v.isNotNull() & typed.isNull()


def cast_long(values: DataFrame, type_col: str = "type") -> DataFrame:
    """Long conversion: adds as_int, as_double, as_bool, as_text and bad to a
    (…, value, type) frame, setting only the column for the row's type."""
    v, t = F.col("value"), F.col(type_col)
    as_int = F.when(t == "INTEGER", convert(v, "INTEGER")[0].cast("bigint")).when(
        t == "BIGINT", convert(v, "BIGINT")[0])
    as_double = F.when(t == "NUMERIC", convert(v, "NUMERIC")[0])
    as_bool = F.when(t == "BOOLEAN", convert(v, "BOOLEAN")[0])
    as_text = F.when(t == "TEXT", convert(v, "TEXT")[0])
    typed_null = (F.when(t.isin("INTEGER", "BIGINT"), as_int.isNull())
                  .when(t == "NUMERIC", as_double.isNull())
                  .when(t == "BOOLEAN", as_bool.isNull())
                  .otherwise(as_text.isNull()))
    return values.select("*", as_int.alias("as_int"), as_double.alias("as_double"),
                         as_bool.alias("as_bool"), as_text.alias("as_text"),
                         (v.isNotNull() & typed_null).alias("bad"))


def cast_to_schema(records: DataFrame, schema: DataFrame | None = None) -> DataFrame:
    """Every cell converted to its file column's inferred type, with a bad flag."""
    if schema is None:
        # Parsed records are used twice, so they are written down.
        records = stage(records.select("file_id", "record_no", "columns", "cells"), "parsed-records")
        schema = infer_schema(records)
    cells = normalize_nulls(records).join(schema.select("file_id", "column", "type"),
                                          ["file_id", "column"])
    out = cast_long(cells)
    return out.select("file_id", "record_no", "column", "type", "as_int", "as_double", "as_bool",
                      "as_text", "bad")


def render(typed: Column, type_name: str) -> Column:
    """Text form of a converted value: plain digits, 'true'/'false', numbers as
    Spark's shortest round-trip text."""
    if type_name == "TEXT":
        return typed
    return typed.cast("string")
