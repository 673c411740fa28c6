"""Parsing CSV text held in a column, one row per file, entirely with JVM expressions.

Why not ``spark.read.csv``: feed files arrive as rows of a binary listing, each with
its own delimiter, encoding and header, and a multi-line read of one path group
assigns cells by position across files. Here every file is parsed on its own:

1. The delimiter is found in the first non-empty record.
2. A possessive regular expression cuts the text into records. A double quote opens a
   quoted cell only at the start of a cell, so a stray one elsewhere is plain text and
   a line break inside a quoted cell does not end the record.
3. Each record is cut into cells: ``split`` when the record has no quote (the
   common case), otherwise a possessive regular expression that keeps quoted
   delimiters, doubled quotes and line breaks, followed by unquoting.

A file is parsed within its own row, so no step needs a shuffle.

The first non-empty record is the header; its delimiter is the most frequent of
``, ; | TAB`` outside quotes (ties in that order, ``,`` when none occurs). Empty
records are skipped. Record numbers follow file order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", ";", "|", "\t")

# A quoted section: opening quote, text with doubled quotes, closing quote.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def _cell_pattern(delim: str) -> str:
    d = re.escape(delim)
    # A cell starts at the beginning or right after a delimiter; it is a quoted
    # section (plus any stray text up to the next delimiter) or plain text.
    return rf'(?s)(?:^|(?<={d}))({_QUOTED}[^{d}]*+|[^{d}]*+)'


def _unquote(cell: Column) -> Column:
    pat = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)\z'
    inner = F.regexp_replace(F.regexp_extract(cell, pat, 1), '""', '"')
    return F.when(cell.startswith('"') & cell.rlike(pat),
                  F.concat(inner, F.regexp_extract(cell, pat, 2))).otherwise(cell)


def split_cells(record: Column, delimiter: Column) -> Column:
    """Cells of one record as array<string>, quotes resolved, '' for empty cells."""
    quoted = None
    plain = None
    for d in DELIMITERS:
        q = F.transform(F.regexp_extract_all(record, F.lit(_cell_pattern(d)), 1), _unquote)
        p = F.split(record, re.escape(d), -1)
        quoted = F.when(delimiter == d, q) if quoted is None else quoted.when(delimiter == d, q)
        plain = F.when(delimiter == d, p) if plain is None else plain.when(delimiter == d, p)
    return F.when(F.instr(record, '"') == 0, plain).otherwise(quoted)


def _record_pattern(delimiters: str) -> str:
    """One record and its line end; ``delimiters`` are the characters that may separate cells."""
    d = re.escape(delimiters)
    cell = rf"(?:{_QUOTED}[^{d}\n]*+|[^{d}\n]*+)"
    return rf"({cell}(?:[{d}]{cell})*+)(?:\n|\z)"


def split_records(text: Column, delimiter: Column) -> Column:
    """Non-empty records of a CSV text as array<string>, without their line ends."""
    quoted = None
    for d in DELIMITERS:
        found = F.regexp_extract_all(text, F.lit(_record_pattern(d)), 1)
        quoted = F.when(delimiter == d, found) if quoted is None else quoted.when(delimiter == d, found)
    records = F.when(F.instr(text, '"') == 0, F.split(text, "\n", -1)).otherwise(quoted)
    return F.filter(F.transform(records, lambda r: F.regexp_replace(r, r"\r\z", "")), lambda r: r != "")


def detect_delimiter(header_line: Column) -> Column:
    """Most frequent delimiter outside quotes in the header line; ties in DELIMITERS order."""
    bare = F.regexp_replace(header_line, _QUOTED, "")
    counts = [F.length(bare) - F.length(F.regexp_replace(bare, re.escape(d), "")) for d in DELIMITERS]
    best = F.greatest(*counts)
    expr = None
    for d, c in zip(DELIMITERS, counts):
        hit = (c == best) & (c > 0)
        expr = F.when(hit, F.lit(d)) if expr is None else expr.when(hit, F.lit(d))
    return expr.otherwise(F.lit(","))


def _computed(df: DataFrame, kept: list[str], **columns: Column) -> DataFrame:
    """``kept`` and new columns, each computed once: the optimizer would otherwise copy an
    expression into every place that uses its column, which multiplies from step to step."""
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select(*kept, F.inline(F.array(row)))


def csv_records(texts: DataFrame, key: str = "file_id", text: str = "text",
                header_extras: dict | None = None) -> DataFrame:
    """Parse CSV texts in one pass.

    Returns one row per non-empty record, plus one row (``record_no`` NULL) for each
    text without any record: ``key``, ``record_no`` (0 for the header, data from 1),
    ``delimiter``, ``header`` (array of header cells), ``cells`` and any
    ``header_extras`` (name -> function of the header cells), which are computed once
    per file, like the header itself.
    """
    extras = header_extras or {}
    body = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"^[\r\n]+", "")
    head = F.regexp_extract("body", _record_pattern("".join(DELIMITERS)), 1)
    files = _computed(texts.select(key, text), [key], body=body)
    files = _computed(files, [key, "body"], delimiter=detect_delimiter(F.regexp_replace(head, r"\r\z", "")))
    files = _computed(files, [key, "delimiter"], records=split_records(F.col("body"), F.col("delimiter")))
    first = F.when(F.size("records") > 0, split_cells(F.get("records", F.lit(0)), F.col("delimiter")))
    files = _computed(files, [key, "delimiter", "records"], header=first)
    if extras:
        files = _computed(files, files.columns, **{name: fn(F.col("header")) for name, fn in extras.items()})
    rows = files.select(key, "delimiter", "header", *extras,
                        F.posexplode_outer("records").alias("record_no", "record"))
    return rows.select(key, F.col("record_no").cast("bigint").alias("record_no"), "delimiter", "header", *extras,
                       F.when(F.col("record").isNotNull(), split_cells(F.col("record"), F.col("delimiter"))).alias("cells"))


def dialect_of(records: DataFrame, key: str = "file_id") -> DataFrame:
    """Per text: delimiter, has_header and header cells (NULL header for an empty text)."""
    heads = records.where((F.col("record_no") == 0) | F.col("record_no").isNull())
    return heads.select(key, "delimiter", F.col("header").isNotNull().alias("has_header"), "header")


def data_records(records: DataFrame) -> DataFrame:
    """Only the data records (record_no from 1)."""
    return records.where(F.col("record_no") > 0)


def long_cells(records: DataFrame, key: str = "file_id") -> DataFrame:
    """Data records in long form: one row per (key, record_no, header position).

    Cells beyond the header are dropped; missing cells of short records are NULL.
    """
    exploded = data_records(records).select(key, "record_no", "cells",
                                            F.posexplode("header").alias("pos", "header"))
    return exploded.select(key, "record_no", (F.col("pos") + 1).cast("int").alias("col_no"),
                           "header", F.try_element_at("cells", F.col("pos") + 1).alias("cell"))
