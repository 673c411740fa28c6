"""String Column helpers shared by all jobs.

Everything here builds JVM-side expressions (no Python UDF), so the helpers stay
inside whole-stage code generation wherever they are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the Unicode trim: Unicode white space plus the four
# information separators U+001C-U+001F. Derived from the rule, not listed by hand.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def duck_whitespace() -> str:
    """WHITESPACE as a DuckDB expression, for reference SQL."""
    return " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


# Cell texts that the loaders read as NULL (compared case-insensitively).
NULL_TOKENS = ("null", "none", "n/a", "nan")

# Longest slug kept for table and column names.
MAX_NAME_LENGTH = 63


def ustrip(c: Column) -> Column:
    """Remove Unicode white space and U+001C-U+001F at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = ustrip(c)
    return F.when(t != "", t)


def is_null_token(c: Column) -> Column:
    """True for blank cells and the loaders' null tokens (any case)."""
    t = ustrip(c)
    return c.isNull() | (t == "") | F.lower(t).isin(*NULL_TOKENS)


def slug(c: Column) -> Column:
    """Trim, lower-case, collapse runs outside a-z0-9 into '_', strip '_' at both ends."""
    s = F.regexp_replace(F.lower(ustrip(c)), "[^a-z0-9]+", "_")
    return F.btrim(s, F.lit("_"))


# Header spellings (after slugging) that name the entity identifier column.
ENTITY_ID_SLUGS = ("id", "uid", "uuid", "identifier", "entityid", "recordid", "personid",
                   "individualid", "subjectid", "targetid")
# Prefixes that name the entity identifier column when followed by '_id'.
ENTITY_ID_PREFIXES = ("entity", "record", "person", "individual", "subject", "target")


def entity_column(header: Column, aliases: dict[str, str] | None = None) -> Column:
    """Entity-table column name for a feed header; id spellings fold into entity_id.

    ``aliases`` adds spellings, by their slugs, and the columns they name; they go first.

    Empty headers and headers whose slug is empty give NULL (the column is dropped).
    """
    s = slug(header)
    id_pattern = "^(" + "|".join(ENTITY_ID_PREFIXES) + ")_id$"
    named = (F.when(s.isin(*ENTITY_ID_SLUGS) | s.rlike(id_pattern), F.lit("entity_id"))
             .otherwise(s))
    for spelling, column in (aliases or {}).items():
        named = F.when(s == spelling, F.lit(column)).otherwise(named)
    return F.when(header.isNotNull() & (header != "") & (s != ""), named)


def _cap_length(s: Column) -> Column:
    cut = F.substring(s, 1, MAX_NAME_LENGTH)
    return F.when(F.length(s) > MAX_NAME_LENGTH, F.rtrim(cut, F.lit("_"))).otherwise(s)


def table_column(header: Column) -> Column:
    """Safe table column name for a CSV header (no id folding, no de-duplication)."""
    s = slug(header)
    prefixed = F.when((s == "") | s.rlike("^[0-9]"), F.concat(F.lit("col_"), s)).otherwise(s)
    return F.when(header.isNull() | (header == ""), F.lit("unnamed_column")).otherwise(
        _cap_length(prefixed))


def strip_extension(name: Column) -> Column:
    """Drop the last extension, as os.path.splitext does (leading dots are no extension)."""
    return F.regexp_replace(name, r"^(.*[^.].*)\.[^.]*\z", "$1")


def table_name_from_file(name: Column) -> Column:
    """Table name derived from a file's base name: slug of the stem, 'tbl_' if needed."""
    s = F.btrim(F.regexp_replace(F.lower(strip_extension(name)), "[^a-z0-9]+", "_"), F.lit("_"))
    prefixed = F.when((s == "") | s.rlike("^[0-9]"), F.concat(F.lit("tbl_"), s)).otherwise(s)
    return _cap_length(prefixed)


def base_name(path: Column) -> Column:
    """Last '/'-separated part of a path."""
    return F.substring_index(path, "/", -1)


def lower_ext_endswith(path: Column, suffix: str) -> Column:
    return F.lower(path).endswith(suffix)
