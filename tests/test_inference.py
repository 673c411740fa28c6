"""Column naming, value classes, type vote and conversion rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from watchlake.operators import inference as inf


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_unique_names_suffixes_and_reserved(spark):
    header = ["Name", " NAME ", "", "1st col", "Object Key", "x" * 70, "x" * 70, "###"]
    got = _one(spark, inf.sanitized_header(F.col("h")), [(header,)], "h array<string>")[0]
    assert got[0] == "name"
    assert got[1] == "name_2"
    assert got[2] == "unnamed_column"
    assert got[3] == "col_1st_col"
    assert got[4] == "object_key_2"
    assert got[5] == "x" * 63
    assert got[6] == "x" * 61 + "_2" and len(got[6]) == 63
    assert got[7] == "col_"


def test_value_classes(spark):
    cases = {
        "42": "integer", "-007": "integer", "3.14": "decimal", "+1.5e3": "decimal", "1e5": "decimal",
        ".5": "decimal", "2024-01-31": "date", "31/01/2024": "date", "2024/01/31": "date",
        "01-31-2024": "date", "TRUE": "boolean", "f": "boolean", "yes": "boolean",
        "hello": "text", "Ωμέγα": "text", "a b": "text", "(1)": "text", "#5": "text",
        "+5": "other", "1,000": "other", "-": "other", "12x": "text",
    }
    rows = [(k,) for k in cases]
    got = _one(spark, inf.value_class(F.col("v")), rows, "v string")
    assert dict(zip(cases, got)) == cases


def test_large_integer(spark):
    vals = ["2147483647", "2147483648", "-2147483648", "000002147483648", "99999999999"]
    got = _one(spark, inf.is_large_integer(F.col("v")), [(v,) for v in vals], "v string")
    assert got == [False, True, True, True, True]


def _vote(spark, total, integers, large, decimals, booleans, texts):
    df = spark.createDataFrame([(total, integers, large, decimals, booleans, texts)],
                               "t long, i long, l long, d long, b long, x long")
    return df.select(inf.vote(*[F.col(c) for c in ("t", "i", "l", "d", "b", "x")])).first()[0]


def test_vote_thresholds_are_exact(spark):
    assert _vote(spark, 20, 19, 0, 1, 0, 0) == "INTEGER"
    assert _vote(spark, 20, 19, 1, 1, 0, 0) == "BIGINT"
    assert _vote(spark, 20, 18, 0, 1, 0, 0) == "NUMERIC"
    assert _vote(spark, 10, 0, 0, 8, 0, 0) == "NUMERIC"
    assert _vote(spark, 20, 0, 0, 0, 19, 0) == "BOOLEAN"
    assert _vote(spark, 20, 19, 0, 0, 0, 1) == "TEXT"
    assert _vote(spark, 0, 0, 0, 0, 0, 0) == "TEXT"
    assert _vote(spark, 20, 10, 0, 0, 9, 0) == "TEXT"


def _convert(spark, values, type_name):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    typed, bad = inf.convert(F.col("v"), type_name)
    return [(r[0], r[1]) for r in df.select(typed, bad).collect()]


def test_convert_rules(spark):
    assert _convert(spark, ["007", "-3", "+5", "2147483648", None], "INTEGER") == [
        (7, False), (-3, False), (None, True), (None, True), (None, False)]
    assert _convert(spark, ["9007199254740993", "12x"], "BIGINT") == [
        (9007199254740993, False), (None, True)]
    assert _convert(spark, ["1.5", "2", "1e3", "abc"], "NUMERIC") == [
        (1.5, False), (2.0, False), (1000.0, False), (None, True)]
    assert _convert(spark, ["Yes", "T", "1", "maybe", "F"], "BOOLEAN") == [
        (True, False), (True, False), (True, False), (False, False), (False, False)]
    long_text = "a" * 70000
    (text, bad), = _convert(spark, [long_text], "TEXT")
    assert len(text) == 65535 and text.endswith("...") and not bad


def test_normalize_value_tokens(spark):
    vals = [" x ", "", "   ", "NULL", "n/A", "NaN", "None", "-", "N.A.", "　y ", None]
    got = _one(spark, inf.normalize_value(F.col("v")), [(v,) for v in vals], "v string")
    assert got == ["x", None, None, None, None, None, None, "-", "N.A.", "y", None]
