"""CSV texts against Python's csv module, and JSON lines that are not quite valid."""

from __future__ import annotations

import csv
import io

from watchlake.operators.entities import jsonl_scan
from watchlake.sources.csvtext import csv_records

# Made-up texts with the quoting that feeds get wrong.
TEXTS = [
    'id,name\r\n1,5" pipe\r\n2,plain\r\n3,"a ""b"", c"\r\n4,"two\r\nlines"\r\n',
    'id;name\n1;"x;y"\n\n2;say "hi"\n3;\n',
    "a|b\n1|2",
    'id\tname\n"1"\t"q"z\n',
    '\r\n\r\nid,name\r\n1,2,3\r\n4\r\n',
]


def test_records_match_the_csv_module(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "file_id long, text string")
    got = {}
    for r in csv_records(df).orderBy("file_id", "record_no").collect():
        got.setdefault(r["file_id"], []).append(r["cells"])
    for number, text in enumerate(TEXTS):
        delimiter = next(d for d in "\t|;," if d in text.lstrip().splitlines()[0])
        assert got[number] == [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter) if r]


def test_text_without_records_keeps_one_row(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "\n\n")], "file_id long, text string")
    rows = csv_records(df).collect()
    assert sorted((r["file_id"], r["record_no"], r["header"]) for r in rows) == [(1, None, None), (2, None, None), (3, None, None)]


def test_parsing_needs_no_shuffle(spark):
    df = spark.createDataFrame([(1, "a,b")], "file_id long, text string")
    assert "Exchange" not in csv_records(df)._jdf.queryExecution().executedPlan().toString()


def test_only_whole_json_objects_count(spark):
    # Deliberately corrupted lines, made up for the test.
    lines = ['{"id":"a","properties":{"n":1}}', "{'id':'b'}", '{"id":"c"} trailing', '{"id":"g"}{"id":"h"}',
             '{"id":NaN}', '{"id":"d","properties":[]}', '{"id":"e","properties":"s"}', "[1]", "", '{"id":"f"']
    df = spark.createDataFrame([(i, "d", "u", line) for i, line in enumerate(lines)],
                               "line_id long, dataset string, url string, line string")
    assert {r["id"]: r["properties"] for r in jsonl_scan(df).collect()} == {"a": {"n": "1"}, "d": {}, "e": {}}
