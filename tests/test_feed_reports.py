"""Feed choice, damaged files and the reports of an extraction, against hand-written rows."""

from __future__ import annotations

import gzip

import pytest

from watchlake.operators import catalog, entities, inference, loading
from watchlake.sources import feeds

CSV, JSON = catalog.CSV_RESOURCE, catalog.JSON_RESOURCE
PEOPLE = b"id,name,schema,country\n1,Ann,Person,fr\n2,Bob,Person,\n3,,Person,de\n"


@pytest.fixture(scope="module")
def landed(spark):
    """Made-up catalog and feeds: d1 as CSV, d2 as JSON, d3 a damaged file, d4 large, d5 without targets."""
    index = spark.createDataFrame(
        [("d1", 0, "One", "source", "2024", 10, 9, [], [(JSON, "j1"), (CSV, "c1")]),
         ("d2", 1, None, "source", None, 10, 8, [], [(JSON, "j2")]),
         ("d3", 2, "Three", "source", "2024", 10, 7, [], [(CSV, "c3")]),
         ("d4", 3, "Four", "source", "2024", 200_000, 99, [], [(CSV, "c4")]),
         ("d5", 4, "Five", "source", "2024", 10, 0, [], [(CSV, "c5")])],
        "name string, pos int, title string, type string, updated_at string, entity_count bigint, "
        "target_count bigint, tags array<string>, resources array<struct<name:string,url:string>>")
    packed = gzip.compress(PEOPLE)
    damaged = packed[:20] + b"\xff" * 8 + packed[28:]
    files = [(0, "d1", "c1", "a.csv.gz", packed), (1, "d1", "old", "b.csv", PEOPLE), (2, "d3", "c3", "c.csv.gz", damaged),
             (3, "d4", "c4", "d.CSV", b"id,name\n9,Zoe\n"), (4, "d3", "c3", "e.zip", b"not an archive")]
    files = spark.createDataFrame([(*f[:4], len(f[4]), bytearray(f[4])) for f in files],
                                  "file_id bigint, dataset string, url string, path string, length bigint, content binary")
    lines = spark.createDataFrame(
        [(1, "d1", "j1", '{"id":"x","properties":{"name":["Not chosen"]}}'),
         (2, "d2", "j2", '{"id":"y","schema":"Company","properties":{"name":["Acme","Acme Ltd"],"country":["us"]}}')],
        "line_id bigint, dataset string, url string, line string")
    return files, lines, index


def test_damaged_files_leave_the_others_readable(landed):
    files, _, _ = landed
    assert {r["file_id"]: bytes(r["content"]) for r in feeds.unpacked_contents(files).collect()} == {
        0: PEOPLE, 1: PEOPLE, 3: b"id,name\n9,Zoe\n"}
    assert {r["file_id"]: r["content"] for r in feeds.compressed_scan(files).where("length IS NULL").collect()} == {2: None}


def test_only_chosen_feeds_are_parsed(landed):
    files, lines, index = landed
    assert sorted(r["file_id"] for r in entities.chosen_feeds(files, index, "csv").collect()) == [0, 2, 3, 4]
    assert [r["line_id"] for r in entities.chosen_feeds(lines, index, "json").collect()] == [2]


def test_reports_of_entities(landed):
    files, lines, index = landed
    assert sorted(tuple(r) for r in entities.attach_provenance(lines, index).collect()) == [
        (1, "lists", "d1", "One", "2024"), (2, "lists", "d2", "", "")]
    records = entities.union_records(files, lines, index)
    assert [tuple(r) for r in entities.preview_entities(records, 1).orderBy("dataset").collect()] == [
        ("d1", 1, "Ann", "N/A", "fr"), ("d2", 1, "Acme", "Company", "us"), ("d4", 1, "Zoe", "N/A", "N/A")]
    assert [tuple(r) for r in entities.entity_type_breakdown(records).orderBy("rank").collect()] == [
        (1, "Unknown", 3), (2, "Company", 1)]


def test_drift_between_files_and_table(spark):
    have = spark.createDataFrame([(1, "t", "a"), (1, "t", "new")], "file_id bigint, table_name string, column string")
    want = spark.createDataFrame([("t", "a"), ("t", "b"), ("other", "c")], "table_name string, column string")
    assert sorted(tuple(r) for r in loading.schema_drift(have, want).collect()) == [
        (1, "a", "common"), (1, "b", "missing"), (1, "new", "extra")]


def test_sample_skips_missing_values(spark):
    values = spark.createDataFrame([(1, i, ["n"], [v]) for i, v in enumerate(["head", "5", None, "7", "8", "9"])],
                                   "file_id bigint, record_no bigint, columns array<string>, values array<string>")
    got = inference.inference_sample(values, rows=4, per_column=2).orderBy("sample_no")
    assert [tuple(r) for r in got.collect()] == [(1, "n", 1, "5"), (1, "n", 2, "7")]
