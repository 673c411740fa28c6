"""Entity records from flat and nested feeds, checked against plain-Python versions."""

from __future__ import annotations

import csv
import io
import json
import re

import pytest

from watchlake.operators import entities as E
from watchlake.sources import feeds
from watchlake.sources.tables import read_table

ID_SLUGS = {"id", "uid", "uuid", "identifier", "entityid", "recordid", "personid", "individualid",
            "subjectid", "targetid"}


def py_column(header):
    if not header:
        return None
    s = re.sub("[^a-z0-9]+", "_", header.strip().lower()).strip("_")
    if not s:
        return None
    if s in ID_SLUGS or re.fullmatch("(entity|record|person|individual|subject|target)_id", s):
        return "entity_id"
    return s


def py_json_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def py_flatten(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    rec = {"entity_id": "" if obj.get("id") is None else py_json_text(obj["id"]),
           "entity_type": "" if obj.get("schema") is None else py_json_text(obj["schema"])}
    props = obj.get("properties") or {}
    for k, v in props.items():
        if v is None:
            continue
        if isinstance(v, list):
            text = "; ".join(t for t in (py_json_text(x).strip() for x in v if x is not None) if t)
        else:
            text = py_json_text(v).strip()
        col = py_column(k)
        if text and col:
            rec[col] = text
    return rec


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_flatten_properties_matches_python(spark, data_root, which):
    lines = read_table(spark, f"{data_root}/{which}", "nested_feed_lines")
    got = {}
    for r in E.flatten_properties(lines).collect():
        got.setdefault(r["line_id"], []).append((r["field"], r["value"]))
    want = {}
    for r in lines.collect():
        rec = py_flatten(r["line"])
        if rec is not None:
            want[r["line_id"]] = list(rec.items())
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:2]]


def test_json_values_keep_their_spelling(spark):
    mark = "\ue000"  # also used internally
    text = ('{"id": 05.0, "properties": {}}', '{"id": 5.0, "properties": {"a": 1e5, "b": 12.50, "c": [1.0, null, " y ", "[1.0]"], "d": "[\\"x\\"]", '
            f'"e": {{"k": 1.50, "l": "m 1.0"}}, "f": true, "g": "", "h": "{mark}12{mark}", "i": null, "2.0 j": " 3.0 "}}}}',
            '{"id": "x", "properties": "{\\"q\\":1}"}')
    lines = spark.createDataFrame([(i, "d", "u", line) for i, line in enumerate(text)], "line_id bigint, dataset string, url string, line string")
    got = {r["line_id"]: r for r in E.jsonl_scan(lines).collect()}
    assert got.keys() == {1, 2} and got[1]["id"] == "5.0" and got[2]["properties"] == {}
    assert got[1]["properties"] == {"a": "1e5", "b": "12.50", "c": '[1.0,null," y ","[1.0]"]', "d": '["x"]', "e": '{"k":1.50,"l":"m 1.0"}', "f": "true",
                                    "g": "", "h": f"{mark}12{mark}", "i": None, "2.0 j": " 3.0 "}
    flat = {r["field"]: r["value"] for r in E.flatten_properties(lines).where("line_id = 1").collect()}
    assert flat == {"entity_id": "5.0", "entity_type": "", "a": "1e5", "b": "12.50", "c": "1.0; y; [1.0]", "d": '["x"]', "e": '{"k":1.50,"l":"m 1.0"}',
                    "f": "true", "h": f"{mark}12{mark}", "2_0_j": "3.0"}


def test_long_json_texts_are_read(spark):
    items = [f"\\u00e9 {i}" for i in range(60_000)]
    lines = spark.createDataFrame([(1, "d", "u", '{"id": "x", "properties": {"a": "%s", "b": [%s]}}' % (" ".join(items), ",".join(map(str, range(60_000)))))],
                                  "line_id bigint, dataset string, url string, line string")
    flat = {r["field"]: r["value"] for r in E.flatten_properties(lines).collect()}
    assert flat["a"] == " ".join(f"é {i}" for i in range(60_000)) and flat["b"] == "; ".join(map(str, range(60_000)))


def _py_delimiter(header_line):
    bare = re.sub(r'"[^"]*(?:""[^"]*)*"', "", header_line)
    counts = [bare.count(d) for d in (",", ";", "|", "\t")]
    best = max(counts)
    return ",;|\t"[counts.index(best)] if best > 0 else ","


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_csv_entities_matches_python(spark, data_root, which):
    folder = f"{data_root}/{which}"
    files = read_table(spark, folder, "flat_feed_files")
    index = {r["name"]: r for r in read_table(spark, folder, "datasets_index").collect()}
    meta = {r["file_id"]: r["dataset"] for r in files.select("file_id", "dataset").collect()}
    got = {}
    for r in E.csv_entities(files, read_table(spark, folder, "datasets_index")).collect():
        got.setdefault((r["file_id"], r["record_no"]), []).append((r["field"], r["value"]))
    want = {}
    for r in feeds.encoding_fallback_scan(files).collect():
        text = r["text"]
        rows = [row for row in csv.reader(io.StringIO(text, newline=""),
                                          delimiter=_py_delimiter(text.split("\n")[0].rstrip("\r")))
                if row]
        if not rows:
            continue
        header = rows[0]
        ds = index.get(meta[r["file_id"]])
        for n, row in enumerate(rows[1:], start=1):
            rec = {"source": "lists",
                   "dataset": (ds["name"] or "") if ds else "",
                   "dataset_title": (ds["title"] or "") if ds else "",
                   "last_updated": (ds["updated_at"] or "") if ds else ""}
            for h, cell in zip(header, row):
                col = py_column(h)
                if col and cell.strip():
                    rec[col] = cell.strip()
            want[(r["file_id"], n)] = list(rec.items())
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, [(got[k], want[k]) for k in bad[:2]]


def test_union_and_order_small(spark):
    idx = spark.createDataFrame(
        [("a", 0, "A", "source", "2024", 1, 1, None,
          [("targets.simple.csv", "u-a")]),
         ("b", 1, None, "source", None, 1, 1, None, [("entities.ftm.json", "u-b")])],
        "name string, pos int, title string, type string, updated_at string, entity_count bigint, "
        "target_count bigint, tags array<string>, resources array<struct<name:string,url:string>>")
    # Made-up feed rows for the test.
    body = "id,uid,name,Country\r\na,b,X,fr\r\na,,Y,\r\nq,,,de\r\n".encode()
    files = spark.createDataFrame([(0, "a", "u-a", "f.csv", len(body), bytearray(body)),
                                   (1, "a", "other", "g.csv", len(body), bytearray(body))],
                                  "file_id bigint, dataset string, url string, path string, length bigint, content binary")
    lines = spark.createDataFrame(
        [(5, "b", "u-b", '{"id": "n1", "schema": "Person", "properties": {"name": ["P", " ", "Q", "P"], "identifier": "z"}}'),
         (6, "b", "u-b", "[1, 2]"), (7, "b", "u-b", "{broken"), (8, "b", "u-b", "   ")],
        "line_id bigint, dataset string, url string, line string")
    recs = E.union_records(files, lines, idx)
    rows = E.union_entities(recs).collect()
    seqs = {(r["kind"], r["record_id"]): r["seq"] for r in rows}
    assert seqs == {("flat", 1): 1, ("flat", 2): 2, ("nested", 5): 3}
    nested = {r["field"]: r["value"] for r in rows if r["kind"] == "nested"}
    assert nested["name"] == "P; Q; P" and nested["entity_id"] == "z"
    flat1 = {r["field"]: r["value"] for r in rows if r["record_id"] == 1 and r["kind"] == "flat"}
    assert flat1["entity_id"] == "b" and flat1["dataset_title"] == "A"
    order = [r["field"] for r in E.column_order(recs).orderBy("position").collect()]
    assert order[:6] == ["source", "dataset", "dataset_title", "name", "entity_id", "entity_type"]
    assert set(order[6:]) == {"last_updated", "country"}
    assert order[6] == "last_updated"
    cov = {r["field"]: (r["entities"], r["total"], r["percent"]) for r in E.column_coverage(recs).collect()}
    assert cov["country"] == (1, 3, 33.3) and cov["source"] == (3, 3, 100.0)
