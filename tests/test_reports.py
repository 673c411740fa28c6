"""Stored-table reports and snapshot selection against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_bag, duck_rows
from watchlake.plans import loads
from watchlake.plans import queries as q
from watchlake.plans import reports as rep
from watchlake.session import fresh_dir
from watchlake.sources.snapshots import LATEST_SNAPSHOT_SQL, manifest_all

CASES = [
    ("table_stats", q.table_stats, rep.TABLE_STATS_SQL, "loaded_entities"),
    ("count_by_country", q.count_by_country, rep.COUNT_BY_COUNTRY_SQL, "loaded_entities"),
    ("count_by_program", q.count_by_program, rep.COUNT_BY_PROGRAM_SQL, "loaded_entities"),
    ("name_search", q.name_search, rep.NAME_SEARCH_SQL, "loaded_entities"),
    ("recent_additions", q.recent_additions, rep.RECENT_ADDITIONS_SQL, "loaded_entities"),
    ("latest_snapshot", q.latest_snapshot, LATEST_SNAPSHOT_SQL, "snapshot_files"),
]


@pytest.mark.parametrize("name,job,sql,table", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_root, name, job, sql, table, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = duck_rows(sql, folder, [table])
    assert_same_bag(got, want)


def test_lookup_layout_keeps_rows_and_sorts_them(spark):
    # Made-up rows in no order, with a NULL and a repeated row.
    rows = [(i, "s", "dx"[i % 2], None if i == 3 else f"n{(i * 7) % 10}", f"e{i}", "Person") for i in range(10)] * 2
    table = spark.createDataFrame(rows, "object_key long, source string, dataset string, name string, entity_id string, entity_type string")
    path = fresh_dir(spark, "test-layout")
    rep.write_lookup_layout(table, path, partitions=1)
    got = [tuple(r) for r in spark.read.parquet(path).collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)
    assert [(r[2], r[3] or "") for r in got] == sorted((r[2], r[3] or "") for r in rows)


def test_load_summary_of_good_and_bad_files(spark):
    # Made-up files: one good, one empty, one without its marker.
    text = b"entity_id,name\r\na,Ann\r\n,Nil\r\n"
    paths = {"20250101/pep_entities.csv": text, "20250101/wikidata_entities.csv": b"", "20250101/sanctions_entities.csv/part-0.csv": text}
    files = spark.createDataFrame([(i, path, len(body), body) for i, (path, body) in enumerate(paths.items())],
                                  "file_id bigint, path string, length bigint, content binary")
    manifest = loads.with_load_order(manifest_all(files), files=files)
    result = loads.run_load(spark, files, manifest, fresh_dir(spark, "test-summary"))
    rows = {r["file_id"]: tuple(r)[2:] for r in loads.file_summary(result.files).collect()}
    assert rows[0] == ("watchlist_pep_entities", "success", 2, 2, None)
    assert rows[1][:4] == ("watchlist_wikidata_entities", "failed", 0, 0) and rows[1][4] == "empty file"
    assert rows[2][:3] == ("watchlist_sanctions_entities", "failed", 0) and "_SUCCESS" in rows[2][4]
    assert [tuple(r) for r in loads.run_summary(result.files).collect()] == [("20250101", 1, 2, 2, "partial")]


def test_name_search_ignores_pattern_case(spark, sf001):
    table = q._target(spark, sf001)
    lower = [tuple(r) for r in rep.name_search(table, "trading").collect()]
    upper = [tuple(r) for r in rep.name_search(table, "TRADING").collect()]
    assert lower == upper
