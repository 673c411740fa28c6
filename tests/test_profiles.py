"""Value counts of files, stored once and added up for tables and snapshots."""

from __future__ import annotations

import pytest

from watchlake.plans import loads, profiles
from watchlake.session import fresh_dir
from watchlake.sources import snapshots as snap

TABLE = "watchlist_sanctions_entities"


def _listing(spark, *texts, modified="1"):
    """One sanctions file per snapshot, with made-up contents."""
    rows = [(i, f"2025010{i}/sanctions_entities.csv", modified, len(text), text.encode()) for i, text in enumerate(texts, 1)]
    files = spark.createDataFrame(rows, "file_id bigint, path string, modified string, length bigint, content binary")
    return files, loads.with_load_order(snap.manifest_all(files), files=files)


@pytest.fixture()
def parsed(monkeypatch) -> list[list[int]]:
    """The ids of the files that each call parses."""
    calls, parse = [], loads.parse_files

    def watched(files, manifest):
        calls.append(sorted(row["file_id"] for row in manifest.select("file_id").collect()))
        return parse(files, manifest)

    monkeypatch.setattr(loads, "parse_files", watched)
    return calls


def test_types_develop_and_files_are_parsed_once(spark, parsed):
    root, first = fresh_dir(spark, "test-profiles"), "id,code,note\r\n" + "".join(f"e{i},{i},\r\n" for i in range(30))
    texts = [first, "", "id,code,extra\r\nx,3000000000,1.5\r\n", "code,id\r\nAB12,y\r\n"]
    profiles.profile_files(*_listing(spark, *texts[:2]), root)
    found = profiles.profile_files(*_listing(spark, *texts), root)
    assert parsed == [[1, 2], [3, 4]]
    history = {tuple(row) for row in profiles.type_history(found).where("column <> 'id'").drop("table_name").collect()}
    assert history == {
        ("code", "20250101", 30, "INTEGER", "INTEGER", False), ("code", "20250103", 1, "BIGINT", "BIGINT", True),
        ("code", "20250104", 1, "TEXT", "TEXT", True), ("note", "20250101", 0, None, None, False),
        ("extra", "20250103", 1, "NUMERIC", "NUMERIC", False)}
    assert profiles.table_schemas(found) == {TABLE: [("id", "TEXT"), ("code", "TEXT"), ("note", "TEXT"), ("extra", "NUMERIC")]}

    profiles.profile_files(*_listing(spark, *texts), root)
    changed = profiles.profile_files(*_listing(spark, "id\r\n7\r\n", modified="2"), root)
    assert parsed[2:] == [[1]]
    assert [(row["column"], row["integers"]) for row in changed.collect()] == [("id", 1)]


def test_no_file_gives_no_type(spark):
    files, manifest = _listing(spark, "id\r\n1\r\n")
    found = profiles.profile_files(files, manifest.limit(0), fresh_dir(spark, "test-profiles"))
    assert profiles.table_schemas(found) == {} and profiles.type_history(found).count() == 0
