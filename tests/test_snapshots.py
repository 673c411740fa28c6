"""Snapshot folder selection, the allowed-file manifest and table routing."""

from __future__ import annotations

import pytest

from watchlake.sources import snapshots as snap

LISTING_SCHEMA = "file_id bigint, path string, length bigint, content binary"


def _listing(spark, paths):
    rows = [(i, p, 0 if p.endswith("_SUCCESS") else 10, b"a,b\r\n1,2\r\n")
            for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


PATHS = [
    "20250105/sanctions_entities.csv/part-00000.csv",
    "20250105/sanctions_entities.csv/_SUCCESS",
    "20250630/pep_entities.csv/part-00000.csv",
    "20250630/pep_entities.csv/part-00001.csv",
    "20250630/wanted_lists_entities.csv/part-00000.csv",
    "20250630/wanted_lists_entities.csv/_SUCCESS",
    "20250630/sanctions_entities.csv.bak/part-00000.csv",
    "20250630/archive/old/regulatory_entities.csv",
    "20250630/other_entities.csv/part-00000.csv",
    "20250630/readme.txt",
    "2025-07-01/sanctions_entities.csv/part-00000.csv",
    "20250630_backup/sanctions_entities.csv/part-00000.csv",
    "tmp/pep_entities.csv",
]


def test_latest_snapshot_ignores_non_dates(spark):
    row = snap.latest_snapshot(_listing(spark, PATHS)).first()
    assert row["folder"] == "20250630"
    assert row["files"] == 8


def test_latest_snapshot_without_candidate_fails(spark):
    with pytest.raises(snap.NoSnapshotError):
        snap.latest_snapshot(_listing(spark, ["tmp/a.csv", "2025-07-01/b.csv"]))


def test_manifest_rules(spark):
    rows = snap.snapshot_manifest(_listing(spark, PATHS)).collect()
    got = {r["path"]: (r["category"], r["complete"]) for r in rows}
    assert got == {
        "20250630/pep_entities.csv/part-00000.csv": ("pep", False),
        "20250630/pep_entities.csv/part-00001.csv": ("pep", False),
        "20250630/wanted_lists_entities.csv/part-00000.csv": ("wanted_lists", True),
        "20250630/archive/old/regulatory_entities.csv": ("regulatory", True),
    }


def test_manifest_of_empty_folder_fails(spark):
    with pytest.raises(snap.NoSnapshotError):
        snap.snapshot_manifest(_listing(spark, ["20250101/other_entities.csv"]))


def test_route_files(spark):
    listing = _listing(spark, PATHS + ["20250630/My Data-File.v2.csv", "20250630/2024 list.csv"])
    got = {r["name"]: (r["table_name"], r["mapped"]) for r in snap.route_files(listing).collect()}
    assert got["sanctions_entities.csv"] == ("watchlist_sanctions_entities", True)
    assert got["other_entities.csv"] == ("other_entities", False)
    assert got["My Data-File.v2.csv"] == ("my_data_file_v2", False)
    assert got["2024 list.csv"] == ("tbl_2024_list", False)
    assert "readme.txt" not in got
