"""Incremental outcomes, reconciliation by name, audit keys and load laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from watchlake.operators import loading as ld
from watchlake.plans import loads
from watchlake.plans import queries as q
from watchlake.session import fresh_dir
from watchlake.sources import snapshots as snap


def _sequential(records, stored, budget):
    """Brute force: files one after another, each committing before the next."""
    stored = set(stored)
    out = {}
    files = sorted({r[0] for r in records})
    for f in files:
        recs = [r for r in records if r[0] == f]
        outcome = {}
        for fid, rec_no, key, bad in recs:
            if key is not None and key in stored:
                outcome[rec_no] = "skipped"
            elif bad:
                outcome[rec_no] = "rejected"
            else:
                outcome[rec_no] = "inserted"
        rejected = sum(v == "rejected" for v in outcome.values())
        if rejected > budget:
            outcome = {k: ("rejected" if v == "inserted" else v) for k, v in outcome.items()}
        else:
            stored |= {key for fid, rec_no, key, bad in recs if outcome[rec_no] == "inserted" and key}
        for rec_no, v in outcome.items():
            out[(f, rec_no)] = v
    return out


def test_plan_outcomes_matches_sequential_loading(spark):
    rng = random.Random(7)
    for trial in range(3):
        records = []
        for f in range(1, 6):
            for rec_no in range(1, rng.randint(2, 12)):
                key = rng.choice([None, "k1", "k2", "k3", "k4", "k5", "k6"])
                records.append((f, rec_no, key, rng.random() < 0.3))
        stored = ["k1", "k9"]
        budget = 2
        df = spark.createDataFrame(
            [("t", f, f, r, k, b) for f, r, k, b in records],
            "table_name string, load_rank bigint, file_id bigint, record_no bigint, "
            "key_value string, is_bad boolean")
        keys = spark.createDataFrame([("t", k) for k in stored], "table_name string, key_value string")
        planned, _, counts = ld.plan_outcomes(df, keys, budget=budget)
        got = {(r["file_id"], r["record_no"]): r["outcome"] for r in planned.collect()}
        want = _sequential(records, stored, budget)
        assert got == want, f"trial {trial}"
        for c in counts:
            outcomes = [v for (f, _r), v in want.items() if f == c["file_id"]]
            assert c["rows_read"] == len(outcomes)
            assert (c["inserted"], c["skipped"], c["rejected"]) == tuple(
                outcomes.count(o) for o in ("inserted", "skipped", "rejected"))


def test_append_mode_never_skips(spark):
    df = spark.createDataFrame([("t", 1, 1, 1, "k1", False), ("t", 1, 1, 2, "k1", True)],
                               "table_name string, load_rank bigint, file_id bigint, "
                               "record_no bigint, key_value string, is_bad boolean")
    keys = spark.createDataFrame([("t", "k1")], "table_name string, key_value string")
    planned, _, _ = ld.plan_outcomes(df, keys, incremental=False)
    assert sorted(r["outcome"] for r in planned.collect()) == ["inserted", "rejected"]


def test_reconcile_matches_by_name_not_position(spark):
    schema = [("name", "TEXT"), ("entity_id", "TEXT"), ("count", "INTEGER"), ("flag", "BOOLEAN")]
    a = spark.createDataFrame([(1, 1, ["entity_id", "name", "count", "extra"], ["e1", "Ann", "12", "x"])],
                              "file_id bigint, record_no bigint, columns array<string>, values array<string>")
    b = spark.createDataFrame([(1, 1, ["count", "extra", "name", "entity_id"], ["12", "x", "Ann", "e1"])],
                              "file_id bigint, record_no bigint, columns array<string>, values array<string>")
    cols = ["key_value", "name", "entity_id", "count", "flag", "is_bad"]
    ra = ld.reconcile(a, schema).select(*cols).first()
    rb = ld.reconcile(b, schema).select(*cols).first()
    assert ra == rb
    assert tuple(ra) == ("e1", "Ann", "e1", 12, None, False)


def test_reconcile_flags_bad_values(spark):
    schema = [("entity_id", "TEXT"), ("count", "INTEGER")]
    df = spark.createDataFrame([(1, 1, ["entity_id", "count"], ["e1", "12x"])],
                               "file_id bigint, record_no bigint, columns array<string>, values array<string>")
    row = ld.reconcile(df, schema).first()
    assert row["is_bad"] and row["bad_columns"] == ["count"] and row["bad_values"] == ["12x"]


def test_target_scan_folds_types_and_marks_key(spark):
    df = spark.createDataFrame([], "object_key bigint, uid string, entity_id string, n int, "
                                   "big bigint, x double, ok boolean, created_at timestamp_ntz, "
                                   "updated_at timestamp_ntz")
    rows = [tuple(r) for r in ld.target_scan(spark, df).collect()]
    assert rows == [(1, "uid", "TEXT", False), (2, "entity_id", "TEXT", True),
                    (3, "n", "INTEGER", False), (4, "big", "BIGINT", False),
                    (5, "x", "NUMERIC", False), (6, "ok", "BOOLEAN", False)]
    assert ld.target_scan(spark, None).count() == 0


def test_audit_keys_increase_past_stored_keys(spark, sf0001):
    rows = q.audit_columns(spark, sf0001).orderBy("file_id", "record_no").collect()
    base = q._target(spark, sf0001).agg(F.max("object_key")).first()[0]
    keys = [r["object_key"] for r in rows]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)
    assert all(k > base for k in keys)
    assert all(r["created_at"] == r["updated_at"] == q.LOAD_TIME for r in rows)


SANCTIONS, PEP = "watchlist_sanctions_entities", "watchlist_pep_entities"


def _two_tables(spark, day, rows):
    """Made-up files of one day for two tables: (file_id, path, modified, length, content)."""
    content = ("entity_id,count\r\n" + "".join(f"{key},{n}\r\n" for key, n in rows)).encode()
    files = spark.createDataFrame(
        [(int(day) * 10 + i, f"{day}/{name}_entities.csv", day, len(content), content) for i, name in enumerate(("pep", "sanctions"))],
        "file_id bigint, path string, modified string, length bigint, content binary")
    return files, loads.with_load_order(snap.manifest_all(files), files=files)


def test_types_of_new_tables_rest_on_what_the_caller_asks_for(spark):
    # Made-up file whose only text comes after record 2,000, behind more bad values than a file may have.
    rows = [(f"e{i}", i if i < 2200 else f"text {i}") for i in range(2400)]
    files, manifest = _two_tables(spark, "20250101", rows)
    load = lambda **options: loads.run_load(spark, files, manifest, fresh_dir(spark, "test-limits"), **options).files.first()
    assert (load()["status"], load(rows=None, per_column=None)["inserted"]) == ("failed", 2400)
    assert load(types={"count": "TEXT"})["inserted"] == 2400
