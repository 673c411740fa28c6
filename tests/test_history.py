"""Listed periods of statements, and differences between snapshots."""

from __future__ import annotations

from helpers import assert_same_bag, duck_rows

from watchlake.operators import history
from watchlake.plans import queries
from watchlake.sources.tables import read_table


def test_statement_history_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        got = history.statement_history(read_table(spark, folder, "statements")).collect()
        assert {r["kind"] for r in got} >= {"range"}
        assert_same_bag(got, duck_rows(history.STATEMENT_HISTORY_SQL, folder, ["statements"]))


def test_listing_trends_match_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        got = history.listing_trends(read_table(spark, folder, "statements")).collect()
        assert got
        assert_same_bag(got, duck_rows(history.LISTING_TRENDS_SQL, folder, ["statements"]))


def test_changes_between_snapshots(spark):
    # Made-up entities; "b" is listed twice on the first date, and the second date has no entity_id column.
    columns = ["entity_id", "name", "country", "last_updated"]
    rows = [("pep", "20250101", columns, ["a", "Ann", None, "1"]), ("pep", "20250101", columns, ["b", "Bo", "se", "1"]),
            ("pep", "20250101", columns, ["b", "Bob", "se", "1"]), ("pep", "20250101", columns, [None, "Nil", "se", "1"]),
            ("pep", "20250102", ["name"], ["Ann"]),
            ("pep", "20250103", columns[:2], ["b", "Bob"]), ("pep", "20250103", columns[:2], ["c", "Cy"])]
    records = spark.createDataFrame(rows, "category string, folder string, columns array<string>, values array<string>")
    pairs = history.snapshot_pairs(records)
    assert [tuple(r) for r in pairs.collect()] == [("pep", "20250101", "20250103")]
    got = sorted(tuple(r)[3:] for r in history.entity_changes(records, pairs).collect())
    assert got == [("a", "entity_id", "removed", ["a"], []), ("b", "country", "changed", ["se"], []),
                   ("b", "name", "renamed", ["Bo", "Bob"], ["Bob"]), ("c", "entity_id", "added", [], ["c"])]


def test_changes_of_a_published_tree(spark, sf0001):
    rows = queries.entity_changes(spark, sf0001).collect()
    assert {r["change"] for r in rows} >= {"added", "removed"}
    assert len({tuple(r)[:5] for r in rows}) == len(rows)
    assert all(r["old_date"] < r["new_date"] and r["old_values"] != r["new_values"] for r in rows)
