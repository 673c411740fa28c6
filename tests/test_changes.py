"""What tells two versions of a table, or two screenings, apart, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from test_screening import one_edit, plain
from watchlake.operators import history, screening

SCHEMA = "object_key long, entity_id string, key_value string, cells int"


def _differences(old, new):
    """The expected rows for states given as (entity_id, key_value, cells) tuples."""
    before, after = Counter(old) - Counter(new), Counter(new) - Counter(old)
    rows = set()
    for key in {row[0] for row in before | after}:
        sides = [[row for row in side.elements() if row[0] == key] for side in (before, after)]
        a, b = map(len, sides)
        if key is None or not a or not b:
            rows |= {(key, "removed", None, None, a, 0)} if a else set()
            rows |= {(key, "added", None, None, 0, b)} if b else set()
            continue
        rows.add((key, "changed", None, None, a, b))
        for place, column in enumerate(("key_value", "cells"), 1):
            held = [Counter(None if row[place] is None else str(row[place]) for row in side) for side in sides]
            rows |= {(key, "value", column, value, held[0][value], held[1][value])
                     for value in held[0] | held[1] if not held[0][value] or not held[1][value]}
    return rows


def test_row_differences_match_brute_force(spark):
    rng = random.Random(3)
    # Columns named like those of the result, NULL keys, copies of rows and repeated keys.
    state = lambda n: [(rng.choice([None, "a", "b", "c", "d"]), rng.choice([None, "", "x"]), rng.choice([None, 1, 2])) for _ in range(n)]
    frame = lambda rows: spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)
    for old, new in ((state(14), state(12)), (state(3), state(9)), ([], state(4)), ([], [])):
        got = [tuple(r) for r in history.row_differences(frame(old), frame(new), "entity_id").collect()]
        assert len(got) == len(set(got)) and set(got) == _differences(old, new)
    assert history.row_differences(frame(old), frame(old[::-1]), "entity_id").count() == 0


def test_columns_of_one_state_are_null_in_the_other(spark):
    old = spark.createDataFrame([("a", 1), ("b", None)], "id string, n int")
    new = spark.createDataFrame([("a", "x"), ("b", None)], "id string, extra string")
    got = {tuple(r) for r in history.row_differences(old, new, "id").where("change = 'value'").collect()}
    assert got == {("a", "value", "n", "1", 1, 0), ("a", "value", "n", None, 0, 1),
                   ("a", "value", "extra", "x", 0, 1), ("a", "value", "extra", None, 1, 0)}


def test_screening_delta_matches_brute_force(spark):
    # Made-up entities and snapshots.
    rng = random.Random(5)
    text = lambda: "".join(rng.choices("ab", k=3))
    listed = {(category, f"e{rng.randrange(6)}", text(), rng.random() < 0.5) for category in ("pep", "other") for _ in range(25)}
    names = spark.createDataFrame(list(listed), "category string, entity_id string, value string, late boolean").groupBy(
        "category", "entity_id", "value").agg(F.bool_or(~F.col("late")).alias("before"), F.bool_or("late").alias("after"))
    parties = [(i, name) for i, name in enumerate([None, "!", "ABA", *(text() for _ in range(8))])]
    matches = defaultdict(lambda: {False: [], True: []})
    for key, party in parties:
        for category, entity, value, late in listed:
            edits = one_edit(plain(party or ""), plain(value)) if plain(party or "") else None
            if edits is not None:
                matches[key, category, entity][late].append((edits, value))
    want = {(*pair, "new" if sides[True] else "lost", *min(sides[True] + sides[False]))
            for pair, sides in matches.items() if not sides[True] or not sides[False]}
    got = [tuple(r) for r in screening.screening_delta(spark.createDataFrame(parties, "object_key long, name string"), names).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_names_of_the_last_two_snapshots(spark):
    columns = ["alias", "entity_id", "name"]
    rows = [("pep", "20250101", columns, ["Old", "e1", "Ann"]), ("pep", "20250201", columns, ["Anna; Annie ", "e1", "Ann"]),
            ("pep", "20250301", columns, [None, "e1", "Ann"]), ("pep", "20250301", columns, ["Bo", None, "Bob"]),
            ("pep", "20250401", columns[2:], ["Cy"]), ("other", "20250301", columns, [None, "e2", "Di"])]
    records = spark.createDataFrame(rows, "category string, folder string, columns array<string>, values array<string>")
    names = screening.snapshot_names(records, history.snapshot_pairs(records))
    assert {tuple(r) for r in names.collect()} == {
        ("pep", "e1", "Ann", True, True), ("pep", "e1", "Anna", True, False), ("pep", "e1", "Annie", True, False)}
