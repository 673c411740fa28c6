"""Name screening against plain Python on made-up and odd rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from unicodedata import category, normalize

from watchlake.functions.text import WHITESPACE
from watchlake.operators import screening
from watchlake.operators.resolution import NAME_PROPERTIES
from watchlake.sources.tables import read_table


def one_edit(a: str, b: str) -> int | None:
    """0 or 1, the edits between two texts; None if there are more."""
    if a == b:
        return 0
    a, b = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) <= 1 and a[start + (len(a) == len(b)):] == b[start + 1:] else None


def plain(text: str) -> str:
    letters = "".join(c for c in normalize("NFKD", text) if category(c) != "Mn").upper()
    return " ".join(sorted("".join(c if category(c)[0] in "LMN" else " " for c in letters).split()))


def test_near_names_match_brute_force(spark):
    rng = random.Random(1)
    names = {"".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(150)}
    for size in (97, 98, 99, 100, 101, 102, 103, 5000):
        long = "".join(rng.choices("abc", k=size))
        at = rng.randrange(size)
        names |= {long, long[:at] + long[at + 1:], long[:at] + "x" + long[at:], "y" + long[1:], long[:-1] + "z", long[:-1]}
    frame = spark.createDataFrame([(name,) for name in names] * 2, "name string")
    got = {(r["name"], r["other"]): r["edits"] for r in screening.near_names(frame, frame).collect()}
    assert got == {(a, b): edits for a in names for b in names if (edits := one_edit(a, b)) is not None}


def _expected(parties, statements):
    names, topics = defaultdict(set), defaultdict(set)
    for r in statements:
        value = (r["value"] or "").strip(WHITESPACE)
        if r["entity_id"] and value and r["prop"] in NAME_PROPERTIES and plain(value):
            names[r["entity_id"]].add((plain(value), value))
        if value and r["prop"] == "topics":
            topics[r["entity_id"]].add(value)
    rows = set()
    for party in parties:
        own = plain(party["name"] or "")
        for entity, listed in names.items() if own else ():
            best = min(((edits, value) for name, value in listed if (edits := one_edit(own, name)) is not None), default=None)
            if best:
                rows.add((party["object_key"], entity, *best, "; ".join(sorted(topics[entity]))))
    return rows


def test_screening_matches_brute_force(spark, odd):
    parties, statements = read_table(spark, odd, "loaded_entities"), read_table(spark, odd, "statements")
    got = [tuple(r) for r in screening.screen_names(parties, statements).collect()]
    want = _expected(parties.collect(), statements.select("entity_id", "prop", "value").collect())
    assert len(got) == len(set(got)) and set(got) == want


def test_party_is_screened_over_time(spark):
    # Made-up people and times.
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    said = [(1, "a", "name", "Ann Lee", day(0), day(5)), (1, "a", "name", "Ann Lee", day(0), day(5)), (2, "a", "alias", " Lee, Anne", day(5), day(9)),
            (3, "a", "alias", "Bo", day(9), day(20)), (4, "a", "name", "ann lee", day(20), day(30)), (5, "a", "name", "Ann Lee", day(50), day(40)),
            (6, "b", "weakAlias", "ANN LEE", day(40), day(41)), (7, "c", "birthDate", "Ann Lee", day(0), day(9)), (8, None, "name", "Ann Lee", day(0), day(9))]
    statements = spark.createDataFrame(said, "stmt_id long, entity_id string, prop string, value string, first_seen timestamp_ntz, last_seen timestamp_ntz")
    parties = spark.createDataFrame([(1, "Ann Lee", day(25)), (2, None, day(1)), (3, "!", day(1))], "object_key long, name string, created_at timestamp_ntz")
    got = sorted(tuple(r) for r in screening.screen_history(parties, statements).collect())
    assert got == [(1, "a", day(0), day(9), ["Ann Lee", "Lee, Anne"], "before"), (1, "a", day(20), day(30), ["ann lee"], "during"),
                   (1, "b", day(40), day(41), ["ANN LEE"], "after")]
    pairs = {(r["object_key"], r["entity_id"]) for r in screening.screen_names(parties, statements).collect()}
    assert {row[:2] for row in got} <= pairs
    assert screening.screen_names(parties.limit(0), statements).count() == 0
