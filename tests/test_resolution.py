"""Grouping of entities against hand-written groups and a brute-force comparison."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from watchlake.operators import resolution
from watchlake.sources.tables import read_table


def test_plain_names(spark):
    names = ["Müller,  José", "jose MULLER", "O'Neil-Smith", "ﬁne ２", "?!", None]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = [r["p"] for r in rows.select("i", resolution.plain_name(F.col("n")).alias("p")).orderBy("i").collect()]
    assert got == ["JOSE MULLER", "JOSE MULLER", "NEIL O SMITH", "2 FINE", "", None]


def test_plain_names_are_worked_out_once(spark, capsys):
    rows = spark.createDataFrame([("Ann Lee",)], "n string")
    rows.select(resolution.plain_name(F.col("n")).alias("name")).where("name <> ''").distinct().explain()
    assert capsys.readouterr().out.count("plain(") == 1


def test_names_of_entities_that_share_no_fact_are_not_compared(spark, monkeypatch):
    # Made-up people: all have one name, only a and b one birth date.
    rows = [(e, p, v) for e, born in zip("abcde", (1970, 1970, 1971, 1972, None)) for p, v in (("name", "Ann Lee"), ("birthDate", str(born or "")))]
    staged, stage = {}, resolution.stage
    monkeypatch.setattr(resolution, "stage", lambda df, label: staged.setdefault(label, stage(df, label)))
    got = resolution.resolve_entities(spark.createDataFrame(rows, "entity_id string, prop string, value string")).collect()
    assert sorted(tuple(r) for r in got) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 1), ("e", "e", 1)]
    assert {r["entity_id"] for r in staged["entity-names"].collect()} == {"a", "b"}


def test_groups_need_a_name_and_a_fact(spark):
    # Made-up people: c-b share by alias, b-a by name, d has only the name, e only the date, f no name.
    facts = {"c": [("name", "Ann Lee"), ("weakAlias", "A. Lee"), ("birthDate", "1970")],
             "b": [("name", "Lee A"), ("birthDate", " 1970 "), ("registrationNumber", "7"), ("alias", "Bo")],
             "a": [("name", "bo"), ("registrationNumber", "7"), ("birthDate", "7")],
             "d": [("name", "Ann Lee"), ("birthDate", "1971"), ("registrationNumber", "1970")],
             "e": [("name", "Zoe"), ("birthDate", "1970"), ("alias", None), ("alias", "--")],
             "f": [("alias", "Ann Lee"), ("birthDate", "1970")], "": [("name", "Ann Lee"), ("birthDate", "1970")]}
    rows = [(e, p, v) for e, pairs in facts.items() for p, v in pairs] * 2
    got = resolution.resolve_entities(spark.createDataFrame(rows, "entity_id string, prop string, value string"))
    assert sorted(tuple(r) for r in got.collect()) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)]
    assert resolution.resolve_entities(spark.createDataFrame([], "entity_id string, prop string, value string")).count() == 0


def test_groups_match_brute_force(spark, odd):
    statements = read_table(spark, odd, "statements")
    plain = statements.where("entity_id <> ''").select("entity_id", "prop", F.trim("value").alias("value"),
                                                       resolution.plain_name(F.col("value")).alias("plain")).distinct().collect()
    names, facts, named = {}, {}, set()
    for r in plain:
        if r["prop"] in resolution.NAME_PROPERTIES and r["plain"]:
            names.setdefault(r["entity_id"], set()).add(r["plain"])
        if r["prop"] in resolution.FACT_PROPERTIES and r["value"]:
            facts.setdefault(r["entity_id"], set()).add((r["prop"], r["value"]))
        if r["prop"] == "name" and r["value"]:
            named.add(r["entity_id"])
    group = {e: e for e in named}
    for a, b in itertools.combinations(sorted(named & names.keys() & facts.keys()), 2):
        if names[a] & names[b] and facts[a] & facts[b] and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {e: low if g == high else g for e, g in group.items()}
    assert {r["entity_id"]: r["group_id"] for r in resolution.resolve_entities(statements).collect()} == group


def test_links_of_large_entities_match_brute_force(spark):
    # Made-up entities with 1 to 8 of 12 names and of 9 facts; the limit decides which ones count as large.
    draw = random.Random(5)
    held = {f"e{i}": (set(draw.choices("abcdefghijkl", k=draw.randint(1, 8))), set(draw.choices("123456789", k=draw.randint(1, 8)))) for i in range(14)}
    held |= {"copy": held["e3"], "alone": ({"x"}, {"1"}), "nameless": (set(), {"2"})}
    names = spark.createDataFrame([(e, n) for e, (ns, _) in held.items() for n in ns], "entity_id string, name string")
    facts = spark.createDataFrame([(e, f) for e, (_, fs) in held.items() for f in fs], "entity_id string, fact string")
    same = {(a, b) for a, b in itertools.combinations(sorted(held), 2) if held[a][0] & held[b][0] and held[a][1] & held[b][1]}

    def groups(links):
        group = {e: e for e in held}
        for a, b in links:
            low, high = sorted((group[a], group[b]))
            group = {e: low if g == high else g for e, g in group.items()}
        return group

    for most in (0, 6, 1000):
        links = {tuple(sorted(r)) for r in resolution.same_entities(names, facts, most).collect() if r[0] != r[1]}
        assert links <= same and groups(links) == groups(same)


def test_work_for_a_large_entity_does_not_multiply(spark, monkeypatch):
    # Made-up entries: two lists have the same company with 150 names and 150 numbers, a third has one of each.
    rows = [(e, p, f"{p} {i}") for e in ("x", "y") for p in ("name", "registrationNumber") for i in range(150)]
    rows += [("a", "name", "name 7"), ("a", "registrationNumber", "registrationNumber 9"), ("b", "name", "name 7")]
    staged, stage = [], resolution.stage

    def counted(df, label):
        staged.append(stage(df, label))
        return staged[-1]

    monkeypatch.setattr(resolution, "stage", counted)
    got = resolution.resolve_entities(spark.createDataFrame(rows, "entity_id string, prop string, value string")).collect()
    assert sorted(tuple(r) for r in got) == [("a", "a", 3), ("b", "b", 1), ("x", "a", 3), ("y", "a", 3)]
    assert max(df.count() for df in staged) <= len(rows)


def test_merging_large_entries_does_not_multiply(spark, monkeypatch):
    # Made-up companies: two lists have the same one, with 150 names and 150 numbers.
    rows = [(e, p, f"{p} {i}") for e in ("x", "y") for p in ("name", "registrationNumber") for i in range(150)]
    rows = [(i, e, "Company", p, v, f"list {e}") for i, (e, p, v) in enumerate(rows)]
    staged, stage = [], resolution.stage

    def counted(df, label):
        staged.append(stage(df, label))
        return staged[-1]

    monkeypatch.setattr(resolution, "stage", counted)
    statements = spark.createDataFrame(rows, "stmt_id long, entity_id string, schema string, prop string, value string, dataset string")
    [got] = resolution.merged_watchlist(statements).collect()
    assert (got["group_id"], got["entity_ids"], got["datasets"], got["name"]) == ("x", ["x", "y"], ["list x", "list y"], "name 0")
    assert got["registration_number"].split("; ") == sorted(f"registrationNumber {i}" for i in range(150))
    assert max(df.count() for df in staged) <= len(rows)
