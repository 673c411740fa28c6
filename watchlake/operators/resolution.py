"""Watchlist entries that denote the same person or organisation under different ids.

Two entries are the same when they share a name, compared in plain form, and a fact: a birth or
incorporation date or a registration number. Names and facts that only one entry has cannot link
anything and are left out before the two are combined. An entry with very many of both is not
combined: it is compared with the others' combinations, and with its like in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.components import connected_components
from watchlake.functions.text import ustrip
from watchlake.operators.consolidate import SET_FIELDS, VALUE_SEPARATOR, distinct_entity_values, map_properties
from watchlake.session import stage
from watchlake.sources.statements import has_entity_id

NAME_PROPERTIES = ("name", "alias", "weakAlias", "previousName")
FACT_PROPERTIES = ("birthDate", "incorporationDate", "registrationNumber")

# An entity with more combinations of a shared name and a shared fact than this is a large one.
MOST_COMBINATIONS = 1000


def plain_name(name: Column) -> Column:
    """A name without accents, case, punctuation and word order; '' if nothing is left.

    It runs in Python, in Arrow batches, as Spark has no Unicode decomposition.
    """
    # Defined here so that it is shipped to Python workers by value.
    from unicodedata import category, normalize

    class Characters(dict):
        """A table for str.translate that works out each character once."""

        def __init__(self, rule):
            self.rule = rule

        def __missing__(self, code):
            self[code] = self.rule(chr(code))
            return self[code]

    accents = Characters(lambda c: "" if category(c) == "Mn" else c)
    others = Characters(lambda c: c if category(c)[0] in "LMN" else " ")

    def plain(text: str | None) -> str | None:
        if text is None:
            return None
        return " ".join(sorted(normalize("NFKD", text).translate(accents).upper().translate(others).split()))

    # A filter on the result would otherwise work out every name a second time.
    return F.udf(plain, "string", useArrow=True).asNondeterministic()(name)


def _shared(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows whose ``columns`` occur with several entities; ``rows`` are distinct."""
    several = rows.groupBy(*columns).count().where("count > 1")
    return rows.join(several, list(columns), "left_semi")


def _pairs(rows: DataFrame, column: str) -> DataFrame:
    """Pairs a < b of entities with a value of ``column`` in common.

    Values that the same entities have count once, so copies of an entity do not multiply.
    """
    sets = rows.groupBy(column).agg(F.array_sort(F.collect_set("entity_id")).alias("ids")).where("size(ids) > 1")
    return (sets.select("ids").distinct().select(F.explode("ids").alias("a"), "ids")
            .select("a", F.explode("ids").alias("b")).where("a < b").distinct())


def same_entities(names: DataFrame, facts: DataFrame, most: int = MOST_COMBINATIONS) -> DataFrame:
    """Links (a, b) that join all entities with a name and a fact in common.

    ``names`` has distinct (entity_id, name) rows, ``facts`` distinct (entity_id, fact) rows. Entities
    with at most ``most`` combinations of the two meet in a combination; the work for the larger ones
    grows with their names and facts, not with the product.
    """
    sizes = names.groupBy("entity_id").agg(F.count("*").alias("names")).join(
        facts.groupBy("entity_id").agg(F.count("*").alias("facts")), "entity_id")
    large = stage(sizes.where(F.col("names") * F.col("facts") > most).select("entity_id"), "large-entities")
    both = stage(names.join(large, "entity_id", "left_anti").join(facts, "entity_id"), "entity-keys")
    first = both.groupBy("name", "fact").agg(F.min("entity_id").alias("a"))
    links = both.join(first, ["name", "fact"]).select("a", F.col("entity_id").alias("b"))
    if large.isEmpty():
        return links
    names, facts = (stage(rows.join(large, "entity_id", "left_semi"), "large-values") for rows in (names, facts))
    met = first.join(names, "name").join(facts, ["entity_id", "fact"], "left_semi").select("a", F.col("entity_id").alias("b"))
    return links.union(met).union(_pairs(names, "name").join(_pairs(facts, "fact"), ["a", "b"], "left_semi"))


def resolve_entities(statements: DataFrame) -> DataFrame:
    """(entity_id, group_id, members) for every entity that has a name.

    ``group_id`` is the smallest entity id that chains of sameness reach, the entity's own
    included. Repeated statements do not count; NULL and blank values match nothing.
    """
    values = (statements.where(has_entity_id(statements) & F.col("prop").isin(*NAME_PROPERTIES, *FACT_PROPERTIES))
              .select("entity_id", "prop", ustrip(F.col("value")).alias("value")).where("value <> ''").distinct())
    values = stage(values, "entity-values")
    entities = values.where("prop = 'name'").select("entity_id").distinct()

    facts = values.where(F.col("prop").isin(*FACT_PROPERTIES)).join(entities, "entity_id", "left_semi")
    facts = stage(_shared(facts.select("entity_id", F.struct("prop", "value").alias("fact")), "fact"), "shared-facts")
    # An entity that shares no fact is like no other, so its names need not be compared.
    names = values.where(F.col("prop").isin(*NAME_PROPERTIES)).join(facts, "entity_id", "left_semi")
    names = names.select("entity_id", plain_name(F.col("value")).alias("name")).where("name <> ''").distinct()
    groups = connected_components(same_entities(stage(_shared(stage(names, "entity-names"), "name"), "shared-names"), facts))
    found = entities.join(groups, F.col("entity_id") == F.col("node"), "left").select(
        "entity_id", F.coalesce("component", "entity_id").alias("group_id"))
    return found.join(found.groupBy("group_id").agg(F.count("*").alias("members")), "group_id").select(
        "entity_id", "group_id", "members")


def merged_watchlist(statements: DataFrame) -> DataFrame:
    """One record per group of ``resolve_entities``, with what every list says about it.

    ``name`` and ``entity_type`` are those of the entity that names the group, as consolidated; the
    other fields hold the distinct values of all its entities, and ``alias`` also their other names.
    ``datasets`` lists the datasets of all their statements.
    """
    groups = stage(resolve_entities(statements).select("entity_id", "group_id"), "entity-groups")
    values = stage(distinct_entity_values(map_properties(statements)), "entity-values")
    is_name = F.when((F.col("field") == "name") & F.col("value").isNotNull(), F.col("first_stmt"))
    entities = values.groupBy("entity_id").agg(F.min_by("value", is_name).alias("name"),
                                               F.min_by("first_schema", "first_stmt").alias("entity_type"))
    entities = stage(entities.join(groups, "entity_id"), "named-entities")
    heads = entities.where("entity_id = group_id").select("group_id", "name", F.coalesce("entity_type", F.lit("")).alias("entity_type"))

    other = entities.select("group_id", F.lit("alias").alias("field"), F.col("name").alias("value")).join(
        heads.select("group_id", F.col("name").alias("head")), "group_id").where("value <> head").drop("head")
    told = values.where(F.col("value").isNotNull() & F.col("field").isin(*SET_FIELDS)).join(groups, "entity_id").select(
        "group_id", "field", "value").unionByName(other)
    # By field first, so that a group with very many values is spread over tasks.
    fields = told.groupBy("group_id", "field").agg(F.array_join(F.array_sort(F.collect_set("value")), VALUE_SEPARATOR).alias("joined"))
    fields = fields.groupBy("group_id").agg(*[F.max(F.when(F.col("field") == f, F.col("joined"))).alias(f) for f in SET_FIELDS])
    sources = statements.select("entity_id", "dataset").distinct().join(groups, "entity_id").groupBy("group_id").agg(
        F.array_sort(F.collect_set("dataset")).alias("datasets"))
    members = groups.groupBy("group_id").agg(F.array_sort(F.collect_list("entity_id")).alias("entity_ids"))
    return members.join(sources, "group_id").join(heads, "group_id").join(fields, "group_id", "left").select(
        "group_id", "entity_ids", "datasets", "name", "entity_type", *[F.coalesce(f, F.lit("")).alias(f) for f in SET_FIELDS])
