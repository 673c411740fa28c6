"""Screening parties against the watchlist by name, small spelling differences included.

Names are compared in plain form (``resolution.plain_name``) and match when one inserted, deleted or
replaced character at most tells them apart. Two such names have a text in common that is left when
one character is deleted from either, or they are equal. So every distinct name is joined by the
hashes of these texts, and only the pairs found are compared exactly. For long names, for which that
would be very many texts, the halves take their place: one edit leaves one half as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchlake.functions.text import ustrip
from watchlake.operators.consolidate import VALUE_SEPARATOR
from watchlake.operators.history import join_periods
from watchlake.operators.loading import raw_value
from watchlake.operators.resolution import NAME_PROPERTIES, plain_name
from watchlake.session import stage
from watchlake.sources.statements import has_entity_id

#: Names from this length on are joined by their halves.
LONG = 100
#: Columns of published snapshots that hold names; a cell may hold several.
NAME_COLUMNS = ("name", "alias")


def near_keys(name: Column) -> Column:
    """Hashes of which two texts share one if a single edit, or none, tells them apart."""
    size = F.length(name)
    part = lambda start, length: F.substring(name, start, length)
    deleted = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.concat(
        part(F.lit(1), i - 1), part(i + 1, size))))
    halves = [F.xxhash64(F.lit(side), part(start, half)) for half in (F.floor(size / 2).cast("int"), F.ceil(size / 2).cast("int"))
              for side, start in (("first", F.lit(1)), ("last", size - half + 1))]
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(
        F.array(F.xxhash64(name)), F.when((size > 0) & (size <= LONG + 1), deleted).otherwise(none),
        F.when(size >= LONG, F.array(*halves)).otherwise(none)))


def near_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """(name, other, edits) for every name of ``left`` and ``right`` (name) with one edit at most between them.

    Names are made distinct first, so a name that very many rows have is compared once.
    """
    keyed = lambda names, called: names.select(F.col("name").alias(called)).distinct().select(
        called, F.explode(near_keys(F.col(called))).alias("key"))
    pairs = keyed(left, "name").join(keyed(right, "other"), "key").select("name", "other").distinct()
    return pairs.withColumn("edits", F.levenshtein("name", "other", 1)).where("edits >= 0")


def _party_names(parties: DataFrame, *more: str) -> DataFrame:
    return stage(parties.select("object_key", *more, plain_name(F.col("name")).alias("name")).where("name <> ''"), "party-names")


def _listed_names(statements: DataFrame, *more: str) -> DataFrame:
    """(entity_id, value, name, more) of the statements that name an entity."""
    named = statements.where(has_entity_id(statements) & F.col("prop").isin(*NAME_PROPERTIES)).select(
        "entity_id", ustrip(F.col("value")).alias("value"), *more).distinct()
    return stage(named.withColumn("name", plain_name(F.col("value"))).where("name <> ''"), "listed-names")


def screen_names(parties: DataFrame, statements: DataFrame) -> DataFrame:
    """(object_key, entity_id, edits, matched_name, topics) for each listed entity that a party's name matches.

    ``parties``: object_key, name. Of an entity's matching names, the one with the fewest edits is
    reported, of several the smallest. ``topics`` are all topics of the entity. NULL names, and names
    without letters and numbers, match nothing.
    """
    own, listed = _party_names(parties), _listed_names(statements)
    pairs = near_names(own, listed).withColumnsRenamed({"name": "party_name", "other": "name"})
    best = pairs.join(listed, "name").groupBy("party_name", "entity_id").agg(
        F.min(F.struct("edits", "value")).alias("best"))
    best = stage(best, "name-matches")
    said = ustrip(F.col("value"))
    topics = statements.where((F.col("prop") == "topics") & (said != "")).select("entity_id", said.alias("topic")).join(
        best.select("entity_id").distinct(), "entity_id", "left_semi").groupBy("entity_id").agg(
        F.array_join(F.array_sort(F.collect_set("topic")), VALUE_SEPARATOR).alias("topics"))
    matches = best.join(topics, "entity_id", "left").withColumnRenamed("party_name", "name")
    return own.join(matches, "name").select("object_key", "entity_id", F.col("best.edits").cast("int").alias("edits"),
                                            F.col("best.value").alias("matched_name"), F.coalesce("topics", F.lit("")).alias("topics"))


def screen_history(parties: DataFrame, statements: DataFrame) -> DataFrame:
    """When each entity that a party matches was listed under a matching name.

    ``parties``: object_key, name, created_at. One row per party, entity and period without a gap:
    listed_from, listed_to, the matching ``names`` of that period, and whether it ended 'before' the
    party's created_at, began 'after' it, or was going on ('during'). Copies of a statement count once;
    statements last seen before they were first seen, or without a time, do not count.
    """
    own = _party_names(parties, "created_at")
    listed = _listed_names(statements.where("last_seen >= first_seen"), "stmt_id", "first_seen", "last_seen")
    pairs = near_names(own, listed).select(F.col("name").alias("party_name"), F.col("other").alias("name"))
    seen = pairs.join(listed, "name").withColumn("names", F.array("value")).withColumn("day", F.to_date("first_seen"))
    names = {"names": F.array_sort(F.array_distinct(F.flatten(F.collect_list("names"))))}
    # Periods first join within a day, so that an entity with very many statements is spread over tasks.
    daily = join_periods(seen, "party_name", "entity_id", "day", **names)
    periods = join_periods(daily, "party_name", "entity_id", **names).withColumnRenamed("party_name", "name")
    relation = (F.when(F.col("last_seen") < F.col("created_at"), "before").when(F.col("first_seen") > F.col("created_at"), "after")
                .when(F.col("created_at").isNotNull(), "during"))
    return own.join(periods, "name").select("object_key", "entity_id", F.col("first_seen").alias("listed_from"),
                                            F.col("last_seen").alias("listed_to"), "names", relation.alias("relation"))


def snapshot_names(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """(category, entity_id, value, before, after) for the names in the last two snapshots of each category.

    ``records``: category, folder, columns, values. ``pairs`` lists successive snapshots (category,
    old_date, new_date). ``before`` and ``after`` say which of the two has the name.
    """
    last = pairs.groupBy("category").agg(F.max_by(F.struct("old_date", "new_date"), "new_date").alias("dates"))
    cell = lambda name: raw_value(F.col("columns"), F.col("values"), name)
    texts = F.concat(*[F.coalesce(F.split(cell(name), VALUE_SEPARATOR), F.array().cast("array<string>")) for name in NAME_COLUMNS])
    named = records.join(F.broadcast(last), "category").where("folder IN (dates.old_date, dates.new_date)").select(
        "category", cell("entity_id").alias("entity_id"), (F.col("folder") == F.col("dates.new_date")).alias("late"),
        F.explode(texts).alias("value"))
    return named.where("entity_id IS NOT NULL").groupBy("category", "entity_id", ustrip(F.col("value")).alias("value")).agg(
        F.bool_or(~F.col("late")).alias("before"), F.bool_or("late").alias("after"))


def screening_delta(parties: DataFrame, names: DataFrame) -> DataFrame:
    """(object_key, category, entity_id, change, edits, matched_name): matches that a new snapshot brings or ends.

    ``parties``: object_key, name. ``names``: see ``snapshot_names``. A match, as in ``screen_names``, is
    'new' if none of the entity's earlier names matched the party and 'lost' if none of its present ones
    does. Only entities whose names differ are compared at all.
    """
    own = _party_names(parties)
    differing = names.where("before <> after").select("category", "entity_id").distinct()
    listed = names.join(differing, ["category", "entity_id"], "left_semi")
    listed = stage(listed.withColumn("name", plain_name(F.col("value"))).where("name <> ''"), "changed-names")
    pairs = near_names(own, listed).withColumnsRenamed({"name": "party_name", "other": "name"})
    matches = pairs.join(listed, "name").groupBy("party_name", "category", "entity_id").agg(
        F.bool_or("before").alias("before"), F.bool_or("after").alias("after"), F.min(F.struct("edits", "value")).alias("best"))
    changed = matches.where("before <> after").withColumnRenamed("party_name", "name")
    return own.join(changed, "name").select(
        "object_key", "category", "entity_id", F.when(F.col("after"), "new").otherwise("lost").alias("change"),
        F.col("best.edits").cast("int").alias("edits"), F.col("best.value").alias("matched_name"))
