"""What changed over time: listed periods of the statement feed, and differences between snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchlake.functions.text import duck_whitespace, ustrip
from watchlake.operators.inference import SYSTEM_COLUMNS
from watchlake.session import stage
from watchlake.sources.statements import has_entity_id

# Statement ids are compared in blocks, so that an entity with very many statements is spread over tasks.
BLOCK_IDS = 100_000
# A field that differs in every snapshot and says nothing about the entity.
UNCOMPARED = "last_updated"


def join_periods(periods: DataFrame, *by: str, **totals: Column) -> DataFrame:
    """Join periods that overlap or share an instant, within each group of ``by``; ``totals`` are
    aggregates over the periods that become one."""
    order = Window.partitionBy(*by).orderBy("first_seen", "last_seen", "stmt_id")
    reached = F.max("last_seen").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first_seen") > reached, F.lit(True)).cast("bigint")
    number = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return periods.withColumn("opens", opens).withColumn("range", number).groupBy(*by, "range").agg(
        F.min("stmt_id").alias("stmt_id"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), *[total.alias(name) for name, total in totals.items()]).drop("range")


def _late(statements: DataFrame) -> DataFrame:
    """Statements first seen before all earlier ones (smaller stmt_id) of their entity."""
    blocked = statements.withColumn("block", F.floor(F.col("stmt_id") / BLOCK_IDS))
    blocks = blocked.groupBy("entity_id", "block").agg(F.min("first_seen").alias("start"))
    before = Window.partitionBy("entity_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("entity_id", "block", F.min("start").over(before).alias("start"))
    within = Window.partitionBy("entity_id", "block").orderBy("stmt_id").rowsBetween(Window.unboundedPreceding, -1)
    known = F.least("start", F.min("first_seen").over(within))
    return blocked.join(blocks, ["entity_id", "block"]).withColumn("known", known).where(
        "first_seen < known").select(*statements.columns)


def statement_history(statements: DataFrame) -> DataFrame:
    """Each entity's listed time ranges, and its late and reversed statements.

    Kind ``range`` is a maximal period covered by statements. Kind ``reversed`` is a statement
    last seen before it was first seen; it shapes no range. Kind ``late`` is a statement that
    moves its entity's known start back. Copies of a statement count once; statements without
    an entity or without a time are left out. Periods first join within each day, so that an
    entity with very many statements is spread over tasks.
    """
    own = (statements.where(has_entity_id(statements) & F.col("first_seen").isNotNull() & F.col("last_seen").isNotNull())
           .select("entity_id", "stmt_id", "first_seen", "last_seen").dropDuplicates(["stmt_id"])
           .withColumn("statements", F.lit(1).cast("bigint")))
    forward = own.where("last_seen >= first_seen")
    count = F.sum("statements")
    daily = join_periods(forward.withColumn("day", F.to_date("first_seen")), "entity_id", "day", statements=count)
    kinds = {"range": join_periods(daily, "entity_id", statements=count), "reversed": own.where("last_seen < first_seen"),
             "late": _late(forward)}
    frames = [df.select("entity_id", F.lit(kind).alias("kind"), "stmt_id", "first_seen", "last_seen", "statements")
              for kind, df in kinds.items()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def listing_trends(statements: DataFrame, prop: str = "program") -> DataFrame:
    """(value, month, listed, added, removed): entities listed under each value of ``prop``, by month.

    An entity is listed in every month that one of its statements with the value touches, from first_seen
    to last_seen. Months run without a gap over all statements that count, for each value. Statements
    without an entity, a value or a time, or with reversed times, do not count.

    Only the ends of unbroken rows of months are counted and then summed up over time, so the work does
    not grow with the months that a listing lasts.
    """
    number = lambda time: F.year(time) * 12 + F.month(time) - 1
    counted = statements.where(has_entity_id(statements) & (F.col("prop") == prop)).select(
        ustrip(F.col("value")).alias("value"), "entity_id", number("first_seen").alias("low"), number("last_seen").alias("high"),
        (F.col("last_seen") >= F.col("first_seen")).alias("forward")).where("value <> '' AND forward")
    # An entity's distinct spans are few, however many statements it has.
    spans = counted.select("value", "entity_id", "low", "high").distinct()
    order = Window.partitionBy("value", "entity_id").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("low") > reached + 1, F.lit(True)).cast("int")
    spans = spans.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order)).groupBy("value", "entity_id", "run").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    change = lambda month, added: F.struct(F.expr(month).alias("number"), F.lit(added).alias("added"), F.lit(1 - added).alias("removed"))
    changes = spans.select("value", F.inline(F.array(change("low", 1), change("high + 1", 0)))).groupBy("value", "number").agg(
        F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    ends = counted.agg(F.min("low").alias("first"), F.max("high").alias("last")).where("first IS NOT NULL")
    grid = counted.select("value").distinct().join(F.broadcast(ends)).select("value", F.explode(F.sequence("first", "last")).alias("number"))
    total = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy("value").orderBy("number"))
    months = grid.join(changes, ["value", "number"], "left").fillna(0, ["added", "removed"]).withColumn("listed", total)
    return months.select("value", F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1)).alias("month"),
                         "listed", "added", "removed")


def snapshot_pairs(headers: DataFrame) -> DataFrame:
    """(category, old_date, new_date) of successive snapshots, from (category, folder, columns) of their files.

    Snapshots without an entity_id column are passed over.
    """
    dates = headers.where(F.array_contains("columns", "entity_id")).select("category", "folder").distinct()
    before = F.lag("folder").over(Window.partitionBy("category").orderBy("folder"))
    return dates.select("category", before.alias("old_date"), F.col("folder").alias("new_date")).where(
        "old_date IS NOT NULL")


def entity_changes(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Differences between the two snapshots of each row of ``pairs`` (category, old_date, new_date).

    ``records``: category, folder, columns, values. Records that share an entity_id are pooled:
    a field holds all their distinct values. An entity in only one snapshot gives one row,
    'added' or 'removed'; else each field whose values differ gives one, 'renamed' for name and
    'changed' for others. Records without an entity_id are ignored.
    """
    entity = F.element_at("values", F.nullif(F.array_position("columns", F.lit("entity_id")), F.lit(0)).cast("int"))
    cells = (records.select("category", "folder", entity.alias("entity_id"), F.arrays_zip("columns", "values").alias("cells"))
             .where("entity_id IS NOT NULL").select("category", "folder", "entity_id", F.inline("cells"))
             .where(F.col("values").isNotNull() & (F.col("columns") != UNCOMPARED)))
    fields = cells.groupBy("category", "folder", "entity_id", F.col("columns").alias("field")).agg(
        F.sort_array(F.collect_set("values")).alias("held"))
    entities = fields.groupBy("category", "folder", "entity_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "held"))).alias("fields"))

    def side(date: str) -> DataFrame:
        dated = entities.withColumnsRenamed({"folder": date, "fields": f"{date}_fields"})
        return dated.join(F.broadcast(pairs), ["category", date])

    keys = ["category", "old_date", "new_date", "entity_id"]
    old, new = F.col("old_date_fields"), F.col("new_date_fields")
    none = F.array().cast("array<string>")
    held = lambda side, name: F.coalesce(F.try_element_at(side, name), none)
    names = F.when(old.isNull() | new.isNull(), F.array(F.lit("entity_id"))).otherwise(
        F.array_union(F.map_keys(old), F.map_keys(new)))
    change = (F.when(old.isNull(), "added").when(new.isNull(), "removed")
              .when(F.col("field") == "name", "renamed").otherwise("changed"))
    both = side("old_date").join(side("new_date"), keys, "full")
    return (both.select("*", F.explode(names).alias("field"))
            .select(*keys, "field", change.alias("change"), held(old, F.col("field")).alias("old_values"),
                    held(new, F.col("field")).alias("new_values"))
            .where("old_values <> new_values"))


def row_differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key_value, change, column, value, rows_before, rows_after): what tells two states of a table apart.

    Rows that both states have are set aside, copy for copy; surrogate keys and audit times do not count.
    Each key with rows left gives one row, with their numbers: 'removed' or 'added' if only one state
    has any, else 'changed'. A changed key also gives a row 'value' for every value of a column that its
    rows left have in one state only. Rows without a key are not paired, only removed or added. A column
    that one state lacks is NULL there, and all values are compared as text.
    """
    columns = [c for c in dict.fromkeys([*old.columns, *new.columns]) if c not in SYSTEM_COLUMNS]

    def side(rows: DataFrame, before: int) -> DataFrame:
        cells = {c: F.col(f"`{c}`").cast("string") if c in rows.columns else F.lit(None).cast("string") for c in columns}
        return rows.select(cells[key].alias("key_value"), F.array(*cells.values()).alias("cells"),
                           F.lit(before).alias("before"), F.lit(1 - before).alias("after"))

    more = F.sum("before") - F.sum("after")
    left = side(old, 1).union(side(new, 0)).groupBy("key_value", "cells").agg(more.alias("more")).where("more <> 0")
    left = stage(left.select("key_value", "cells", F.greatest("more", F.lit(0)).alias("rows_before"),
                             F.greatest(-F.col("more"), F.lit(0)).alias("rows_after")), "row-differences")
    counts = [F.sum(c).alias(c) for c in ("rows_before", "rows_after")]
    keys = left.groupBy("key_value").agg(*counts)
    paired = F.col("key_value").isNotNull() & (F.col("rows_before") > 0) & (F.col("rows_after") > 0)
    none = F.lit(0).cast("bigint")
    entry = lambda change, before, after: F.struct(
        F.lit(change).alias("change"), F.lit(None).cast("string").alias("column"), F.lit(None).cast("string").alias("value"),
        before.alias("rows_before"), after.alias("rows_after"))
    before, after = F.col("rows_before"), F.col("rows_after")
    whole = keys.select("key_value", F.inline(F.when(paired, F.array(entry("changed", before, after))).otherwise(
        F.array(entry("removed", before, none), entry("added", none, after))))).where("rows_before + rows_after > 0")
    names = F.array(*[F.lit(c) for c in columns])
    values = left.join(keys.where(paired).select("key_value"), "key_value", "left_semi").select(
        "key_value", "rows_before", "rows_after", F.posexplode("cells").alias("pos", "value"))
    values = values.groupBy("key_value", "pos", "value").agg(*counts).where("rows_before = 0 OR rows_after = 0")
    return whole.union(values.select("key_value", F.lit("value"), F.element_at(names, F.col("pos") + 1), "value",
                                     "rows_before", "rows_after"))


# DuckDB statement of statement_history over a feed registered as statements.
STATEMENT_HISTORY_SQL = """
WITH own AS (
  SELECT DISTINCT entity_id, stmt_id, first_seen, last_seen FROM statements WHERE entity_id <> ''
), forward AS (
  SELECT *, max(last_seen) OVER (PARTITION BY entity_id ORDER BY first_seen, stmt_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached,
         min(first_seen) OVER (PARTITION BY entity_id ORDER BY stmt_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM own WHERE last_seen >= first_seen
), numbered AS (
  SELECT *, sum(CASE WHEN first_seen <= reached THEN 0 ELSE 1 END)
            OVER (PARTITION BY entity_id ORDER BY first_seen, stmt_id) AS part
  FROM forward
)
SELECT entity_id, 'range' AS kind, min(stmt_id) AS stmt_id, min(first_seen) AS first_seen,
       max(last_seen) AS last_seen, count(*) AS statements
FROM numbered GROUP BY entity_id, part
UNION ALL SELECT entity_id, 'reversed', stmt_id, first_seen, last_seen, 1 FROM own WHERE last_seen < first_seen
UNION ALL SELECT entity_id, 'late', stmt_id, first_seen, last_seen, 1 FROM forward WHERE first_seen < known
"""

# DuckDB statement of listing_trends over a feed registered as statements.
LISTING_TRENDS_SQL = f"""
WITH counted AS (
  SELECT trim(value, {duck_whitespace()}) AS value, entity_id, date_trunc('month', first_seen)::DATE AS low,
         date_trunc('month', last_seen)::DATE AS high
  FROM statements WHERE prop = 'program' AND entity_id <> '' AND last_seen >= first_seen AND trim(value, {duck_whitespace()}) <> ''
), months AS (
  SELECT unnest(generate_series((SELECT min(low) FROM counted), (SELECT max(high) FROM counted), INTERVAL 1 MONTH))::DATE AS month
), listed AS (
  SELECT DISTINCT value, entity_id, month FROM counted JOIN months ON month BETWEEN low AND high
), changes AS (
  SELECT value, month, 1 AS listed, NOT EXISTS (FROM listed b WHERE b.value = a.value AND b.entity_id = a.entity_id
         AND b.month = a.month - INTERVAL 1 MONTH) AS added, false AS removed FROM listed a
  UNION ALL
  SELECT value, (month + INTERVAL 1 MONTH)::DATE, 0, false, true FROM listed a WHERE NOT EXISTS (
         FROM listed b WHERE b.value = a.value AND b.entity_id = a.entity_id AND b.month = a.month + INTERVAL 1 MONTH)
)
SELECT value, month, coalesce(sum(listed), 0)::BIGINT AS listed, count(*) FILTER (WHERE added) AS added,
       count(*) FILTER (WHERE removed) AS removed
FROM (SELECT DISTINCT value FROM counted) CROSS JOIN months LEFT JOIN changes USING (value, month) GROUP BY ALL
"""
