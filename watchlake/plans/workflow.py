"""From the catalog's feeds to one typed table, in one job."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.functions.ranking import with_global_rank
from watchlake.operators import entities as ent
from watchlake.operators import inference as inf
from watchlake.operators import loading as ld
from watchlake.plans import loads
from watchlake.plans import versions as ver
from watchlake.session import stage


@dataclass
class TableExtraction:
    """The table's new version; its rows with ``seq``, their place in extraction order; the (column,
    type) list; and what became of each dataset's records."""
    version: ver.Version
    rows: DataFrame
    schema: list[tuple[str, str]]
    datasets: DataFrame

    def cells(self) -> DataFrame:
        """(seq, column, type, value) of every cell that is not NULL, values as text."""
        entries = F.array(*[F.struct(F.lit(name).alias("column"), F.lit(type_name).alias("type"),
                                     inf.render(F.col(name), type_name).alias("value")) for name, type_name in self.schema])
        return self.rows.select("seq", F.inline(entries)).where("value IS NOT NULL")


def _table_columns(spark: SparkSession, records: DataFrame) -> list[tuple[str, str]]:
    """(field, table column) in column order."""
    fields = [row["field"] for row in ent.column_order(records).orderBy("position").collect()]
    names = inf.sanitized_header(F.array(*[F.lit(field) for field in fields]).cast("array<string>"))
    return list(zip(fields, spark.range(1).select(names.alias("names")).first()["names"]))


def extract_to_table(spark: SparkSession, files: DataFrame, lines: DataFrame, index: DataFrame, root: str, table: str,
                     aliases: dict[str, str] | None = None, types: dict[str, str] | None = None,
                     budget: int = ld.DEFAULT_ERROR_BUDGET, load_time: dt.datetime | None = None) -> TableExtraction:
    """Extract the chosen feed of every indexed dataset and store all named entities as one typed table.

    ``aliases`` adds header spellings of flat feeds (by slug) and the columns they name. A column's type
    rests on all its values, unless ``types`` sets it. A record with a value that does not fit is set
    aside; a dataset with more than ``budget`` of them stores nothing and is reported as failed, and the
    others go on. The table is replaced by a new version.
    """
    load_time = load_time or dt.datetime.now().replace(microsecond=0)
    run_id = uuid.uuid4().hex
    found = stage(ent.union_records(files, lines, index, aliases=aliases), "entity-records")
    columns = _table_columns(spark, found)
    place = F.create_map(*[F.lit(x) for pair in columns for x in pair]) if columns else F.create_map().cast("map<string,string>")
    ranked = with_global_rank(found, ent.record_order(), "record_no")
    records = stage(ranked.select(
        F.col("pos").cast("bigint").alias("file_id"), "dataset", "record_no", F.lit(table).alias("table_name"), F.lit(1).cast("bigint").alias("load_rank"),
        F.transform("entries", lambda e: F.try_element_at(place, e["field"])).alias("columns"),
        F.transform("entries", lambda e: inf.normalize_value(e["value"])).alias("values")), "table-records")

    values = records.select(F.inline(F.arrays_zip(F.col("columns").alias("column"), F.col("values").alias("value")))).where("value IS NOT NULL")
    votes = inf.class_counts(values, ("column",)).select("column", inf.vote(
        *map(F.col, ("total", "integers", "large", "decimals", "booleans", "texts"))).alias("type"))
    voted = dict(votes.collect()) | (types or {})
    schema = [(name, voted.get(name, "TEXT")) for _, name in columns]

    fitted = ld.fit_tables(records, {table: schema}, {table: None})
    planned, over, counts = ld.plan_outcomes(fitted, None, incremental=False, budget=budget)
    datasets = index.select(F.col("pos").cast("bigint").alias("file_id"), F.col("name").alias("dataset"), F.lit(table).alias("table_name"))
    plan = loads.LoadPlan(datasets, records, planned, counts, over, {table: schema}, budget)
    before = ver.get_version(spark, root, table)
    base = before.next_key - 1 if before else 0
    struct = loads.stored_struct(schema)
    loads.write_quarantine(plan, root, run_id)
    parts = loads.write_rows(plan, root, {table: struct}, {count["file_id"]: base for count in counts}, load_time)
    last = base + sum(count["rows_read"] for count in counts)
    version = ver.commit(spark, root, before, ver.Version(table, 0, "extract", struct.json(), parts[table], last + 1, run_id=run_id))
    rows = ver.read_version(spark, root, version).withColumn("seq", F.col("object_key") - base)
    return TableExtraction(version, rows, schema, _dataset_report(datasets, counts, budget))


def _dataset_report(datasets: DataFrame, counts: list[dict], budget: int) -> DataFrame:
    """Per indexed dataset: records stored and rejected, and 'failed' with the reason if none is stored."""
    told = datasets.sparkSession.createDataFrame(
        [(c["file_id"], c["inserted"], c["rejected"], c["over_budget"]) for c in counts],
        "file_id bigint, stored bigint, rejected bigint, over_budget boolean")
    error = (F.when(F.col("over_budget"), F.lit(f"more than {budget} records with values that do not fit their column"))
             .when(F.coalesce("stored", F.lit(0)) == 0, F.lit("no record of a named entity")))
    return datasets.join(told, "file_id", "left").select(
        "dataset", F.coalesce("stored", F.lit(0)).alias("stored"), F.coalesce("rejected", F.lit(0)).alias("rejected"),
        F.when(error.isNull(), "success").otherwise("failed").alias("status"), error.alias("error"))
