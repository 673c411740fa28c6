"""Selecting and describing datasets of the catalog.

The catalog holds a few hundred rows whatever the feed volume, so ranking windows
here run over a bounded input; per-dataset choices use array expressions on the
row itself and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchlake.sources.catalog import catalog_scan

# Resource names of the two feed formats, in order of preference.
CSV_RESOURCE = "targets.simple.csv"
JSON_RESOURCE = "entities.ftm.json"

# Keyword classes of datasets: label and the substrings that select it, first match wins.
DATASET_CLASSES = (
    ("sanctions", ("sanction",)),
    ("pep", ("pep",)),
    ("crime", ("crime", "criminal", "terror")),
    ("debarment", ("debarment",)),
    ("wanted", ("wanted",)),
)
OTHER_CLASS = "other"

# Extra publishing category requested by default besides those of the category map.
EXTRA_DEFAULT_CATEGORY = "maritime"


def source_datasets(index: DataFrame, min_entities: int = 0,
                    max_entities: int | None = 100000) -> DataFrame:
    """Source datasets of manageable size (any size without ``max_entities``) that have targets."""
    cat = catalog_scan(index)
    small = F.lit(True) if max_entities is None else F.col("entity_count") < max_entities
    return (cat.where((F.col("type") == "source")
                      & (F.col("entity_count") > min_entities) & small
                      & (F.col("target_count") > 0))
            .select("pos", "name", "entity_count", "target_count"))


def _ranked(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """First k rows by order (a top-k), with a 1-based rank over the kept rows."""
    kept = df.orderBy(*order)
    if k is not None:
        kept = kept.limit(k)
    return kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_datasets(index: DataFrame, k: int | None = 50, max_datasets: int = 0,
                 min_entities: int = 0, max_entities: int | None = 100000) -> DataFrame:
    """The k largest selected source datasets by target count (all without ``k``), ties in index order."""
    cut = min(k or max_datasets, max_datasets) if max_datasets and max_datasets > 0 else k
    ranked = _ranked(source_datasets(index, min_entities, max_entities),
                     [F.desc("target_count"), F.asc("pos")], cut)
    return ranked.select(F.col("rank").cast("int"), "pos", "name", "target_count")


def skipped_datasets(index: DataFrame, selection: DataFrame) -> DataFrame:
    """Source datasets with targets that the limits of ``selection`` leave out."""
    return source_datasets(index, 0, None).join(selection.select("name"), "name", "left_anti").select(
        "pos", "name", "entity_count", "target_count")


def _names_frame(spark: SparkSession, names) -> DataFrame:
    if isinstance(names, DataFrame):
        return names.select(F.col(names.columns[0]).alias("name"))
    names = list(names)
    if not names:
        raise ValueError("the list of dataset names is empty")
    return spark.createDataFrame([(n,) for n in names], "name string")


def named_datasets(index: DataFrame, names) -> DataFrame:
    """Catalog rows whose names are listed, in index order; unknown names are ignored.

    ``names`` is a list of names or a one-column DataFrame of names.
    """
    wanted = _names_frame(index.sparkSession, names).distinct()
    kept = index.join(wanted, "name", "left_semi").select("pos", "name")
    return (kept.withColumn("rank", F.row_number().over(Window.orderBy("pos")).cast("int"))
            .select("rank", "pos", "name"))


def default_names(category_map: DataFrame) -> DataFrame:
    """Default dataset names: every dataset named by the category map."""
    return category_map.select(F.col("dataset").alias("name")).distinct()


def default_categories(category_map: DataFrame) -> DataFrame:
    extra = category_map.sparkSession.createDataFrame([(EXTRA_DEFAULT_CATEGORY,)],
                                                      "category string")
    return category_map.select("category").union(extra).distinct()


def category_datasets(index: DataFrame, category_map: DataFrame,
                      categories: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Expand categories to catalog datasets; a non-category name stands for itself."""
    spark = index.sparkSession
    if categories is None:
        requested = default_categories(category_map)
    elif isinstance(categories, DataFrame):
        requested = categories.select(F.col(categories.columns[0]).alias("category"))
    else:
        requested = spark.createDataFrame([(c,) for c in categories], "category string")
    requested = requested.distinct()
    expanded = (requested.join(category_map, "category", "left")
                .select("category", F.coalesce(F.col("dataset"), F.col("category")).alias("dataset")))
    found = expanded.join(index.select(F.col("name").alias("dataset"), "pos"), "dataset")
    return found.select("category", "dataset", "pos").distinct()


def chosen_resource_expr() -> tuple[Column, Column]:
    """(format, chosen entry) for a catalog row: last simple CSV, else last nested JSON."""
    res = F.coalesce(F.col("resources"), F.array())
    csvs = F.filter(res, lambda r: r["name"] == CSV_RESOURCE)
    jsons = F.filter(res, lambda r: r["name"] == JSON_RESOURCE)
    fmt = (F.when(F.size(csvs) > 0, F.lit("csv"))
           .when(F.size(jsons) > 0, F.lit("json")))
    entry = F.when(F.size(csvs) > 0, F.try_element_at(csvs, F.lit(-1))).when(
        F.size(jsons) > 0, F.try_element_at(jsons, F.lit(-1)))
    return fmt, entry


def choose_resource(index: DataFrame) -> DataFrame:
    """Each dataset's feed: the last simple-CSV entry if any, else the last nested-JSON one."""
    fmt, entry = chosen_resource_expr()
    return (index.select("pos", "name", fmt.alias("format"), entry["url"].alias("url"))
            .where(F.col("format").isNotNull()))


def class_label(name: Column, title: Column, tags: Column) -> Column:
    """Keyword class of a dataset from its lower-cased name, title and tags."""
    texts = F.concat(F.array(F.lower(name), F.lower(F.coalesce(title, F.lit("")))),
                     F.transform(F.coalesce(tags, F.array().cast("array<string>")), F.lower))
    label = None
    for cls, words in DATASET_CLASSES:
        hit = F.exists(texts, _matcher(words))
        label = F.when(hit, F.lit(cls)) if label is None else label.when(hit, F.lit(cls))
    return label.otherwise(F.lit(OTHER_CLASS))


def _matcher(words):
    def contains_any(text: Column) -> Column:
        cond = None
        for w in words:
            c = F.coalesce(text.contains(w), F.lit(False))
            cond = c if cond is None else (cond | c)
        return cond
    return contains_any


def classify_datasets(index: DataFrame) -> DataFrame:
    """Keyword class label for every catalog row."""
    return index.select("pos", "name",
                        class_label(F.col("name"), F.col("title"), F.col("tags")).alias("label"))


def smallest_datasets(index: DataFrame, k: int = 10) -> DataFrame:
    """The k smallest source datasets with targets, for trial extractions."""
    cat = catalog_scan(index)
    cands = cat.where((F.col("type") == "source") & (F.col("target_count") > 0)
                      & (F.col("target_count") < 1000) & (F.col("entity_count") < 5000))
    ranked = _ranked(cands, [F.asc("target_count"), F.asc("pos")], k)
    names = F.transform(F.coalesce(F.col("resources"), F.array()), lambda r: r["name"])
    return ranked.select(
        F.col("rank").cast("int"), "name", "title", "entity_count", "target_count",
        F.array_join(F.coalesce(F.col("tags"), F.array().cast("array<string>")), ", ").alias("tags"),
        F.array_join(names, ", ").alias("resources"))


def top_datasets_per_class(index: DataFrame, k: int = 5) -> DataFrame:
    """Per keyword class: its dataset count and its k largest datasets by target count."""
    cat = catalog_scan(index).withColumn(
        "label", class_label(F.col("name"), F.col("title"), F.col("tags")))
    by_label = Window.partitionBy("label")
    ordered = by_label.orderBy(F.desc("target_count"), F.asc("pos"))
    ranked = (cat.withColumn("datasets", F.count(F.lit(1)).over(by_label))
              .withColumn("rank", F.row_number().over(ordered)))
    return (ranked.where(F.col("rank") <= k)
            .select("label", F.col("datasets").cast("bigint"), F.col("rank").cast("int"),
                    "name", "target_count", "entity_count"))


def _duck_label() -> str:
    arms = []
    for cls, words in DATASET_CLASSES:
        conds = " OR ".join(f"contains(t, '{w}')" for w in words)
        arms.append(f"WHEN len(list_filter(texts, lambda t: {conds})) > 0 THEN '{cls}'")
    return "CASE " + " ".join(arms) + f" ELSE '{OTHER_CLASS}' END"


_DUCK_TEXTS = ("list_concat([lower(name), lower(coalesce(title, ''))], "
               "list_transform(coalesce(tags, []::VARCHAR[]), lambda x: lower(x))) AS texts")

# Reference SQL (DuckDB) for the catalog operators, over views of the input tables.
SOURCE_DATASETS_SQL = """
SELECT pos, name, coalesce(entity_count, 0) AS entity_count, coalesce(target_count, 0) AS target_count
FROM datasets_index
WHERE type = 'source' AND coalesce(entity_count, 0) > 0 AND coalesce(entity_count, 0) < 100000
  AND coalesce(target_count, 0) > 0
"""

TOP_DATASETS_SQL = f"""
SELECT row_number() OVER (ORDER BY target_count DESC, pos) AS rank, pos, name, target_count
FROM ({SOURCE_DATASETS_SQL}) s
ORDER BY target_count DESC, pos LIMIT 50
"""

NAMED_DATASETS_SQL = """
SELECT row_number() OVER (ORDER BY pos) AS rank, pos, name FROM datasets_index
WHERE name IN (SELECT dataset FROM category_map)
"""

CATEGORY_DATASETS_SQL = """
WITH req AS (SELECT DISTINCT category FROM category_map UNION SELECT 'maritime'),
exp AS (SELECT r.category, coalesce(m.dataset, r.category) AS dataset
        FROM req r LEFT JOIN category_map m ON m.category = r.category)
SELECT DISTINCT e.category, e.dataset, d.pos FROM exp e JOIN datasets_index d ON d.name = e.dataset
"""

CHOOSE_RESOURCE_SQL = f"""
WITH r AS (
  SELECT pos, name,
    list_filter(coalesce(resources, []), lambda x: x.name = '{CSV_RESOURCE}') AS csvs,
    list_filter(coalesce(resources, []), lambda x: x.name = '{JSON_RESOURCE}') AS jsons
  FROM datasets_index)
SELECT pos, name, CASE WHEN len(csvs) > 0 THEN 'csv' ELSE 'json' END AS format,
       CASE WHEN len(csvs) > 0 THEN csvs[-1].url ELSE jsons[-1].url END AS url
FROM r WHERE len(csvs) > 0 OR len(jsons) > 0
"""

CLASSIFY_DATASETS_SQL = f"""
SELECT pos, name, {_duck_label()} AS label
FROM (SELECT pos, name, {_DUCK_TEXTS} FROM datasets_index)
"""

SMALLEST_DATASETS_SQL = """
SELECT row_number() OVER (ORDER BY tc, pos) AS rank, name, title, ec AS entity_count,
       tc AS target_count, array_to_string(coalesce(tags, []), ', ') AS tags,
       array_to_string(list_transform(coalesce(resources, []), lambda x: x.name), ', ') AS resources
FROM (SELECT *, coalesce(entity_count, 0) AS ec, coalesce(target_count, 0) AS tc FROM datasets_index)
WHERE type = 'source' AND tc > 0 AND tc < 1000 AND ec < 5000
ORDER BY tc, pos LIMIT 10
"""

TOP_DATASETS_PER_CLASS_SQL = f"""
WITH c AS (
  SELECT pos, name, coalesce(entity_count, 0) AS entity_count,
         coalesce(target_count, 0) AS target_count, {_duck_label()} AS label
  FROM (SELECT *, {_DUCK_TEXTS} FROM datasets_index)),
r AS (SELECT *, count(*) OVER (PARTITION BY label) AS datasets,
             row_number() OVER (PARTITION BY label ORDER BY target_count DESC, pos) AS rank FROM c)
SELECT label, datasets, rank, name, target_count, entity_count FROM r WHERE rank <= 5
"""
