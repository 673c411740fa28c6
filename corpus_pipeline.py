"""A training corpus from raw documents: classify, deduplicate, decontaminate and mix.

Every stage is a function of (spark, docs, folder): ``docs`` is what the stage before has kept,
``folder`` holds the other tables. ``run`` applies all of them to the documents table and writes
each result below the session's checkpoint folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.common import spare_name
from watchlake.llm.exact import newer_half, without_copies
from watchlake.llm.leaks import drop_leaks
from watchlake.llm.mixing import mix
from watchlake.llm.quality import THRESHOLD, learn_quality, with_scores
from watchlake.llm.simhash import without_near_duplicates
from watchlake.session import stage
from watchlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    score = spare_name(docs, "_score")
    return with_scores(docs, model, name=score).where(F.col(score) >= THRESHOLD).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the newest."""
    return without_copies(docs, newer_half(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the oldest."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often it takes them.

    A column of that name in ``docs`` is replaced.
    """
    own = spare_name(docs, "_id")
    taken = mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias(own)).agg(F.max("copies").alias("copies"))
    return docs.drop("copies").join(taken.hint("merge"), F.col("doc_id").eqNullSafe(F.col(own))).drop(own)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
