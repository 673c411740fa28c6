"""The corpus pipeline on small made-up tables with repeated keys, repeated rows and NULLs."""

from __future__ import annotations

import pytest

import corpus_pipeline
from watchlake.llm import exact, mixing, simhash
from watchlake.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars int, copies string"
ITEM = "which of the seven bridges across the northern river was built before the old harbour wall"
GOOD = ["the committee published its annual report on river transport and harbour safety",
        "engineers measured how the bridge moves when heavy trains cross it in winter",
        "a short history of glass making in the valley and of the families who worked there",
        "the library keeps maps of every coast that the expedition visited over ten years"]


@pytest.fixture(scope="module")
def shared_keys(spark):
    """Key 4 has two different texts; the row of key 5 is there three times; two rows have no key."""
    rows = [(1, "alpha beta gamma delta"), (4, "ALPHA beta gamma delta"), (4, "a text of its own kind"), (5, "five words stand right here"),
            (5, "five words stand right here"), (5, "five words stand right here"), (None, "Five words stand right here"),
            (None, "nobody else says this at all")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_one_row_of_equal_texts_stays(shared_keys):
    left = sorted((r["doc_id"] or 0, r["text"]) for r in exact.without_copies(shared_keys, "id >= 4").collect())
    assert left == [(0, "nobody else says this at all"), (4, "ALPHA beta gamma delta"), (4, "a text of its own kind"),
                    (5, "five words stand right here")]


def test_no_group_of_near_duplicates_is_lost(shared_keys):
    left = {(r["doc_id"], r["text"]) for r in simhash.without_near_duplicates(shared_keys).collect()}
    assert (1, "alpha beta gamma delta") in left and (4, "a text of its own kind") in left
    assert (5, "five words stand right here") in left and (None, "nobody else says this at all") in left


def test_a_single_source_is_taken_once(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('w ', 1 + int(id % 9)) AS text", "'only' AS source")
    rows = mixing.mix(docs).collect()
    assert sum(r["size"] * r["copies"] for r in rows) == rows[0]["target"] == rows[0]["source_size"]


def test_pipeline_keeps_clean_documents(spark):
    good = [(i, f"{GOOD[i % 4]} {GOOD[(i // 4) % 4]} number{i} chapter{i * 7} volume{i * 13} page{i * 31}", 1) for i in range(60)]
    bad = [(i, "click here buy now !!! $$$ " * (1 + i % 7) + f"win{i}", 0) for i in range(100, 160)]
    rows = [(i, text, "en", "ab"[i % 2], len(text), "x") for i, text, _ in good + bad]
    rows += [(200, good[0][1].upper(), "en", "a", 1, None), (201, f"{good[5][1]} {ITEM}", None, None, None, None),
             (202, None, None, None, None, None), (203, "", "en", "a", 0, "x"), (None, good[6][1], "en", "a", 1, "x")]
    folder = fresh_dir(spark, "pipeline-tables")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, _, q in good + bad], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert {i for i, *_ in good} <= {r["doc_id"] for r in kept.collect()} <= {i for i, *_ in good} | {200, 201, 202, 203, None}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in clean.collect()} == {201}
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == docs.columns
    ids = [r["doc_id"] for r in mixed.collect()]
    assert len(ids) == len(set(ids)) and not set(ids) & ({201, None} | {i for i, *_ in bad})


def test_stages_keep_columns_that_are_named_like_their_own(spark):
    names = ["_id", "_score", "_leaks", "_row", "_digest", "_gone", "_source", "size", "place", "component_id", "keep", "row", "id", "score"]
    folder = fresh_dir(spark, "named-tables")
    spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, f"{GOOD[i % 4]} and number{i} of {i * 7} things", "s", *(f"{name}{i}" for name in names)) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, folder).collect()
        assert left, name
        assert all(row[column] == f"{column}{row['doc_id']}" for row in left for column in names), name


def test_pipeline_of_empty_tables(spark):
    folder = fresh_dir(spark, "empty-tables")
    for name, schema in {"documents": DOCS, "labels": "doc_id long, quality int, toxic int",
                         "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
