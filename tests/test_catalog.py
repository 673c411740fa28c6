"""Catalog selection operators against reference SQL and hand cases."""

from __future__ import annotations

import pytest

from helpers import assert_same_bag, duck_rows
from watchlake.operators import catalog as cat
from watchlake.sources.catalog import CATALOG_SCAN_SQL, catalog_scan
from watchlake.sources.tables import read_table

CASES = [
    ("catalog_scan", lambda i, m: catalog_scan(i), CATALOG_SCAN_SQL),
    ("source_datasets", lambda i, m: cat.source_datasets(i), cat.SOURCE_DATASETS_SQL),
    ("top_datasets", lambda i, m: cat.top_datasets(i), cat.TOP_DATASETS_SQL),
    ("named_datasets", lambda i, m: cat.named_datasets(i, cat.default_names(m)), cat.NAMED_DATASETS_SQL),
    ("category_datasets", lambda i, m: cat.category_datasets(i, m), cat.CATEGORY_DATASETS_SQL),
    ("choose_resource", lambda i, m: cat.choose_resource(i), cat.CHOOSE_RESOURCE_SQL),
    ("classify_datasets", lambda i, m: cat.classify_datasets(i), cat.CLASSIFY_DATASETS_SQL),
    ("smallest_datasets", lambda i, m: cat.smallest_datasets(i), cat.SMALLEST_DATASETS_SQL),
    ("top_datasets_per_class", lambda i, m: cat.top_datasets_per_class(i), cat.TOP_DATASETS_PER_CLASS_SQL),
]


def _plain(v):
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if hasattr(v, "asDict"):
        return tuple(v.asDict().values())
    if isinstance(v, dict):
        return tuple(v.values())
    return v


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, name, build, sql):
    for folder in (sf001, odd):
        idx = read_table(spark, folder, "datasets_index")
        cmap = read_table(spark, folder, "category_map")
        got = [tuple(_plain(v) for v in r) for r in build(idx, cmap).collect()]
        want = [tuple(_plain(v) for v in r) for r in duck_rows(sql, folder, ["datasets_index", "category_map"])]
        assert_same_bag(got, want)


def _index(spark, rows):
    schema = ("name string, pos int, title string, type string, updated_at string, entity_count bigint, "
              "target_count bigint, tags array<string>, resources array<struct<name:string,url:string>>")
    return spark.createDataFrame(rows, schema)


def test_choose_resource_last_entry_and_no_fallback(spark):
    res = [("targets.simple.csv", "u1"), ("entities.ftm.json", "j"), ("targets.simple.csv", None)]
    idx = _index(spark, [("a", 0, None, "source", None, 1, 1, None, res),
                         ("b", 1, None, "source", None, 1, 1, None, [("entities.ftm.json", "j1"), ("entities.ftm.json", "j2")]),
                         ("c", 2, None, "source", None, 1, 1, None, None)])
    got = {r["name"]: (r["format"], r["url"]) for r in cat.choose_resource(idx).collect()}
    assert got == {"a": ("csv", None), "b": ("json", "j2")}


def test_classify_first_label_and_case(spark):
    idx = _index(spark, [("x_PEPS", 0, "Wanted", "source", None, 1, 1, None, None),
                         ("y", 1, None, "source", None, 1, 1, ["Counter-Terrorism"], None),
                         ("z", 2, "Sanction and pep", "source", None, 1, 1, None, None),
                         ("w", 3, None, "source", None, 1, 1, None, None)])
    got = {r["name"]: r["label"] for r in cat.classify_datasets(idx).collect()}
    assert got == {"x_PEPS": "pep", "y": "crime", "z": "sanctions", "w": "other"}


def test_named_datasets_empty_list_is_error(spark, sf001):
    with pytest.raises(ValueError):
        cat.named_datasets(read_table(spark, sf001, "datasets_index"), [])


def test_top_datasets_overall_cut(spark, sf001):
    idx = read_table(spark, sf001, "datasets_index")
    full = cat.top_datasets(idx).collect()
    cut = cat.top_datasets(idx, max_datasets=3).collect()
    assert [tuple(r) for r in cut] == [tuple(r) for r in sorted(full, key=lambda r: r["rank"])[:3]]
