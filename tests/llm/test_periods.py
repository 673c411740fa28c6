"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

from watchlake.llm.periods import collapse_runs, with_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                runs.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_match_brute_force():
    rng = random.Random(1)
    texts = []
    for i in range(1500):
        words = rng.choices("ab" if i % 3 else "abc", k=rng.choice([0, 1, 5, 6, 7, 20, 60]))
        again = rng.choices("abc", k=rng.randint(1, 6)) * rng.randint(3, 8)
        texts.append(words[:len(words) // 2] + again[:len(again) - i % 3] + words[len(words) // 2:])
    runs, collapsed = collapse_runs([" ".join(words).encode() for words in texts])
    for words, found, text in zip(texts, runs, collapsed):
        want = all_runs(words)
        assert [(run["start"], run["length"], run["period"]) for run in found] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert text.decode().split() == [word for i, word in enumerate(words) if i not in gone]


def test_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", None), (4, "word " * 20_000, "x"), (4, "é é é é é é é é é é", "x"), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((r["doc_id"] or 0, r["collapsed"], [tuple(run) for run in r["runs"]]) for r in with_runs(docs).collect())
    assert got == [(0, "a b", []), (1, "", []), (2, "", []), (3, "", []), (4, "word", [(0, 20_000, 1)]),
                   (4, "é é é é é", [(3, 6, 1)])]
    assert with_runs(docs.limit(0)).count() == 0
