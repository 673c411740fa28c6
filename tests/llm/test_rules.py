"""Text counts against plain Python, and learnt rules on texts they have not seen."""

from __future__ import annotations

import random
import re
from collections import Counter

from watchlake.llm import rules

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(WORD, text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aé#|\n \t ", weights=[4, 2, 1, 1, 2, 6, 1, 1], k=rng.choice([0, 3, 40, 400]))) for _ in range(300)]
    texts += ["a b c d e a b c d e", "a b c d e", "a a a a a a", "x " * 20_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", rules.F.lit("own"))
    got = {r["doc_id"]: r for r in rules.with_counts(docs).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(texts):
        assert tuple(got[i][name] for name in names) == plain_counts(text or "")
    assert rules.with_counts(docs.limit(0)).count() == 0


def test_rules_hold_for_texts_they_have_not_seen(spark):
    rng = random.Random(2)
    def text(kind: int) -> str:
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 200))]
        return " ".join([words, [w + "***" for w in words], [w.upper() for w in words]][kind])
    rows = [(i, text(kind), int(kind == 0)) for i in range(900) for kind in [rng.choice([0, 0, 1, 2])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    counts = rules.with_counts(docs).checkpoint()
    learnt = rules.learn_rules(counts.drop("quality"), docs.where("doc_id % 3 > 0"))
    assert 1 <= len(learnt) <= 4
    judged = counts.where("doc_id % 3 = 0").select("quality", rules.verdict(learnt).alias("kept")).collect()
    assert sum(bool(r["quality"]) == r["kept"] for r in judged) >= 0.98 * len(judged)


def test_without_both_classes_no_rule_is_learnt(spark):
    docs = spark.createDataFrame([(1, "a", 1), (2, None, None), (None, "b", 0)], "doc_id long, text string, quality int")
    counts = rules.with_counts(docs)
    assert rules.learn_rules(counts.drop("quality"), docs) == []
    assert counts.select(rules.verdict([]).alias("kept")).distinct().collect() == [(True,)]
