"""Quality rules learnt from labelled documents: an ordered list of readable conditions.

Every text is reduced to counts. Rules that tell poor texts from good ones are then learnt one after
another (sequential covering): a rule grows by the threshold that gains most, is pruned on rows it has
not seen, and takes the texts it covers out of the rows for the next one. The finished list is one SQL
expression over the counts, so applying it costs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.common import append_columns, utf8
from watchlake.llm.ngrams import bounded_sample
from watchlake.llm.words import chunks, number_words, sort_sequences
from watchlake.session import stage
from watchlake.sources.tables import read_table

#: Labelled documents of each class that the rules are learnt from.
SAMPLE = 3000
#: A rule must be right about this share of the texts it covers, and cover this many labelled ones.
PRECISION, COVER = 0.9, 5
#: Words of a window that must occur twice to count as repeated.
WINDOW = 5

SPACE, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
UPPER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
MARKS = b"!\"'(),-./:;?@[\\]^_`{}~"
CONTINUATION = bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
          "n_digits", "n_marks")
#: What the conditions compare, over the counts.
MEASURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
}


def repeated_words(group: list[list[bytes]]) -> np.ndarray:
    """Per text, the words that lie in a window of WINDOW words that the text holds twice or more."""
    numbers, starts = number_words(group)
    half = 1 << ((WINDOW - 1).bit_length() - 1)
    covered = np.zeros(len(numbers) + 1, np.int64)
    for width, places, ranks in sort_sequences(numbers, starts, half):
        if width == half and len(places):
            # Two overlapping halves make a window; its end mark keeps it inside its text.
            keys = ranks[places] * len(numbers) + ranks[places + WINDOW - half]
            _, which, sizes = np.unique(keys, return_inverse=True, return_counts=True)
            twice = places[sizes[which] > 1]
            np.add.at(covered, twice, 1)
            np.add.at(covered, twice + WINDOW, -1)
    inside = np.cumsum(np.append(0, np.cumsum(covered)[:-1] > 0))
    return inside[starts[1:]] - inside[starts[:-1]]


def count_text(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    """All counts of one text but the repeated words."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    held = lambda kind: len(text) - len(text.translate(None, kind))
    return (len(words), len(text.translate(None, SPACE + CONTINUATION)), held(SYMBOLS), len(lines) - len(set(lines)),
            len(lines), held(UPPER), held(DIGITS), held(MARKS))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the COUNTS of each whole text; NULL counts as empty.

    Words are what ASCII white space separates, characters are code points, and only lines with a
    word count. Other columns stay; one that has the name of a count is replaced.
    """
    def compute(texts: pa.Array) -> list[np.ndarray]:
        raw = [t or b"" for t in utf8(texts)]
        rows, repeated = [], []
        for group in chunks(raw):
            repeated.append(repeated_words(group))
            rows += [count_text(raw[len(rows) + i], words) for i, words in enumerate(group)]
        columns = list(np.array(rows, np.int64).reshape(-1, len(COUNTS) - 1).T)
        columns.insert(COUNTS.index("n_repeat_words"), np.concatenate(repeated or [np.empty(0, np.int64)]))
        return columns

    return append_columns(docs, text, ", ".join(f"{name} bigint" for name in COUNTS), compute)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.measure] >= self.threshold) == self.above

    def __str__(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.above else '<'} {self.threshold!r}D"


def best_condition(table: dict[str, np.ndarray], poor: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> Condition | None:
    """The threshold that leaves the purest and largest share of poor texts among ``rows``."""
    best, found = 1e-9, None
    p0, n0 = weight[rows & poor].sum(), weight[rows & ~poor].sum()
    for measure, values in table.items():
        order = np.argsort(values[rows], kind="stable")
        own, bad, w = values[rows][order], poor[rows][order], weight[rows][order]
        cuts = np.flatnonzero(own[1:] > own[:-1]) + 1
        below = np.append(0, np.cumsum(w * bad))[cuts], np.append(0, np.cumsum(w * ~bad))[cuts]
        for above, p, n in ((False, *below), (True, p0 - below[0], n0 - below[1])):
            p, n = np.maximum(p, 1e-12), np.maximum(n, 0)
            gain = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))
            if len(gain) and gain.max() > best:
                best, cut = gain.max(), cuts[gain.argmax()]
                found = Condition(measure, above, float((own[cut - 1] + own[cut]) / 2))
    return found


def covers(rule: list[Condition], table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(table)
    return rows


def learn_list(table: dict[str, np.ndarray], poor: np.ndarray, weight: np.ndarray,
               precision: float = PRECISION, cover: int = COVER) -> list[list[Condition]]:
    """Rules for poor texts, in order. Every third row only prunes. A rule that those rows, or all
    rows, do not bear out is given up, together with the poor texts it has grown from."""
    aside = np.arange(len(poor)) % 3 == 2
    left, rules, given_up = np.ones(len(poor), bool), [], np.zeros(len(poor), bool)
    while (left & poor & ~aside & ~given_up).any():
        rows, rule = left & ~aside & ~given_up, []
        while (rows & ~poor).any() and (condition := best_condition(table, poor, weight, rows)):
            rule.append(condition)
            rows = rows & condition.holds(table)

        def worth(rule: list[Condition]) -> float:
            seen = covers(rule, table, left & aside)
            p, n = weight[seen & poor].sum(), weight[seen & ~poor].sum()
            return (p - n) / (p + n) if p + n else -1.0

        if not rule:
            break
        grown = rows & poor
        while len(rule) > 1:
            shorter = max((rule[:i] + rule[i + 1:] for i in reversed(range(len(rule)))), key=worth)
            if worth(shorter) < worth(rule):
                break
            rule = shorter
        seen = covers(rule, table, left)
        share = weight[seen & poor].sum() / max(weight[seen].sum(), 1e-12)
        if (seen & poor).sum() < cover or share < precision or worth(rule) < 2 * precision - 1:
            given_up |= grown
            continue
        rules.append(rule)
        left &= ~seen
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """Whether a document stays: the first rule that covers it rejects it, and all others stay."""
    cases = "".join(f" WHEN {' AND '.join(map(str, rule))} THEN false" for rule in rules)
    return F.expr(f"CASE{cases} ELSE true END" if rules else "true")


def learn_rules(counts: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                sample: int = SAMPLE) -> list[list[Condition]]:
    """Rules from about ``sample`` labelled documents of each class (1 good, 0 poor).

    Each class weighs as much as it does among all labels. NULL keys and other labels do not count;
    without both classes there is no rule.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, label)
    totals = {row[label]: row["count"] for row in usable.groupBy(label).count().collect()}
    picked = bounded_sample(usable, key, label, sample).select(F.col(key).alias("_key"), F.col(label).alias("_good"))
    joined = counts.join(F.broadcast(picked), F.col(key) == F.col("_key"))
    rows = joined.select("_good", F.xxhash64(key).alias("_order"), *[F.expr(e).cast("double") for e in MEASURES.values()]).collect()
    if len(totals) < 2 or len({row[0] for row in rows}) < 2:
        return []
    rows.sort(key=tuple)
    rows.sort(key=lambda row: row[1])
    values = np.array([row[2:] for row in rows], float)
    poor = np.array([row[0] == 0 for row in rows])
    weight = np.where(poor, totals[0] / poor.sum(), totals[1] / (~poor).sum()) / sum(totals.values()) * len(rows)
    return learn_list(dict(zip(MEASURES, values.T)), poor, weight)


def fails_base(few: int = 10, repeated: int = 20) -> Column:
    """Texts of fewer than ``few`` words, or with over ``repeated`` percent of them repeated."""
    return (F.col("n_words") < few) | (100 * F.col("n_repeat_words") > repeated * F.col("n_words"))


def ruled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document, and whether the fixed and the learnt rules keep it."""
    counts = stage(with_counts(read_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text"), "counts")
    rules = learn_rules(counts, read_table(spark, sf_dir, "labels"))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails_base().alias("base_failed"), (~fails_base() & verdict(rules)).alias("kept"))
