"""Benchmark decontamination: documents that hold test items, small changes included.

A test item may differ from a passage in a share of its characters, its error budget. Cut into
one piece more than the budget has errors, at least one piece must be in the passage unchanged.
An automaton finds all pieces in one pass over a text; around each hit, Myers' bit-parallel
algorithm then computes the true edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.common import append_columns, spare_name
from watchlake.sources.tables import read_table

#: Errors allowed for each character of a test item.
ERROR_RATE = 0.05
#: Test items go to the tasks in blocks of about so many characters.
BLOCK_CHARS = 1_000_000


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def cuts_word(text: str, start: int, end: int) -> bool:
    """Whether a passage begins or ends inside a word. Scripts from U+2E80 on do not separate words."""
    inside = lambda a, b: a.isalnum() and b.isalnum() and max(a, b) < "\u2e80"
    return (start > 0 and inside(text[start - 1], text[start])) or (end < len(text) and inside(text[end - 1], text[end]))


def edit_distance_within(pattern: str, text: str) -> int:
    """The least number of edits that turn ``pattern`` into some part of ``text``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down = full, 0  # rows in which the distance rises or falls by one
    score = best = len(pattern)
    for c in text:
        match = masks.get(c, 0)
        across = ((match & up) + up ^ up) | match
        rises, falls = down | ~(across | up) & full, up & across
        score += bool(rises & top) - bool(falls & top)
        best = min(best, score)
        rises, falls, vertical = rises << 1, falls << 1, match | down
        up, down = (falls | ~(vertical | rises)) & full, rises & vertical
    return best


class ItemFinder:
    """Finds test items (id, text) in texts; items without any word never match.

    Items too short for an error match whole words only, so that "art" is not found in "party".
    """

    def __init__(self, items: list[tuple[int, str | None]], rate: float = ERROR_RATE):
        self.items = [(key, item, int(len(item) * rate)) for key, text in items if (item := normalise(text))]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item, budget) in enumerate(self.items):
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(item[start:end], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, edits) for each item within its error budget somewhere in ``text``."""
        text = normalise(text)
        if not self.items or not text:
            return []
        found: dict[int, int] = {}
        tried = set()
        for last, (length, places) in self.automaton.iter(text):
            for number, offset in places:
                _, item, budget = self.items[number]
                start = last + 1 - length - offset
                if found.get(number) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                if not budget and cuts_word(text, start, last + 1):
                    continue
                low = max(0, start - budget)
                passage = text[low:start + len(item) + budget]
                edits = 0 if item in passage else edit_distance_within(item, passage)
                if edits <= budget:
                    found[number] = min(edits, found.get(number, edits))
        return [(self.items[number][0], edits) for number, edits in sorted(found.items())]


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of a bounded size, whatever their number."""
    size = items.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(text), F.lit(blocks)) == block).select(key, text).collect()
        yield [tuple(row) for row in rows]


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", item_key: str = "item_id",
               text: str = "text", rate: float = ERROR_RATE) -> DataFrame:
    """(key, item_key, edits) for each test item that a document holds.

    Case and white space do not count. NULL and empty texts and items have no leaks; repeated
    rows and items are each reported. Clean documents are absent.
    """
    found = None
    for block in _blocks(items, item_key, text):
        hits = append_columns(docs.select(key, text), text, "leaks array<struct<item bigint, edits int>>",
                              _search(block, rate)).where(F.size("leaks") > 0)
        hits = hits.select(key, F.explode("leaks").alias("leak")).select(
            key, F.col("leak.item").alias(item_key), F.col("leak.edits").alias("edits"))
        found = hits if found is None else found.union(hits)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, item_key: str = "item_id", text: str = "text",
               rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns stay as they are."""
    columns, found = docs.columns, spare_name(docs, "_leaks")
    for block in _blocks(items, item_key, text):
        docs = append_columns(docs, text, f"{found} array<struct<item bigint, edits int>>",
                              _search(block, rate)).where(F.size(found) == 0).select(*columns)
    return docs


def _search(block: list[tuple[int, str]], rate: float):
    """A function from a batch of texts to their leaks; each task builds its own automaton."""
    built: list[ItemFinder] = []

    def search(texts: pa.Array) -> list:
        if not built:
            built.append(ItemFinder(block, rate))
        found = [built[0].find(t) for t in texts.to_pylist()]
        return [[[{"item": item, "edits": edits} for item, edits in hits] for hits in found]]

    return search


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of ``benchmark`` in the whole texts of ``documents``."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
