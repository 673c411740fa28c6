"""Periodic runs: stretches of text that repeat the same few words over and over.

The suffixes of a text, as sequences of words, are sorted, and the tree of the intervals that
share a longest common prefix is walked from the leaves up. Where children join, two of their
places with different words on their left are a maximal pair: the same words follow both, and
neither side can be extended. If the places lie no further apart than the common words allow,
the pair spans a run, whose period is their distance, and nothing is left to extend.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchlake.llm.common import append_columns, utf8
from watchlake.llm.words import chunks, number_words, sort_sequences

#: A run holds its period this many times, and this many words, at least.
REPEATS, LENGTH = 4, 6

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def common_prefixes(numbers: list[int], places: list[int], before: dict[int, int], known: int) -> dict[int, int]:
    """For each of the ascending ``places``, how many words it shares with the place ``before`` it in
    the order of suffixes; both share the first ``known`` ones. A place shares at most one word less
    than the place to its left does, so the words of a text are compared once."""
    shared, length, last = {}, known, -2
    for place in places:
        other = before.get(place)
        length = max(length - 1, known) if place == last + 1 else known
        if other is None:
            length = known
        else:
            while numbers[place + length] == numbers[other + length]:
                length += 1
            shared[place] = length
        last = place
    return shared


class Interval:
    """Suffixes that share ``shared`` words: their places in text order, each with the word on its
    left as its class."""

    def __init__(self, shared: int, places: list[int]):
        self.shared, self.places = shared, places

    def join(self, others: list[int], left: list[int], least: int, repeats: int, found: list) -> None:
        """Add the places of another child, and note the runs between these and the ones held.

        Common words that overlap themselves ``repeats - 1`` times recur at every period between two
        places of a run. So only neighbours in the text can be a pair with the smallest period, and
        it is enough to compare the classes of each place of the smaller child and its neighbours.
        """
        many, few = (self.places, others) if len(self.places) >= len(others) else (others, self.places)
        for i, place in enumerate(few):
            at = bisect_left(many, place)
            for other in many[max(at - 1, 0):at + 1]:
                period = abs(other - place)
                if (self.shared >= (repeats - 1) * period and self.shared + period >= least
                        and left[place] != left[other]
                        and not (other > place and i + 1 < len(few) and few[i + 1] < other)
                        and not (other < place and i and few[i - 1] > other)):
                    found.append((min(place, other), self.shared + period, period))
        if len(few) * 16 > len(many):
            many = sorted(many + few)
        else:
            for place in few:
                insort(many, place)
        self.places = many


def find_runs(numbers: np.ndarray, starts: np.ndarray, least: int = LENGTH, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(place, length, period) of every run in the numbered words of some texts, by place and period."""
    fewest = min(max(least - period, (repeats - 1) * period) for period in range(1, least + 1))
    width = 1 << (fewest.bit_length() - 1)
    alike = groups = np.empty(0, np.int64)
    for compared, places, ranks in sort_sequences(numbers, starts, len(numbers)):
        if compared == width:
            alike, groups = places.copy(), ranks[places]
    if not len(alike):
        return []
    order = np.argsort(ranks[alike])
    alike, groups = alike[order], groups[order]
    joined = np.append(False, groups[1:] == groups[:-1])
    before = dict(zip(alike[joined].tolist(), alike[np.flatnonzero(joined) - 1].tolist()))
    words = numbers.tolist()
    shared = common_prefixes(words, np.sort(alike).tolist(), before, width)
    left, found, stack, last = [None] + words, [], [], []
    for place in alike.tolist() + [-1]:
        length = shared.get(place, 0)
        while stack and stack[-1].shared > length:
            done = stack.pop()
            done.join(last, left, least, repeats, found)
            last = done.places
        if length >= fewest:
            if stack and stack[-1].shared == length:
                stack[-1].join(last, left, least, repeats, found)
            else:
                stack.append(Interval(length, last))
        last = [place]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(texts: list[bytes | None], least: int = LENGTH, repeats: int = REPEATS) -> tuple[list[list[dict]], list[bytes]]:
    """The runs of each text, and its words without the repetitions, joined by one space."""
    runs: list[list[dict]] = []
    collapsed = []
    for group in chunks(texts):
        numbers, starts = number_words(group)
        own: list[list[dict]] = [[] for _ in group]
        found = find_runs(numbers, starts, least, repeats)
        homes = np.searchsorted(starts, [place for place, _, _ in found], "right") - 1
        dropped = np.zeros(len(numbers) + 1, np.int64)
        for (place, length, period), home in zip(found, homes.tolist()):
            own[home].append({"start": place - int(starts[home]) - 1, "length": length, "period": period})
            dropped[place + period] += 1
            dropped[place + length] -= 1
        kept = np.cumsum(dropped) == 0
        for i, words in enumerate(group):
            if own[i]:
                words = [w for w, k in zip(words, kept[starts[i] + 1:starts[i + 1]].tolist()) if k]
            collapsed.append(b" ".join(words))
        runs += own
    return runs, collapsed


def with_runs(docs: DataFrame, text: str = "text", least: int = LENGTH, repeats: int = REPEATS) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words) and ``collapsed``, the text in which
    each run keeps its first period only.

    Words are what ASCII white space separates and are numbered from 0. A run repeats its smallest
    period ``repeats`` times and has ``least`` words at least; neither neighbour continues it. NULL and
    empty texts have no run and collapse to ''. Other columns stay; one that has the name of a new
    column is replaced. A text is handled whole, in one task.
    """
    def compute(texts: pa.Array) -> list:
        runs, collapsed = collapse_runs(utf8(texts), least, repeats)
        return [runs, pa.array(collapsed, pa.binary()).cast(pa.string())]

    return append_columns(docs, text, f"runs array<{RUN}>, collapsed string", compute)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run that repeats most often, and digests of all runs and of
    the collapsed text."""
    found = with_runs(docs.select("doc_id", "text"))
    ranked = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_best", ranked).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_best.start")).alias("start"),
        "_best.length", (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length DIV -_best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
