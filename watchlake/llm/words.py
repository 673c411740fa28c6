"""Words of texts as numbers, and the order of the word sequences that start at each of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words that are numbered and sorted together; a longer text is handled alone.
CHUNK = 300_000


def chunks(texts: list[bytes | None], most: int = CHUNK) -> Iterator[list[list[bytes]]]:
    """The words of each text, in groups of texts with about ``most`` words.

    Words are what ASCII white space separates; NULL has none.
    """
    group, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if group and size + len(words) > most:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def number_words(group: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(numbers, starts): equal words of any text have equal numbers, from 0 on.

    Every text begins with a negative number that occurs nowhere else, so that no common
    sequence crosses texts, and one more such number ends the array. ``starts`` holds the
    places of these marks.
    """
    sizes = np.array([len(words) for words in group], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    numbers = np.empty(starts[-1] + 1, np.int64)
    marks = np.zeros(len(numbers), bool)
    marks[starts] = True
    numbers[marks] = -1 - np.arange(len(starts))
    flat = pa.array([word for words in group for word in words], pa.binary())
    numbers[~marks] = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return numbers, starts


def sort_sequences(numbers: np.ndarray, starts: np.ndarray, shared: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Order the suffixes of each text by doubling the number of words that are compared.

    Yields (words compared, places, ranks) for 1, 2, 4, ... words, up to ``shared`` or until no two
    suffixes of a text are alike. ``places`` are those of suffixes that another one of the same
    text equals in so many words; equal ones have equal ranks in ``ranks``, which covers all places
    and changes from step to step.
    """
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(numbers))))
    keys = text * (numbers.max(initial=0) + 2) + np.maximum(numbers, -1) + 1
    places, ranks, width = np.arange(len(numbers)), np.zeros(len(numbers), np.int64), 1
    while True:
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        first = np.flatnonzero(new)
        old = ranks[places]
        group = np.flatnonzero(np.append(True, old[1:] != old[:-1]))
        offset = np.repeat(group, np.diff(np.append(group, len(places))))
        sizes = np.diff(np.append(first, len(places)))
        ranks[places] = old + np.repeat(first, sizes) - offset
        places = places[np.repeat(sizes > 1, sizes)]
        yield width, places, ranks
        if not len(places) or width >= shared:
            return
        keys = ranks[places] * (len(numbers) + 1) + ranks[places + width]
        width *= 2
