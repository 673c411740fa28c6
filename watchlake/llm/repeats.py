"""Removing passages that repeat anywhere in a corpus, by a depth-limited radix sort of suffixes.

A passage is removed if a window of a given number of bytes also starts elsewhere. To find such
windows, suffixes are sorted only as deep as the window, most significant digits first, and a
suffix leaves the sort as soon as no other shares its digits. What is left after the last pass
are groups of equal windows.

* Documents are packed into blocks, so that a pass moves a few large rows instead of many small ones.
* The first digit is a short piece of the window, taken where a second hash of it is smallest. Equal windows
  have it at the same place and neighbouring windows share it, so few pieces stand for all suffixes.
* The last digit is the whole window, looked at only where the piece occurs more than once.

Digits are 64-bit hashes. In each pass a block sends every distinct digit once to the task that
sorts its range and gets back whether others have it too; a passage that a third of all documents
share therefore costs a task one entry for each block, not for each document. In the last pass the
range comes from a second hash of the window. As there are more ranges the more text there is, chance
matches stay unlikely at any size, and no more bytes are sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from watchlake.llm.common import utf8
from watchlake.session import stage
from watchlake.sources.tables import read_table

WINDOW = 200
BLOCK_BYTES = 4 << 20
#: A task sorts the digits of so many bytes of text.
RANGE_BYTES = 16 << 20
MIN_RANGES = 64
#: Suffixes are hashed in steps whose arrays fit a processor's cache.
STEP = 1 << 15
BASE = 0x9E3779B97F4A7C15
UNIQUE, FIRST, LATER = 0, 1, 2
#: One row for each of two independent hashes.
BYTE_VALUES = np.random.default_rng(5).integers(1, 2 ** 64, (2, 256), np.uint64)


def rolling_hashes(data: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, built from pieces of doubling size."""
    piece, size, power = BYTE_VALUES[which][data], 1, BASE
    whole, done = None, 0
    while True:
        if length & size:
            whole = piece if whole is None else whole[:len(piece) - done] * np.uint64(power) + piece[done:]
            done += size
        if 2 * size > length:
            break
        piece = piece[:-size] * np.uint64(power) + piece[size:]
        size, power = 2 * size, power * power % 2 ** 64
    whole = (whole ^ whole >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ whole >> np.uint64(29)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range that each hash falls in; ascending hashes have ascending ranges."""
    return (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    return values[starts], np.diff(starts, append=len(values))


class Block:
    """Concatenated documents and the digits of their suffixes."""

    def __init__(self, data: bytes, sizes: np.ndarray, window: int):
        self.data, self.window = np.frombuffer(data, np.uint8), window
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.long = np.flatnonzero(sizes >= window)
        self.texts = np.array([xxh64_intdigest(data[a:b]) for a, b in
                               zip(self.starts[self.long].tolist(), self.ends[self.long].tolist())], np.uint64)
        piece = 1 << max(0, (window // 3).bit_length() - 1)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[self.starts[self.long]] += 1
        inside[self.ends[self.long] - window + 1] -= 1
        self.inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)  # a window of one document starts here
        places, digits = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        runs = [np.empty(0, np.int64)]
        for start in range(0, len(data) - window + 1, STEP):
            part = self.data[start:start + STEP + window - 1]
            hashes = rolling_hashes(part, piece)
            ranked = hashes * np.uint64(BASE) & ~np.uint64(2 * STEP - 1) | np.arange(len(hashes), dtype=np.uint64)
            at = (sliding_min(ranked, window - piece + 1) & np.uint64(2 * STEP - 1)).astype(np.int64)
            open_ = np.flatnonzero(self.inside[start:start + len(at)])
            at = at[open_]
            new = np.flatnonzero(np.diff(at, prepend=-1))
            places.append(at[new] + start)
            digits.append(hashes[at[new]])
            runs.append(open_[new] + start)
        #: The first window of every run that has the same piece, and that piece's digit and place.
        self.runs, self.digits, self.places = map(np.concatenate, (runs, digits, places))

    def first_digits(self) -> tuple[np.ndarray, np.ndarray]:
        """The digits to compare in the first pass, and how often the block itself has each."""
        own = np.concatenate([[True], np.diff(self.places) != 0])[:len(self.places)]
        return distinct(np.concatenate([self.digits[own], self.texts]))

    def repeated_texts(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the long documents: which occur more than once, and for which another copy speaks."""
        keys, counts = self.first_digits()
        at = np.searchsorted(keys, self.texts)
        _, first = np.unique(self.texts, return_index=True)
        later = np.ones(len(self.texts), bool)
        later[first] = False
        return (codes[at] != UNIQUE) | (counts[at] > 1), later | (codes[at] == LATER)

    def windows(self, codes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, sort keys and digits of the windows that are left after the first pass.

        The leading bits of a sort key are the window's range, the others come from its digit.
        """
        keys, counts = self.first_digits()
        at = np.searchsorted(keys, self.digits)
        left = (codes[at] != UNIQUE) | (counts[at] > 1)
        change = np.zeros(len(self.data) + 1, np.int8)
        change[self.runs] = np.diff(left.astype(np.int8), prepend=0)
        wanted = np.cumsum(change[:-1], dtype=np.int8).astype(bool) & self.inside
        for place in self.long[self.repeated_texts(codes)[1]].tolist():
            wanted[self.starts[place]:self.ends[place]] = False
        starts, keys, digits = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        bits = ranges.bit_length()
        for start in range(0, len(self.data) - self.window + 1, STEP):
            at = np.flatnonzero(wanted[start:start + STEP])
            if len(at):
                low, high = at[0] + start, at[-1] + start
                found, other = (rolling_hashes(self.data[low:high + self.window], self.window, which)[at + start - low]
                                for which in (0, 1))
                starts.append(at + start)
                keys.append(range_of(other, ranges) << np.uint64(64 - bits) | found >> np.uint64(bits))
                digits.append(found)
        return np.concatenate(starts), np.concatenate(keys), np.concatenate(digits)

    def last_digits(self, codes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
        """The digits to compare in the last pass, in the order of their sort keys, and their ranges."""
        _, keys, digits = self.windows(codes, ranges)
        keys, first = np.unique(keys, return_index=True)
        return digits[first], keys >> np.uint64(64 - ranges.bit_length())

    def covered(self, codes: np.ndarray, more: np.ndarray, ranges: int) -> np.ndarray:
        """The bytes that repeated windows cover, by the answers to both passes."""
        starts, keys, _ = self.windows(codes, ranges)
        order = np.argsort(keys)
        _, counts = distinct(keys)
        starts = starts[order[np.repeat((more != UNIQUE) | (counts > 1), counts)]]
        change = np.zeros(len(self.data) + 1, np.int32)
        change[starts] += 1
        change[starts + self.window] -= 1  # starts are distinct, so no position is counted twice
        covered = np.cumsum(change[:-1]) > 0
        for place in self.long[self.repeated_texts(codes)[0]].tolist():
            covered[self.starts[place]:self.ends[place]] = True
        return covered


def pack(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(block, keys, sizes, data): whole documents in compressed blocks of some megabytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, size, number = [], [], 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            data = pa.compress(b"".join(texts), "zstd", asbytes=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([keys], pa.list_(keys_type)),
                 pa.array([list(map(len, texts))], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                names=["block", "keys", "sizes", "data"])

        for batch in batches:
            keys_type = batch.column(0).type
            for name, value in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                keys.append(name)
                texts.append(value or b"")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    keys, texts, size, number = [], [], 0, number + 1
        if keys:
            yield block()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"block bigint, keys array<{kind}>, sizes array<bigint>, data binary")


def _unpacked(row: dict, window: int) -> tuple[bytes, Block]:
    sizes = np.array(row["sizes"], np.int64)
    data = pa.decompress(row["data"], int(sizes.sum()), "zstd", asbytes=True) if sizes.sum() else b""
    return data, Block(data, sizes, window)


def _codes(answers: list[dict] | None) -> np.ndarray:
    return np.frombuffer(b"".join(a["codes"] for a in answers or []), np.uint8)


def _each_row(df: DataFrame, schema: str, compute: Callable[[dict], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield compute(batch.slice(i, 1).to_pylist()[0])

    return df.mapInArrow(run, schema)


def compare_digits(blocks: DataFrame, digits: Callable[[dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """One pass of the sort: (block, answers), with a code for each of a block's digits.

    ``digits`` gives a block's distinct digits and their ascending ranges. A range is sorted by one
    task, among the digits of all other blocks.
    """
    def send(row: dict) -> pa.RecordBatch:
        keys, places = digits(row)
        cuts = np.flatnonzero(np.diff(places)) + 1
        parts = [(int(place), part.tobytes()) for place, part in
                 zip(places[np.concatenate([[0], cuts])], np.split(keys, cuts))] if len(keys) else []
        return pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in parts], pa.int32()), pa.array([row["block"]] * len(parts), pa.int64()),
             pa.array([part for _, part in parts], pa.binary())], names=["range", "block", "digits"])

    def sort(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("block")
        parts = [np.frombuffer(d, np.uint64) for d in table["digits"].to_pylist()]
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        after, before = np.concatenate([[False], same]), np.concatenate([same, [False]])
        codes = np.empty(len(keys), np.uint8)
        codes[order] = np.where(after, LATER, np.where(before, FIRST, UNIQUE))
        ends = np.cumsum([len(p) for p in parts])
        return pa.table({"block": table["block"], "range": table["range"],
                         "codes": pa.array([c.tobytes() for c in np.split(codes, ends[:-1])], pa.binary())})

    sent = _each_row(blocks, "range int, block bigint, digits binary", send)
    sorted_ = sent.groupBy("range").applyInArrow(sort, "block bigint, range int, codes binary")
    return sorted_.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "codes"))).alias("answers"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of ``docs``.

    A byte of the UTF-8 text goes if a string of ``window`` bytes that covers it also starts
    anywhere else in the table, overlaps in the same text included. ``kept`` holds the other
    bytes; a cut may fall inside a character. NULL texts are empty and shorter ones stay
    whole. Repeated rows count as repeated texts, NULL keys are kept.
    """
    blocks = stage(pack(docs, key, text), "blocks")
    total = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    ranges = max(MIN_RANGES, total // RANGE_BYTES)

    def first_digits(row: dict) -> tuple[np.ndarray, np.ndarray]:
        digits, _ = _unpacked(row, window)[1].first_digits()
        return digits, range_of(digits, ranges)

    first = compare_digits(blocks, first_digits)
    first = stage(first.withColumnRenamed("answers", "first"), "digits")
    known = blocks.join(first, "block", "left")
    second = compare_digits(known, lambda row: _unpacked(row, window)[1].last_digits(_codes(row["first"]), ranges))

    def kept(row: dict) -> pa.RecordBatch:
        data, block = _unpacked(row, window)
        covered = block.covered(_codes(row["first"]), _codes(row["answers"]), ranges)
        rows = []
        for start, end in zip(block.starts.tolist(), block.ends.tolist()):
            gone = covered[start:end]
            removed = int(np.count_nonzero(gone))
            spans = int(np.count_nonzero(gone[1:] > gone[:-1])) + int(gone[0]) if removed else 0
            left = block.data[start:end][~gone].tobytes() if removed else data[start:end]
            rows.append((end - start, removed, spans, sha256(left).hexdigest(), left))
        numbers = [pa.array(c, pa.int64()) for c in list(zip(*rows))[:3]]
        return pa.RecordBatch.from_arrays(
            [pa.array(row["keys"], key_type), *numbers, pa.array([r[3] for r in rows], pa.string()),
             pa.array([r[4] for r in rows], pa.binary())],
            names=[key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    key_type = to_arrow_type(docs.schema[key].dataType)
    kind = docs.schema[key].dataType.simpleString()
    return _each_row(known.join(second, "block", "left"),
                     f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
                     kept)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What passages repeated across ``documents`` take from each whole text."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).drop("kept")
