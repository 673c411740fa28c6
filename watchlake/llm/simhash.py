"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

A fingerprint summarises a text's word shingles: a bit is set if over half of the shingle
hashes have it. Fingerprints within the radius share at least one of ``radius + 1`` blocks
of bits exactly, and of the remaining bits again one of as many blocks, so candidates meet
in small groups that agree on both. Within the groups, fingerprints are stored as vertical
bit planes: one machine operation then updates the distances of 64 pairs, kept in
carry-save counters, and pairs are abandoned in blocks of 64 once all exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from watchlake.functions.components import connected_components
from watchlake.llm.common import drop_ids, utf8
from watchlake.session import stage
from watchlake.sources.tables import read_table

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Larger candidate groups are compared part by part, in several tasks.
GROUP_ROWS = 4096
#: Candidates that a task gathers before it compares them.
BATCH_ROWS = 200_000
ALL = np.uint64(2 ** 64 - 1)


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text in UTF-8: A-Z lower-cased, words split at ASCII white space.

    A text of fewer than ``width`` words has one shingle, the whole sequence; one with no
    word, or a NULL one, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:max(1, len(words) - width + 1)]
    ends = ends[min(width, len(words)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED)
                       for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      width: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint bigint) for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, width) for t in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, fingerprint bigint")


def _bits(value: Column, low: int, high: int) -> Column:
    """Bits ``low`` to ``high`` (exclusive) of a bigint column."""
    return F.shiftrightunsigned(value, low).bitwiseAND((1 << (high - low)) - 1)


def block_keys(value: Column, distance: int) -> list[Column]:
    """Keys of which two fingerprints within ``distance`` bits share at least one."""
    cuts = [BITS * i // (distance + 1) for i in range(distance + 2)]
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        rest = _bits(value, 0, low) if low else F.lit(0).cast("bigint")
        if high < BITS:
            rest = rest.bitwiseOR(F.shiftleft(_bits(value, high, BITS), low))
        left = BITS - high + low
        inner = [left * i // (distance + 1) for i in range(distance + 2)]
        keys += [F.xxhash64(F.lit(len(keys) + i), _bits(value, low, high), _bits(rest, a, b))
                 for i, (a, b) in enumerate(zip(inner, inner[1:]))]
    return keys


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 fingerprints to a word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    planes = np.zeros((BITS, (len(prints) // 64 + 2) * 8), np.uint8)
    planes[:, :packed.shape[1]] = packed
    return planes.view(np.uint64)


def compare_at(planes: np.ndarray, offset: int, first: np.ndarray, distance: int) -> np.ndarray:
    """Those of ``first`` (ascending positions) within ``distance`` of the fingerprint ``offset`` on."""
    starts = np.flatnonzero(np.diff(first >> 6, prepend=-1))
    word = first[starts] >> 6
    wanted = np.bitwise_or.reduceat(np.uint64(1) << (first & 63).astype(np.uint64), starts)
    skip, shift = divmod(offset, 64)
    width = distance.bit_length()
    spare = (1 << width) - 1 - distance  # counters start here, so that they overflow beyond the distance
    counters = [np.full(len(word), ALL if spare >> i & 1 else 0, np.uint64) for i in range(width)]
    far = ~wanted
    for bit in range(BITS):
        plane = planes[bit]
        other = plane[word + skip]
        if shift:
            other = other >> np.uint64(shift) | plane[word + skip + 1] << np.uint64(64 - shift)
        carry = plane[word] ^ other
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        far |= carry
        if bit % 8 == 7 and not (open_ := far != ALL).all():
            word, far, counters = word[open_], far[open_], [c[open_] for c in counters]
            if not len(word):
                break
    rows, lanes = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return word[rows] * 64 + lanes


def near_forest(groups: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group that chains of near pairs connect.

    ``groups`` is ascending. A set of m connected fingerprints gets m - 1 links, not all its pairs.
    """
    planes, root = bit_planes(prints), np.arange(len(prints))
    first, offset = np.arange(len(prints)), 1
    while len(first := first[first < len(prints) - offset]):
        first = first[groups[first] == groups[first + offset]]
        apart = first[root[first] != root[first + offset]]
        left = compare_at(planes, offset, apart, distance) if len(apart) else apart
        while len(left := left[root[left] != root[left + offset]]):
            a, b = root[left], root[left + offset]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != (up := root[root])).any():
                root = up
        offset += 1
    child = np.flatnonzero(root != np.arange(len(root)))
    return prints[child], prints[root[child]]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect the distinct values of ``prints`` (fingerprint bigint).

    Groups of over ``group_rows`` candidates are cut into parts; every two parts meet in
    a task of their own, so that a crowded group spreads over the cluster and loses no pair.
    """
    keyed = prints.select("fingerprint", F.explode(F.array(*block_keys(F.col("fingerprint"), distance))).alias("key"))
    crowded = stage(keyed.groupBy("key").count().where(F.col("count") > group_rows), "crowded")
    parts = F.coalesce(F.ceil(F.col("count") / group_rows), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    meet = keyed.join(crowded, "key", "left").select(
        "fingerprint", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    grouped = meet.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("grp"),
                          "fingerprint").repartition("grp").sortWithinPartitions("grp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)

        def compared(part: np.ndarray) -> pa.RecordBatch:
            a, b = near_forest(part[0], part[1].view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([a.view(np.int64), b.view(np.int64)], names=["a", "b"])

        for batch in batches:
            held = np.concatenate([held, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], axis=1)
            if held.shape[1] >= BATCH_ROWS and (cut := np.searchsorted(held[0], held[0, -1])):
                yield compared(np.ascontiguousarray(held[:, :cut]))
                held = held[:, cut:]
        if held.shape[1]:
            yield compared(np.ascontiguousarray(held))

    return grouped.mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``; ``distance`` is 1 or more.

    ``component_id`` is the smallest key that links of ``distance`` bits or fewer reach, the
    row's own included. Texts that are NULL or have no word share fingerprint 0 and so one
    component. Rows with a NULL key are kept and take part, but never name a component.
    An empty table gives an empty result.
    """
    marked = stage(with_fingerprints(docs, key, text, width), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("smallest"))
    linked = connected_components(near_links(distinct.select("fingerprint"), distance))
    grouped = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    named = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = grouped.join(named, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            width: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest key.

    Rows that share a key stay or go together: they go only if none of them stands for its
    group, so that no group is lost. Rows without a key stay.
    """
    found = near_duplicates(docs, key, text, width, distance)
    gone = found.groupBy(key).agg(F.bool_and(F.col(key) != F.col("component_id")).alias("gone")).where("gone")
    return drop_ids(docs, gone, key)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
