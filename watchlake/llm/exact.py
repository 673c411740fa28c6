"""Exact deduplication of a delivery of documents against stored snapshots and itself.

A snapshot never changes once taken, so each of its buckets gets a static binary fuse filter.
The filters screen the digests of a new delivery: what they reject is new for certain and needs
no lookup. The rest is looked up in the exact buckets. Duplicates within the delivery are
grouped on their own. Wherever digests agree, the texts are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.common import append_columns, spare_name, utf8
from watchlake.llm.fuse import FuseFilter
from watchlake.session import stage
from watchlake.sources.tables import read_table

#: Distinct digests for each bucket, and so for each filter.
BUCKET_ROWS = 250_000
MIN_BUCKETS = 64
#: Tasks that compare the texts of one digest.
SHARES = 8


@dataclass
class Snapshot:
    """Distinct texts of stored documents: (digest, head, keep, copies) in ``buckets`` buckets,
    and (bucket, seed, segment, slots), the filter of each bucket."""

    entries: DataFrame
    filters: DataFrame
    buckets: int


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text", with_text: bool = False) -> DataFrame:
    """(key, digest, head[, normal]) for every row: SHA-256 of the text in UTF-8 with A-Z in lower
    case, the first eight bytes of it as a number, and that text. NULL texts are empty."""
    names = [key, "digest", "head"] + ["normal"] * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").lower() for t in utf8(batch.column(1))]
            sums = [sha256(t).digest() for t in texts]
            heads = np.frombuffer(b"".join(s[:8] for s in sums), np.int64)
            columns = [batch.column(0), pa.array([s.hex() for s in sums], pa.string()), pa.array(heads)]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(texts, pa.binary())] * with_text, names=names)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, digest string, head bigint" + ", normal binary" * with_text)


def grouped(hashed: DataFrame) -> DataFrame:
    """(digest, head, keep, copies): the rows of equal digests and which of them stays."""
    return hashed.groupBy("digest", "head").agg(F.max(F.struct("id", "row")).alias("keep"),
                                                F.count("*").alias("copies"))


def take_snapshot(hashed: DataFrame) -> Snapshot:
    """Store the distinct digests of (id, row, digest, head) and build the filters of their buckets."""
    entries = stage(grouped(hashed), "snapshot")
    buckets = max(MIN_BUCKETS, -(-entries.count() // BUCKET_ROWS))

    def build(table: pa.Table) -> pa.Table:
        made = FuseFilter.build(table["head"].combine_chunks().to_numpy().view(np.uint64))
        return pa.table({"bucket": table["bucket"][:1], "seed": [made.seed], "segment": [made.segment],
                         "slots": pa.array([made.table.tobytes()], pa.binary())})

    heads = entries.select(F.pmod("head", F.lit(buckets)).alias("bucket"), "head").distinct()
    filters = heads.groupBy("bucket").applyInArrow(build, "bucket bigint, seed bigint, segment bigint, slots binary")
    return Snapshot(entries, stage(filters, "filters"), buckets)


def screen(new: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The heads of ``new`` (distinct digests) that the snapshot may hold."""
    def look(heads: pa.Table, filters: pa.Table) -> pa.Table:
        if not filters.num_rows:
            return heads.select(["head"]).slice(0, 0)
        row = filters.to_pylist()[0]
        held = FuseFilter(row["seed"], row["segment"], np.frombuffer(row["slots"], np.uint8))
        return heads.select(["head"]).filter(pa.array(
            held.has(heads["head"].combine_chunks().to_numpy().view(np.uint64))))

    heads = new.select(F.pmod("head", F.lit(snapshot.buckets)).alias("bucket"), "head").distinct()
    return heads.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInArrow(look, "head bigint")


def same_bytes(docs: DataFrame, groups: DataFrame, key: str, text: str) -> DataFrame:
    """``groups`` (digest, keep, copies) after comparing the texts of those with several copies.

    The job fails if different texts share a digest. The texts of a group are dealt to SHARES tasks,
    each of which passes on the least and the greatest, so that a text which a third of all rows have
    does not end up in one task.
    """
    share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share")
    repeated = stage(groups.where("copies > 1").select("digest", share), "repeated")
    texts = digests(docs, key, text, with_text=True).withColumn(
        "share", (F.monotonically_increasing_id() % SHARES).cast("int"))
    texts = texts.join(repeated.hint("merge"), ["digest", "share"], "left_semi")
    checked = texts.groupBy("digest").agg((F.min("normal") == F.max("normal")).alias("same"))
    different = checked.where("NOT same").limit(1).collect()
    if different:
        raise ValueError(f"different texts have the digest {different[0]['digest']}")
    return groups


def find_copies(docs: DataFrame, stored: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Rows that meet the condition ``stored`` on ``key`` are taken as the stored snapshot, the
    others as a new delivery. Of equal texts, the row with the largest key stays; of rows that
    share this key too, one. NULL keys come last, NULL texts equal empty ones. Tables of which
    either part is empty need no special care.
    """
    hashed = stage(digests(docs, key, text).withColumnRenamed(key, "id")
                   .withColumn("row", F.monotonically_increasing_id()), "digests")
    is_stored = F.coalesce(F.expr(stored), F.lit(False))
    snapshot = take_snapshot(hashed.where(is_stored))
    delivery = stage(grouped(hashed.where(~is_stored)), "delivery")
    known = stage(screen(delivery, snapshot), "known")
    new = delivery.join(known, "head", "left_anti")
    both = snapshot.entries.unionByName(delivery.join(known, "head", "left_semi"))
    merged = both.groupBy("digest", "head").agg(F.max("keep").alias("keep"), F.sum("copies").alias("copies"))
    groups = same_bytes(docs, stage(merged.unionByName(new).drop("head"), "copies"), key, text)
    return hashed.join(groups, "digest").select(
        F.col("id").alias(key), F.col("keep.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, stored: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest key.

    All columns stay as they are. Rows are told apart by key and text, so different texts that
    share a key are all kept. Rows that share both are merged before they are shuffled, however
    many they are, and one of them stays. Rows without a key stay only if no equal text has one.
    """
    row, digest = spare_name(docs, "_row"), spare_name(docs, "_digest")

    def name(digest: str, own: str) -> Column:
        return F.concat_ws("=", digest, F.col(own).cast("string"))

    def sums(texts: pa.Array) -> list:
        return [[sha256((t or b"").lower()).hexdigest() for t in utf8(texts)]]

    kept = find_copies(docs, stored, key, text).where("kept").select(name("text_sha256", key).alias(row))
    rows = append_columns(docs, text, f"{digest} string", sums).withColumn(row, name(digest, key))
    return rows.dropDuplicates([row]).join(kept.hint("merge"), row, "left_semi").select(*docs.columns)


def newer_half(docs: DataFrame, key: str = "doc_id") -> str:
    """The condition that a row's key is in the upper half of all keys."""
    middle = docs.select(F.percentile_approx(key, 0.5, 1000)).first()[0]
    return f"id >= {middle if middle is not None else 0}"


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Equal texts in ``documents``: the older half is checked as a delivery against the newer half."""
    docs = read_table(spark, sf_dir, "documents")
    return find_copies(docs, newer_half(docs))
