"""The tree of all beginnings that conversations share.

Every turn becomes a number of fixed width and every conversation the string of its numbers.
Equal strings are counted first; the distinct ones are sorted into ranges, and each range builds a
radix tree. A turn's end is a node of the result, the bytes in between are not. Only the paths to the
first and the last string of a range can go on in another range: their counts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from watchlake.llm.radix import Node, insert
from watchlake.session import stage

#: Bytes of a turn's number, the start of the SHA-256 of its role and text.
WIDTH = 16
#: Turns whose strings are in one tree at a time.
CHUNK = 200_000
#: Conversation ids that are joined into one piece of text before it is hashed.
PIECE = 100_000

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, whole_conv_id bigint")
#: A node of one range. Nodes on the range's edges have a ``node_id``, and ``place`` in the range ``part``;
#: any node below one refers to it by ``parent_place``.
PARTIAL = NODE + ", part bigint, place int, parent_place int, node_id binary, parent_id binary, n_words bigint"
FIELDS = [field.split()[0] for field in PARTIAL.split(", ")]


def conversation_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, key, words) of every conversation: its turns' numbers, and their numbers of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    numbered = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct(
        "turn", role.alias("role"), F.substring(code, 1, 2 * WIDTH).alias("code"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    empty = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", F.lit(None).alias("turn"))
    talks = numbered.unionByName(empty).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return talks.select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("key"),
                        F.col("turns.words").alias("words"))


class Branch:
    """What is known of the conversations below a place in the tree."""

    __slots__ = ("n", "low", "words", "edge", "tops", "children", "leaves", "saved")

    def __init__(self):
        self.n, self.low, self.words, self.edge = 0, None, None, None
        self.tops, self.children, self.leaves, self.saved = [], 0, 0, 0

    def add(self, other: Branch) -> None:
        self.n += other.n
        self.low = other.low if self.low is None else min(self.low, other.low)
        self.words, self.edge = self.words or other.words, self.edge or other.edge
        if len(other.tops) > len(self.tops):
            self.tops, other.tops = other.tops, self.tops
        self.tops += other.tops
        self.children, self.leaves, self.saved = (
            self.children + other.children, self.leaves + other.leaves, self.saved + other.saved)


class Range:
    """The nodes of the conversations in one range of keys, which are added in order."""

    def __init__(self, part: int):
        self.part, self.root, self.size, self.first, self.last, self.rows = part, Node(b""), 0, None, None, []

    def add(self, key: bytes, count: int, low: int, words: list[int]) -> None:
        insert(self.root, key, (count, low, words, key))
        self.size += len(words) + 1
        self.first, self.last = key if self.first is None else self.first, key

    def _ids(self, key: bytes) -> list[bytes]:
        """An id for every beginning of a key, the empty one first."""
        running, ids = hashlib.sha256(), []
        for at in range(0, len(key) + 1, WIDTH):
            ids.append(running.digest()[:WIDTH])
            running.update(key[at:at + WIDTH])
        return ids

    def nodes(self) -> list[dict]:
        """Rows of PARTIAL, without the columns that are NULL."""
        ids = {key: self._ids(key) for key in (self.first, self.last)}
        # From the leaves up, without recursion, as a long conversation makes a deep tree.
        order, stack = [], [(self.root, 0, None)]
        while stack:
            node, above, parent = stack.pop()
            end = above + len(node.path)
            branch = Branch()
            order.append((node, above, end, branch, parent))
            stack += [(child, end + 1, branch) for child in node.children()]
        for node, above, end, branch, parent in reversed(order):
            whole = None
            if node.value:
                own = Branch()
                own.n, own.low, own.words, key = node.value
                own.edge, whole = key if key in ids else None, own.low
                branch.add(own)
            for depth in range(end // WIDTH, -(-above // WIDTH) - 1, -1):
                self._emit(branch, depth, whole if depth * WIDTH == end else None, ids)
            if parent is not None:
                parent.add(branch)
        return self.rows

    def _emit(self, branch: Branch, depth: int, whole: int | None, ids: dict[bytes, list[bytes]]) -> None:
        words = branch.words[depth - 1] if depth else 0
        row = {"conv_id": branch.low, "depth": depth, "n_convs": branch.n, "n_children": branch.children,
               "n_leaves": branch.leaves, "saved_tokens": branch.saved, "whole_conv_id": whole, "part": self.part}
        place = len(self.rows)
        self.rows.append(row)
        if branch.edge is not None:
            own = ids[branch.edge]
            row |= {"place": place, "node_id": own[depth], "parent_id": own[depth - 1] if depth else None, "n_words": words}
            for top in branch.tops:
                self.rows[top]["parent_place"] = place
            branch.tops, branch.children, branch.leaves, branch.saved = [], 0, 0, 0
            return
        for top in branch.tops:
            self.rows[top]["parent_conv_id"] = branch.low
        branch.leaves = row["n_leaves"] = branch.leaves or 1
        branch.saved = row["saved_tokens"] = branch.saved + (branch.n - 1) * words
        branch.tops, branch.children = [place], 1


def range_nodes(distinct: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Rows of PARTIAL for (key, n_convs, conv_id, words), one row for each distinct key."""
    schema = to_arrow_schema(distinct.limit(0).selectExpr(*[f"CAST(NULL AS {f.split()[1]}) AS {f.split()[0]}"
                                                            for f in PARTIAL.split(", ")]).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        held = Range(part)
        for batch in batches:
            for key, count, low, words in zip(*(column.to_pylist() for column in batch.columns)):
                if held.size > chunk:
                    yield pa.RecordBatch.from_pylist(held.nodes(), schema)
                    part += 1
                    held = Range(part)
                held.add(key, count, low, words)
        if held.size:
            yield pa.RecordBatch.from_pylist(held.nodes(), schema)

    return distinct.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, PARTIAL)


def join_edges(rows: list[dict]) -> list[dict]:
    """Complete the nodes that ranges share; the first row of each node keeps its ``node_id``."""
    whole: dict[bytes, dict] = {}
    for row in rows:
        if (node := whole.get(row["node_id"])) is None:
            whole[row["node_id"]] = node = dict(row)
            continue
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            node[name] += row[name]
        node["conv_id"] = min(node["conv_id"], row["conv_id"])
        if node["whole_conv_id"] is None:
            node["whole_conv_id"] = row["whole_conv_id"]
    for node in sorted(whole.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_words"]
        if (parent := whole.get(node["parent_id"])) is not None:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = parent["conv_id"]
    seen, out = set(), []
    for row in rows:
        node = whole[row["node_id"]]
        out.append(node | {"part": row["part"], "place": row["place"],
                           "node_id": None if row["node_id"] in seen else row["node_id"]})
        seen.add(row["node_id"])
    return out


def prefix_nodes(keys: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The nodes (NODE) of all beginnings of the conversations in ``conversation_keys``.

    ``conv_id`` is the smallest conversation that starts with a node, ``whole_conv_id`` the smallest
    that ends with it. The edges of all ranges pass through one task: two conversations for each
    ``chunk`` turns.
    """
    distinct = keys.groupBy("key").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                       F.any_value("words").alias("words"))
    partial = stage(range_nodes(distinct, chunk), "prefix-nodes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, schema = [], None
        for batch in batches:
            rows, schema = rows + batch.to_pylist(), batch.schema
        if rows:
            yield pa.RecordBatch.from_pylist(join_edges(rows), schema)

    columns = [field.split()[0] for field in NODE.split(", ")]
    edges = stage(partial.where("node_id IS NOT NULL").repartition(1).mapInArrow(run, PARTIAL), "prefix-edges")
    inner = partial.where("node_id IS NULL")
    tops = inner.where("parent_place IS NOT NULL").drop("parent_conv_id").join(
        edges.select("part", F.col("place").alias("parent_place"), F.col("conv_id").alias("parent_conv_id")),
        ["part", "parent_place"])
    return (inner.where("parent_place IS NULL").select(*columns).union(tops.select(*columns))
            .union(edges.where("node_id IS NOT NULL").select(*columns)))


def listed_digests(rows: DataFrame) -> DataFrame:
    """(first, sha256) per ``group``: its smallest ``conv_id``, and the SHA-256 of all of them in decimal,
    ascending and separated by commas.

    A large group is written out in pieces by many tasks; one task then hashes the pieces, of which it
    holds one at a time.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, ids = batch.column(0), batch.column(1).cast(pa.string()).to_pylist()
            codes = groups.to_pylist()
            cuts = [0, *(i for i, (a, b) in enumerate(pairwise(codes), 1) if a != b or i % PIECE == 0), len(codes)]
            pieces = [(a, b) for a, b in pairwise(cuts) if a < b]
            yield pa.RecordBatch.from_arrays(
                [groups.take([a for a, _ in pieces]), batch.column(1).take([a for a, _ in pieces]),
                 pa.array([",".join(ids[a:b]) for a, b in pieces], pa.string())], ["group", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = first = running = None
        for batch in batches:
            done = []
            for code, low, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if code == group:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((first, running.hexdigest()))
                group, first, running = code, low, hashlib.sha256(ids.encode())
            yield result(done)
        if running:
            yield result([(first, running.hexdigest())])

    def result(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([low for low, _ in done], pa.int64()),
                                           pa.array([text for _, text in done], pa.string())], ["first", "sha256"])

    ordered = rows.select("group", "conv_id").repartitionByRange("group", "conv_id").sortWithinPartitions("group", "conv_id")
    pieces = ordered.mapInArrow(write, "group binary, first bigint, ids string")
    return pieces.repartition("group").sortWithinPartitions("group", "first").mapInArrow(digest, "first bigint, sha256 string")


def prefix_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of shared beginnings of ``turns`` (conv_id, turn, role, text), one row per node.

    ``conversations`` (conv_id) also names those without turns. NULL roles and texts are empty. Turns
    without a number come first, and turns with the same number are ordered by role and code. Rows
    without a conv_id are left out. ``saved_tokens`` counts the words that need not be read again where
    conversations share a beginning; ``ends_sha256`` is a digest of the conversations that end at a node.
    The turns' numbers of one conversation, not its texts, pass through one task.
    """
    keys = stage(conversation_keys(turns, conversations), "conversation-keys")
    digests = listed_digests(keys.select(F.unhex(F.substring(F.sha2("key", 256), 1, 2 * WIDTH)).alias("group"), "conv_id"))
    nodes = prefix_nodes(keys)
    ending = nodes.join(digests.hint("merge"), nodes["whole_conv_id"] == digests["first"]).drop("first")
    # Most nodes have no such conversation, and NULL keys would all be joined in one task.
    inner = nodes.where("whole_conv_id IS NULL").withColumn("sha256", F.sha2(F.lit("").cast("binary"), 256))
    return ending.unionByName(inner).drop("whole_conv_id").withColumnRenamed("sha256", "ends_sha256")
