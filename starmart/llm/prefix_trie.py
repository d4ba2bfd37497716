"""Which conversations share their first turns: a trie over all conversations, built in range shards.

Conversations are sorted by their turns and cut into shards. Each shard numbers its distinct turns
and inserts its distinct turn sequences into a ternary search tree, the median first, so that the
tree is balanced. One pass over the nodes, children before parents, then sums up what their subtrees
hold. Only the nodes on the way to a shard's first and last sequence can also lie in other shards.
These few are merged afterwards; all others are final.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import broadcast_up_to, column, slices

DIGEST = 16  # bytes that stand for a turn
SHARD_BYTES = 4 << 20  # of such digests, in the largest shard
RUN = 1000  # conversation ids in one piece of text
WORD = r"[^\x20\x09-\x0D]+"
NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, key binary, parent_key binary, n_words long, chains array<long>, ends array<struct<first:long,ids:string>>")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def collect_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns``, an array of ``role`` and ``text``.

    Turns are ordered by turn number, NULL first, ties by role and text. NULL roles and texts count as
    empty. Rows without a conversation id are left out.
    """
    empty = F.lit("")
    turn = F.struct(column(turn_col).alias("turn"), F.coalesce(column(role_col), empty).alias("role"), F.coalesce(column(text_col), empty).alias("text"))
    ordered = turns.where(column(conv_col).isNotNull()).groupBy(column(conv_col).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


class TernaryTree:
    """A trie of number sequences in which the children of a node form a binary search tree.

    Node 0 is the empty sequence. A node's ancestors always have lower numbers than the node itself.
    """

    def __init__(self):
        self.turn, self.less, self.greater, self.first, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]

    def insert(self, sequence: list[int]) -> list[int]:
        """The nodes of a sequence from the root on, made where they are missing."""
        way, node = [0], 0
        for turn in sequence:
            links, at = self.first, node
            while child := links[at]:
                if turn == self.turn[child]:
                    break
                links, at = (self.less if turn < self.turn[child] else self.greater), child
            else:
                child = links[at] = len(self.turn)
                for values, value in ((self.turn, turn), (self.less, 0), (self.greater, 0), (self.first, 0), (self.parent, node), (self.depth, len(way))):
                    values.append(value)
            node = child
            way.append(node)
        return way


def medians_first(count: int) -> list[int]:
    """The positions 0 to count - 1, the middle of every range before both halves."""
    order, ranges = [], [(0, count)]
    for start, stop in ranges:
        if start < stop:
            middle = (start + stop) // 2
            order.append(middle)
            ranges += [(start, middle), (middle + 1, stop)]
    return order


def node_keys(digests: list[bytes]) -> list[bytes]:
    """A key for every prefix of a sequence of turns, the empty one first."""
    keys = [bytes(DIGEST)]
    for digest in digests:
        keys.append(hashlib.sha256(keys[-1] + digest).digest()[:DIGEST])
    return keys


def shard_nodes(part: pa.RecordBatch, chain: int) -> list[dict]:
    """The nodes of one shard, whose rows are sorted by ``path`` and ``conv_id``.

    A node that other shards may have too gets a ``key`` and sums over its own part alone, without
    other such nodes below it. ``chains`` tells on which ways, ``chain`` or the next one, it lies.
    """
    convs, paths, words = part["conv_id"].to_pylist(), part["path"].to_pylist(), part["words"].to_pylist()
    digests = np.frombuffer(b"".join(paths), f"S{DIGEST}")
    ids = np.unique(digests, return_inverse=True)[1].tolist()
    starts = [i for i in range(len(paths)) if not i or paths[i] != paths[i - 1]]  # of equal sequences
    offsets = np.cumsum([0, *(len(p) // DIGEST for p in paths)]).tolist()

    tree, n_words, ends, ways = TernaryTree(), {0: 0}, {}, {}
    for i in medians_first(len(starts)):
        at = starts[i]
        way = tree.insert(ids[offsets[at]:offsets[at + 1]])
        n_words.update(zip(way[1:], words[at], strict=True))
        ends[way[-1]] = convs[at:starts[i + 1] if i + 1 < len(starts) else len(convs)]
        if i in (0, len(starts) - 1):
            ways[i] = way

    shared: dict[int, dict] = {}  # nodes on the way to the first and the last sequence
    for side, i in enumerate(sorted(ways)):
        keys = node_keys([paths[starts[i]][j:j + DIGEST] for j in range(0, len(paths[starts[i]]), DIGEST)])
        for node, key in zip(ways[i], keys, strict=True):
            shared.setdefault(node, {"key": key, "chains": []})["chains"].append(chain + side)

    size = len(tree.turn)
    members, least = [0] * size, [2**63 - 1] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, own in ends.items():
        members[node], least[node] = len(own), own[0]
    for node in range(size - 1, -1, -1):
        up = tree.parent[node]
        if node not in shared:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * n_words[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
        if node:
            members[up] += members[node]
            least[up] = min(least[up], least[node])

    rows = []
    for node in range(size):
        own, up, border = ends.get(node, []), tree.parent[node], shared.get(node)
        row = {"conv_id": least[node], "depth": tree.depth[node], "n_convs": members[node], "n_children": children[node],
               "n_leaves": leaves[node], "saved_tokens": saved[node]}
        if node:
            row |= {"parent_key": shared[up]["key"]} if up in shared else {"parent_conv_id": least[up]}
        if border:
            pieces = [own[i:i + RUN] for i in range(0, len(own), RUN)]
            row |= border | {"n_words": n_words[node], "ends": [{"first": p[0], "ids": ",".join(map(str, p))} for p in pieces]}
        else:
            row["ends_sha256"] = hashlib.sha256(",".join(map(str, own)).encode()).hexdigest()
        rows.append(row)
    return rows


def hash_runs(batches):
    """SHA-256 of the joined texts of each key, whose rows follow each other in order; only one text is held at a time."""
    key, state = None, None
    for batch in batches:
        done = []
        for at, text in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if at == key:
                state.update(b",")
            else:
                if state:
                    done.append((key, state.hexdigest()))
                key, state = at, hashlib.sha256()
            state.update(text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["key", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])


def merge_borders(found: DataFrame) -> DataFrame:
    """Merge the nodes that several shards may have: one row per ``key``.

    They lie on chains from the root to the ends of shards. Each node adds its own part to one chain
    that it lies on, and a node's subtree is what such parts sum up to below it, over all its chains.
    """
    nodes = found.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.max("n_words").alias("n_words"),
        F.min(F.array_min("chains")).alias("owner"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    below = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    n_children = F.col("n_children") + F.coalesce("more", F.lit(0))
    nodes = nodes.join(below, "key", "left").withColumns({
        "n_children": n_children, "n_leaves": F.col("n_leaves") + (n_children == 0).cast("long"),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("n_words")}).drop("more").checkpoint()

    def owned(name: str) -> Column:
        return F.sum(F.when(F.col("chain") == F.col("owner"), F.col(name)).otherwise(0)).over(Window.partitionBy("chain").orderBy(F.desc("depth"))).alias(name)

    sums = found.select("key", F.explode("chains").alias("chain")).join(nodes.select("key", "owner", "depth", "n_leaves", "saved_tokens"), "key") \
        .select("key", owned("n_leaves"), owned("saved_tokens")).groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")])
    ends = found.select("key", F.explode("ends").alias("run")).select("key", "run.*").repartition("key").sortWithinPartitions("key", "first") \
        .select("key", "ids").mapInArrow(hash_runs, "key binary, ends_sha256 string")
    return nodes.drop("n_leaves", "saved_tokens").join(sums, "key").join(ends, "key", "left") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conversations`` has a distinct ``conv_id`` and its ``turns``, an array of ``role`` and ``text``;
    other columns are ignored. A conversation without turns belongs to the root alone. Returned are
    ``conv_id``, the smallest member; ``depth``, the number of turns; the parent's ``parent_conv_id``;
    ``n_convs``, the members; ``n_children``; ``n_leaves`` in the subtree; ``saved_tokens``, the words
    that the subtree's members need not repeat if each node's last text is stored once; and
    ``ends_sha256``, a digest of the ids of the members that end here. Equal conversations all count.
    An empty table gives an empty one. A conversation's turns must fit a row.
    """
    def digest(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * DIGEST))

    turns = F.coalesce("turns", F.array())
    paths = conversations.select("conv_id", F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
                                 F.transform(turns, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(WORD))).alias("words"))

    def build(batches):
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices([batch], "path", SHARD_BYTES):
                yield pa.RecordBatch.from_pylist(shard_nodes(part, shard), schema=schema)
                shard += 2

    schema = pa.schema([
        *((n, pa.int32() if n == "depth" else pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
        ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("n_words", pa.int64()), ("chains", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.struct([("first", pa.int64()), ("ids", pa.string())])))])
    found = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(build, NODE).checkpoint()

    borders = merge_borders(found.where("key is not null")).checkpoint()
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = found.where("key is null").select(*result, "parent_key").unionByName(
        borders.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*result, "parent_key"))
    parents = broadcast_up_to(500_000, borders.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")))
    return nodes.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")) \
        .select(*[F.col(c).cast("long").alias(c) if c != "ends_sha256" else F.col(c) for c in result])
