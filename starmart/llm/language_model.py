"""Language-model scores by context-tree weighting over bytes.

Texts are read as lower-case words joined by blanks. A byte is eight binary decisions, and each
decision has a context tree over the preceding bytes. Every node predicts with the
Krichevsky-Trofimov estimate of its counts, and weighting mixes the nodes of all depths by how well
each explained the training texts. The score is the sum over the bytes.

The tree stays distributed. Contexts that end in the same two bytes form a subtree, which one task
weights from the deepest contexts up; only the nodes of one or no preceding byte are shared by all.

A unigram model over words gives a baseline from the same training texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import add_columns, column, hash_words, slices, word_codes

DEPTH = 6  # preceding bytes; with the next one they fit a 64-bit key
SUBTREE = 2  # preceding bytes that all contexts of a subtree share
PARTS = 509  # groups of subtrees
END = 0xFF  # a byte that UTF-8 never uses
FREQUENT_WORDS = 1 << 17
FREQUENT_KEYS = 1 << 22  # the most whose probabilities are sent to all executors
OFTEN = 2  # times that such a key occurs at least, at every size of the training texts
HELD_KEYS = 1 << 22  # distinct keys after which a task passes its counts on
PART_BYTES = 16 << 20
TEXT_BYTES = 2 << 20  # read at once; looking up the contexts takes some fifty times this memory


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words joined by blanks, each text with an end mark: ``(bounds, bytes)``."""
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    joined = pc.binary_join(pc.ascii_split_whitespace(plain), " ").cast(pa.binary())
    marked = pc.binary_join_element_wise(joined, pa.scalar(bytes([END])), pa.scalar(b""))
    bounds = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset:marked.offset + len(marked) + 1].astype(np.int64)
    return bounds - bounds[0], np.frombuffer(marked.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]


def context_keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each place, the preceding bytes, the nearest in the highest bits, and in the lowest byte the one that stands there.

    Before a text stand end marks.
    """
    padded = np.concatenate([np.full(DEPTH, END, np.uint8), data, np.zeros(8 - DEPTH, np.uint8)])
    windows = np.ndarray(len(data), "<i8", padded, strides=(1,))
    keys = (windows & ((1 << 8 * DEPTH) - 1)) << 8
    keys |= data
    for i in range(DEPTH):
        at = bounds[:-1] + i
        keys[at[at < bounds[1:]]] |= ((1 << 8 * (DEPTH - i)) - 1) << 8
    return keys


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series for x + 7."""
    shift = np.log(x)
    for i in range(1, 7):
        shift += np.log(x + i)
    x = x + 7
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


class Level(NamedTuple):
    """The tree's nodes of one depth: a context and, in the lowest byte, a decision about the next byte."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weight: np.ndarray  # natural logarithm of the weighted probability of all that the node has seen
    share: np.ndarray  # of the node's own estimate in its prediction; the rest is its child's


def weigh(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> Level:
    """Sum the counts of equal nodes and weight each against its children, whose weights are ``below``."""
    known, which = np.unique(nodes, return_inverse=True)
    zeros, ones = np.bincount(which, zeros, len(known)), np.bincount(which, ones, len(known))
    own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)
    if below is None:
        return Level(known, zeros, ones, own, np.ones(len(known)))
    mixed = np.logaddexp(own, np.bincount(which, below, len(known))) - np.log(2)
    return Level(known, zeros, ones, mixed, np.exp(own - np.log(2) - mixed))


def decisions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the eight decisions that lead to each key's last byte, and which way they go."""
    places = np.arange(8)[:, None]
    symbols = keys & 0xFF
    return keys & ~0xFF | 1 << places | symbols >> (8 - places), symbols >> (7 - places) & 1


def shorten(nodes: np.ndarray) -> np.ndarray:
    """The same decisions with the farthest byte of their contexts left out."""
    return nodes >> 16 << 8 | nodes & 0xFF


def parents(level: Level) -> Level:
    return weigh(shorten(level.nodes), level.zeros, level.ones, level.weight)


def subtrees(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The levels of the subtrees that hold the keys, deepest first."""
    nodes, ways = decisions(keys)
    levels = [weigh(nodes.ravel(), (counts * (1 - ways)).ravel(), (counts * ways).ravel())]
    while len(levels) <= DEPTH - SUBTREE:
        levels.append(parents(levels[-1]))
    return levels


def predict(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """log10 probability of each key's last byte after its context, by all levels, deepest first.

    A decision never seen in a context is left to the longest part of the context that has seen it.
    """
    nodes, ways = decisions(keys)
    chance, found = np.full(nodes.shape, 0.5), np.zeros(nodes.shape, bool)
    for level in levels:
        if len(level.nodes):
            at = np.minimum(np.searchsorted(level.nodes, nodes), len(level.nodes) - 1)
            here = level.nodes[at] == nodes
            share = np.where(found, level.share[at], 1)
            own = (level.ones[at] + 0.5) / (level.zeros[at] + level.ones[at] + 1)
            chance = np.where(here, share * own + (1 - share) * chance, chance)
            found |= here
        nodes = shorten(nodes)
    return np.log10(np.where(ways == 1, chance, 1 - chance)).sum(0)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones: sorted numbers compress well so."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(column_: pa.ChunkedArray | pa.Array, kind: type = np.int64) -> np.ndarray:
    """The numbers of all rows of a packed column."""
    rows = [np.ascontiguousarray(np.frombuffer(v.as_buffer(), np.uint8).reshape(8, -1).T).view(kind).ravel() for v in column_]
    return np.concatenate([np.empty(0, kind), *rows])


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def part_of(keys):
    """The part of the tree that has a key; for numpy arrays."""
    return (keys >> 8 * (DEPTH + 1 - SUBTREE)) % PARTS


def sizes(counts: np.ndarray) -> np.ndarray:
    """Classes of counts, eight for each doubling."""
    return (8 * np.log2(counts)).astype(np.int64)


class ContextTree(NamedTuple):
    """``parts`` has the counts of every part of the tree, ``top`` the levels above all subtrees.

    ``keys`` are the most frequent ones, in order, and ``logs`` their log10 probabilities.
    """

    parts: DataFrame
    top: list[Level]
    keys: np.ndarray
    logs: np.ndarray


def train_tree(texts: DataFrame, text_col: str = "text") -> ContextTree:
    """Learn a context tree from all texts."""

    def count(batches):
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for part in slices(batches, "text", TEXT_BYTES):
            bounds, data = as_bytes(part["text"])
            found, times = np.unique(context_keys(data, bounds), return_counts=True)
            keys, counts = add_up(np.concatenate([keys, found]), np.concatenate([counts, times]))
            if len(keys) > HELD_KEYS:
                yield by_part(keys, counts)
                keys, counts = keys[:0], counts[:0]
        yield by_part(keys, counts)

    def by_part(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        parts = part_of(keys)
        order = np.argsort(parts, kind="stable")
        here, starts = np.unique(parts[order], return_index=True)
        packed = [[pack(x) for x in np.split(values[order], starts[1:])] if len(here) else [] for values in (keys, counts)]
        return pa.RecordBatch.from_arrays([pa.array(here, pa.int64()), *(pa.array(x, pa.binary()) for x in packed)], names=["part", "keys", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = add_up(unpack(table["keys"]), unpack(table["counts"]))
        highest = subtrees(keys, counts)[-1]
        row = [keys, counts, np.bincount(sizes(counts), minlength=512), *highest[:4]]
        return pa.table([table["part"].slice(0, 1), *(pa.array([pack(x)], pa.binary()) for x in row)], names=names)

    names = ["part", "keys", "counts", "sizes", "nodes", "zeros", "ones", "weight"]
    parts = texts.select(column(text_col).alias("text")).mapInArrow(count, "part long, keys binary, counts binary") \
        .groupBy("part").applyInArrow(merge, "part long, " + ", ".join(f"{n} binary" for n in names[1:])).checkpoint()
    found = parts.select(*names[3:]).toArrow()
    highest = Level(unpack(found["nodes"]), *(unpack(found[n], np.float64) for n in names[5:]), np.empty(0))
    top = []
    for _ in range(SUBTREE):
        highest = parents(highest)
        top.append(highest)
    least = int((np.cumsum(unpack(found["sizes"]).reshape(-1, 512).sum(0)[::-1])[::-1] > FREQUENT_KEYS).sum())
    least = max(least, int(sizes(np.array([OFTEN]))[0]))
    shared = texts.sparkSession.sparkContext.broadcast([tuple(level) for level in top])

    def frequent(batches):
        above = [Level(*level) for level in shared.value]
        for batch in batches:
            for i in range(batch.num_rows):
                keys, counts = (unpack(batch[c].slice(i, 1)) for c in ("keys", "counts"))
                often = keys[sizes(counts) >= least]
                logs = predict([*subtrees(keys, counts), *above], often).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(logs)], names=["key", "log"])

    best = parts.select("keys", "counts").mapInArrow(frequent, "key long, log float").toArrow()
    keys, logs = best["key"].to_numpy(), best["log"].to_numpy()
    order = np.argsort(keys)
    return ContextTree(parts.select("part", "keys", "counts"), top, keys[order], logs[order])


def look_up(texts: pa.Array, keys: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Per text, the sum of ``logs`` over its places with one of the sorted ``keys``, and the keys of its other places."""
    bounds, data = as_bytes(texts)
    wanted = context_keys(data, bounds)
    order = np.argsort(wanted)
    ordered = wanted[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    distinct = ordered[first]
    value = np.full(len(distinct), np.nan)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
        value = np.where(keys[at] == distinct, logs[at], np.nan)
    found = np.empty(len(wanted))
    found[order] = np.repeat(value, np.diff(first, append=len(wanted)))
    rare = np.flatnonzero(np.isnan(found))
    found[rare] = 0
    ends = np.searchsorted(rare, bounds).astype(np.int32)
    return np.add.reduceat(found, bounds[:-1]), pa.ListArray.from_arrays(pa.array(ends), pa.array(wanted[rare]))


def predict_rare(tree: ContextTree, keys: DataFrame) -> DataFrame:
    """``key`` and its log10 probability ``log`` for every distinct ``key``, each worked out in its part of the tree."""
    shared = keys.sparkSession.sparkContext.broadcast([tuple(level) for level in tree.top])

    def run(wanted: pa.Table, part: pa.Table) -> pa.Table:
        keys = wanted["key"].to_numpy()
        levels = [*subtrees(*add_up(unpack(part["keys"]), unpack(part["counts"]))), *(Level(*level) for level in shared.value)]
        return pa.table([pa.array(keys), pa.array(predict(levels, keys))], names=["key", "log"])

    part = F.shiftright("key", 8 * (DEPTH + 1 - SUBTREE)) % PARTS
    return keys.select("key").distinct().withColumn("part", part).groupBy("part") \
        .cogroup(tree.parts.groupBy("part")).applyInArrow(run, "key long, log double")


def count_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word occurs: ``key`` (a hash of the word) and ``n``."""

    def run(batches):
        for part in slices(batches, "text", PART_BYTES):
            _, codes, words = word_codes(part["text"])
            times = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(hash_words(words).view(np.int64)[times > 0]), pa.array(times[times > 0])],
                                             names=["key", "n"])

    return texts.select(column(text_col).alias("text")).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, training: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every text with models learned from ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by word frequencies) and ``score`` (by the context tree).
    NULL counts as an empty text. Input columns in ``keep`` (default: all) are passed on; those with
    the names above are replaced. The counts of the most frequent words and the probabilities of the
    most frequent bytes in context are sent to the executors; the others are joined to theirs.
    """
    words = count_words(training, text_col).checkpoint()
    texts = training.count()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    seen = totals["n"] + texts
    scale = np.log10(seen + 0.1 * (totals["distinct"] + (texts > 0) + 1))
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow().sort_by("key")
    frequent = top["key"].to_numpy(), np.log10(top["n"].to_numpy() + 0.1)
    tree = train_tree(training, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, (tree.keys, tree.logs)))

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        (keys, logs), known_bytes = shared.value
        bounds, codes, words = word_codes(part[text_col])
        hashed = hash_words(words).view(np.int64)
        at = np.minimum(np.searchsorted(keys, hashed), max(0, len(keys) - 1))
        known = keys[at] == hashed if len(keys) else np.zeros(len(hashed), bool)
        value = np.where(known, logs[at], -1.0) if len(keys) else np.full(len(hashed), -1.0)
        rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
        rare = ~known[codes]
        ends = np.concatenate([[0], np.cumsum(np.bincount(rows[rare], minlength=part.num_rows))]).astype(np.int32)
        scores, contexts = look_up(part[text_col], *known_bytes)
        return [pa.array(np.diff(bounds) + 1), pa.array(np.bincount(rows[~rare], minlength=part.num_rows)),
                pa.array(np.bincount(rows, value[codes], part.num_rows), pa.float64()), pa.array(scores),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(hashed[codes[rare]])), contexts]

    names = {"n_tokens", "n_known", "train_tokens", "base_score", "score"}
    passed = [c for c in docs.columns if c.lower() not in names and (keep is None or c in keep)]
    found = add_columns(docs, text_col, "n_tokens long, _known long, _base double, score double, _rare array<long>, _contexts array<long>", work, passed, TEXT_BYTES) \
        .withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = found.select("_row", F.explode("_rare").alias("key")).join(words, "key").groupBy("_row") \
        .agg(F.count(F.lit(1)).alias("_more"), F.sum(F.log10(F.col("n") + 0.1) + 1).alias("_gain"))
    contexts = found.select("_row", F.explode("_contexts").alias("key"))
    unlike = contexts.join(predict_rare(tree, contexts), "key").groupBy("_row").agg(F.sum("log").alias("_log"))
    end = float(np.log10(texts + 0.1))
    base = F.col("_base") + F.coalesce("_gain", F.lit(0.0)) + end - F.col("n_tokens") * float(scale)
    return found.join(rare, "_row", "left").join(unlike, "_row", "left").select(
        *[column(c) for c in passed], "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(seen).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("_log", F.lit(0.0))).alias("score"))
