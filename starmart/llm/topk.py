"""Exact top-k search by inner product, pruned block by block.

Candidate vectors are kept in blocks of consecutive rows. For every component a block knows its
greatest and least value, which bound the inner product of a query with any vector of the block.
A query opens its blocks in order of that bound and stops when the next bound falls below its
k-th best score, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import column

BLOCK = 256


def quantise(vector: Column, scale: float = 64.0) -> Column:
    """``floor(scale * x)`` for each component; NULL if one is NULL or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products of rows; floats are used while they hold every sum."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def in_blocks(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order vectors so that those of one block point in similar directions."""
    signs = vectors[:, :62] > 0
    order = np.lexsort((ids, signs @ (1 << np.arange(signs.shape[1], dtype=np.int64))[::-1]))
    return ids[order], vectors[order]


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best vectors for each query, itself left out: ``(query row, id, score)``.

    Ties go to the smaller id.
    """
    by_id = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)  # rank by id, to break ties
    place[by_id] = np.arange(len(ids))
    own = np.searchsorted(ids[by_id], query_ids)
    own = np.where(ids[by_id][np.minimum(own, len(ids) - 1)] == query_ids, own, -1)

    starts = np.arange(0, len(ids), BLOCK)
    greatest, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = products(np.maximum(queries, 0), greatest) + products(np.minimum(queries, 0), least)
    order = np.argsort(-bounds, axis=1, kind="stable")
    # Score and rank by id share one integer: greater is better. Scores too large for that take numbers of any length.
    span = len(ids)
    lowest = products(np.maximum(queries, 0), least) + products(np.minimum(queries, 0), greatest)
    reach = max(int(bounds.max(initial=0)), -int(lowest.min(initial=0)))
    number, none = (np.int64, np.iinfo(np.int64).min) if (reach + 1) * span < 2**63 else (object, -(2**127))
    best = np.full((len(queries), k), none, number)
    live = np.arange(len(queries))
    for step in range(len(starts)):
        block = order[live, step]
        kth = best[live].min(axis=1)
        open_ = (kth == none) | (bounds[live, block] >= kth // span)
        live, block = live[open_], block[open_]
        if not len(live):
            break
        for b in np.unique(block):
            rows, at = live[block == b], slice(starts[b], starts[b] + BLOCK)
            keys = products(queries[rows], vectors[at]).astype(number) * span + (span - 1 - place[at])
            keys[place[at] == own[rows, None]] = none
            both = np.concatenate([best[rows], keys], axis=1)
            best[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
    row, at = np.nonzero(best != none)
    keys = best[row, at]
    return row, ids[by_id][(span - 1 - keys % span).astype(np.int64)], (keys // span).astype(np.int64)


def packed(vectors: DataFrame, group: str, rows: int, width: int) -> DataFrame:
    """Pack vectors into rows of about ``rows`` vectors each: group number, ids and components."""
    count = vectors.count()
    groups = max(1, -(-count // rows))

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, parts = table["_id"].to_numpy(), table["_vector"].combine_chunks()
        lengths = np.diff(parts.offsets.to_numpy())
        matrix = np.zeros((len(ids), width), np.int64)
        matrix[np.repeat(np.arange(len(ids)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = \
            parts.flatten().to_numpy()
        ids, matrix = in_blocks(ids, matrix)
        return pa.table({group: table["_group"][:1], "ids": [ids.tobytes()], "vectors": [matrix.tobytes()]})

    return vectors.select(F.pmod(F.xxhash64("_id"), F.lit(groups)).alias("_group"), "_id", "_vector") \
        .groupBy("_group").applyInArrow(run, f"{group} long, ids binary, vectors binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector",
          shard_rows: int = 8192, chunk_rows: int = 2048) -> DataFrame:
    """For each query the ``k`` greatest inner products: ``query_id``, ``rank`` (from 1), ``id``, ``score``.

    Components are whole numbers (see :func:`quantise`). A vector with the query's id is not its
    own result; ties go to the smaller id. NULL vectors take no part, shorter vectors count as
    padded with zeros, and an empty side gives an empty table. Shards of candidates meet chunks of
    queries pairwise; each pair passes on ``k`` rows per query at most.
    """
    def plain(df: DataFrame) -> DataFrame:
        return df.select(column(id_col).cast("long").alias("_id"), column(vector_col).cast("array<bigint>").alias("_vector")) \
            .where("_id is not null and _vector is not null")

    candidates, wanted = plain(vectors), plain(queries)
    width = candidates.unionAll(wanted).agg(F.max(F.size("_vector"))).first()[0] or 1
    chunks = packed(wanted, "chunk", chunk_rows, width)
    numbers = max(1, -(-wanted.count() // chunk_rows))
    shards = packed(candidates, "shard", shard_rows, width) \
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(numbers - 1).cast("long"))))
    pairs = chunks.withColumnsRenamed({"ids": "query_ids", "vectors": "queries"}).join(shards, "chunk") \
        .select("query_ids", "queries", "ids", "vectors")
    tasks = numbers * max(1, -(-candidates.count() // shard_rows))
    pairs = pairs.repartition(tasks)

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries_, ids, vectors_ = (np.frombuffer(c[row].as_buffer(), np.int64) for c in batch.columns)
                which, found, scores = search(query_ids, queries_.reshape(-1, width), ids, vectors_.reshape(-1, width), k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[which]), pa.array(found), pa.array(scores)],
                                                 names=["query_id", "id", "score"])

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.mapInArrow(run, "query_id long, id long, score long") \
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")
