"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson number of times, with its source's target repetition rate as
the mean. The draw is a hash of the row, so a rerun or a recomputed task repeats it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import broadcast_up_to, column, named, numbered

LARGEST_RATE = 64


def uniform(seed: int, *keys: Column | str) -> Column:
    """A number in (0, 1) from a hash of the keys."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson distribution at 0, 1, 2, ..., as far as doubles tell it from 1."""
    top = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log_p = acc["log_p"] + F.log(rate) - F.log(k)
        return F.struct(log_p.alias("log_p"),
                        F.array_append(acc["steps"], F.element_at(acc["steps"], -1) + F.exp(log_p)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), top), start, add, lambda acc: acc["steps"])) \
        .otherwise(F.array().cast("array<double>"))


def poisson_copies(draw: Column, steps: Column, draws: Column, seed: int) -> Column:
    """The sum of ``draws`` Poisson numbers, each found by inverting the distribution at a draw of its own.

    Such a sum is itself a Poisson number, so a rare source with a huge rate needs no long distribution.
    """
    def inverted(u: Column) -> Column:
        return F.size(F.filter(steps, lambda step: u > step))

    more = F.when(draws > 1, F.aggregate(F.sequence(F.lit(2), draws), F.lit(0), lambda n, k: n + inverted(uniform(seed, draw, k))))
    return inverted(draw) + F.coalesce(more, F.lit(0))


def repetition_rates(docs: DataFrame, source_col: str = "source", weights: dict[str | None, float] | None = None,
                     flattening: float = 0.5, size: float = 1.0) -> DataFrame:
    """Per source, the mean number of copies that brings it to its share of the mixture.

    ``weights`` gives target weights by source; sources without one are left out. By default a
    source weighs its row count to the power ``flattening``: 1 keeps the natural mixture, 0 makes
    all sources equal. The mixture has ``size`` times as many rows as the input, on average.
    """
    counted = docs.groupBy(column(source_col).alias("_source")).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    if weights is None:
        weighed = counted.withColumn("_weight", F.pow(F.col("_rows").cast("double"), F.lit(float(flattening))))
    else:
        given = counted.sparkSession.createDataFrame([(name, float(weight)) for name, weight in weights.items()], "_name string, _weight double")
        weighed = counted.join(F.broadcast(given), F.col("_source").cast("string").eqNullSafe(F.col("_name"))).drop("_name")
    totals = weighed.agg(F.sum("_weight").alias("_weights")).crossJoin(counted.agg(F.sum("_rows").alias("_all"))).first()
    if not totals["_weights"]:
        return weighed.select("_source", F.lit(0.0).alias("rate"))
    scale = size * totals["_all"] / totals["_weights"]
    return weighed.select("_source", (F.col("_weight") * F.lit(scale) / F.col("_rows")).alias("rate"))


def mix_sources(docs: DataFrame, key_cols: tuple[str, ...] = ("doc_id", "text"), source_col: str = "source",
                weights: dict[str | None, float] | None = None, flattening: float = 0.5, size: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random order over all partitions.

    Adds the column ``copy`` (1, 2, ...); a column of that name is replaced, all others are kept whatever their names. Rows alike in all
    ``key_cols`` are repeated alike. NULL is a source of its own, NULL keys and texts count as
    values, and an empty table gives an empty table. Only one row per source is joined to the
    documents, so a source that holds most rows needs no splitting.
    """
    rates = repetition_rates(docs, source_col, weights, flattening, size)
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_RATE), F.lit(1)).cast("int")
    steps = broadcast_up_to(10_000, rates.select("_source", draws.alias("_draws"), poisson_steps(F.col("rate") / draws).alias("_steps")))
    columns = [c for c in docs.columns if c.lower() != "copy"]
    # The documents' columns bear numbers until the end, so that none can clash with a column made here.
    drawn = docs.select(*numbered(columns), uniform(seed, *[column(c) for c in key_cols]).alias("_draw"), column(source_col).alias("_own")) \
        .join(steps, F.col("_own").eqNullSafe(F.col("_source"))) \
        .withColumn("_copies", poisson_copies(F.col("_draw"), F.col("_steps"), F.col("_draws"), seed))
    repeated = drawn.where("_copies > 0").select(*map(str, range(len(columns))), "_draw",
                                                 F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    placed = repeated.withColumn("_place", F.xxhash64(F.lit(seed + 1), F.col("_draw"), F.col("copy")))
    return placed.repartition(F.col("_place")).sortWithinPartitions(F.xxhash64("_place"), "_place") \
        .select(*named(columns), "copy")
