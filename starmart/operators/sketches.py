"""Approximate aggregates: distinct counts, frequent items and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.star import broadcast_if_small


def approx_distinct_by(df: DataFrame, group: str, col: str, out: str, rsd: float = 0.01,
                       exact_below: int = 100) -> DataFrame:
    """Approximate distinct ``col`` per ``group`` (HyperLogLog++), exact for small groups.

    Groups whose estimate is under twice ``exact_below`` are recounted exactly,
    so any group with fewer than ``exact_below`` distinct values is exact. The
    recount only touches those small groups' rows.
    """
    est = df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias("_est"))
    small = est.where(F.col("_est") < 2 * exact_below).select(group)
    exact = (df.join(broadcast_if_small(small, 1_000_000), group)
             .where(F.col(col).isNotNull()).select(group, col).distinct()
             .groupBy(group).agg(F.count(F.lit(1)).alias("_exact")))
    return est.join(exact, group, "left").select(group, F.coalesce("_exact", "_est").cast("long").alias(out))


def _misra_gries(col: str, counters: int):
    def summarize(batches):
        import pandas as pd

        total = None
        for pdf in batches:
            vc = pdf[col].dropna().value_counts()
            total = vc if total is None else total.add(vc, fill_value=0)
        if total is None or total.empty:
            return
        total = total.sort_values(ascending=False)
        # Misra-Gries reduction: subtract the (k+1)-th largest count, keep positives.
        cut = total.iloc[counters] if len(total) > counters else 0
        kept = total[total > cut] - cut
        yield pd.DataFrame({"item": kept.index.astype(str), "count": kept.values.astype("int64")})

    return summarize


def heavy_hitters(df: DataFrame, col: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Items whose frequency may reach ``support`` of the rows, with lower-bound estimates.

    Each partition keeps a Misra-Gries summary of ceil(1/error) counters (its
    count minus at most n_p/(k+1)); summaries are summed per item in one small
    shuffle, so every estimate lies in [f - error*N, f]. Items with an estimate
    of at least (support - error)*N are returned: every item of frequency at
    least support*N appears, and none under (support - error)*N.
    """
    n = df.where(F.col(col).isNotNull()).count()
    k = int(math.ceil(1.0 / error))
    schema = T.StructType([T.StructField("item", T.StringType()), T.StructField("count", T.LongType())])
    summaries = df.select(F.col(col).cast("string").alias(col)).mapInPandas(_misra_gries(col, k), schema)
    est = summaries.groupBy("item").agg(F.sum("count").alias("estimate"))
    return est.where(F.col("estimate") >= F.lit((support - error) * n))


def approx_quantiles(df: DataFrame, group: str, col: str, probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` per group (rank error about n/accuracy) with exact counts."""
    q = F.percentile_approx(col, F.array(*[F.lit(p) for p in probs]), accuracy)
    per = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_v").alias("v"))
    return per.select(group, "n", F.explode(pairs).alias("_p")).select(group, F.col("_p.q").alias("q"), "n",
                                                                        F.col("_p.v").alias("value"))


def exact_quantile_by(df: DataFrame, group: str, col: str, p: float, out: str, accuracy: int = 10_000) -> DataFrame:
    """Exact p-quantile of ``col`` per group, linear interpolation at 0-based position p*(n-1).

    Two passes instead of gathering a group's values: approximate quantiles
    (rank error about n/accuracy) bracket the wanted ranks with a window
    [lo, hi]; the rows below the window are only counted, and the distinct
    values inside it (with their counts) are ranked exactly. A group whose
    window misses the ranks (possible only if the sketch errs beyond its
    bound) is recomputed with the plain exact aggregate.
    """
    src = df.select(group, F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    margin = 3.0 / accuracy
    bounds = src.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", F.lit(max(0.0, p - margin)), accuracy).alias("lo"),
        F.percentile_approx("v", F.lit(min(1.0, p + margin)), accuracy).alias("hi"))
    pos = (F.col("n") - 1).cast("double") * F.lit(p)
    bounds = bounds.withColumn("r1", F.floor(pos).cast("long")).withColumn("r2", F.ceil(pos).cast("long")) \
                   .withColumn("frac", pos - F.floor(pos))
    tagged = src.join(broadcast_if_small(bounds, 1_000_000), group)
    below = tagged.groupBy(group).agg(F.count(F.when(F.col("v") < F.col("lo"), 1)).alias("below"))
    inside = (tagged.where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
              .groupBy(group, "v").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy(group).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("upto", F.sum("c").over(w)).join(below, group).join(
        bounds.select(group, "r1", "r2", "frac"), group)
    # Value at 0-based rank r: the first distinct value whose running count passes r.
    start = F.col("below") + F.col("upto") - F.col("c")
    end = F.col("below") + F.col("upto")

    def at(r):
        return F.min(F.when((start <= F.col(r)) & (F.col(r) < end), F.col("v")))

    picked = ranked.groupBy(group).agg(at("r1").alias("x1"), at("r2").alias("x2"), F.first("frac").alias("frac"))
    value = F.col("x1") + (F.col("x2") - F.col("x1")) * F.col("frac")
    found = picked.where(F.col("x1").isNotNull() & F.col("x2").isNotNull()).select(group, value.alias(out))
    missing = bounds.select(group).join(found.select(group), group, "left_anti")
    fallback = src.join(missing, group).groupBy(group).agg(F.percentile("v", F.lit(p)).alias(out))
    return found.unionByName(fallback)
