"""How a new load differs from the previous one, before it replaces the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIDES = ["before", "after"]


def _value_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """How often each column holds each value in either load; NULL counts as a value.

    Numbers are kept as ``number``, with ``whole`` to tell large integers apart, and texts by digest.
    """
    def value(field: T.StructField):
        c = F.col(field.name)
        numeric = isinstance(field.dataType, T.NumericType)
        return F.struct(
            F.lit(field.name).alias("column_name"), (F.lit(None) if numeric else F.sha2(c.cast("string"), 256)).cast("string").alias("text"),
            (c if numeric else F.lit(None)).cast("double").alias("number"),
            (c if isinstance(field.dataType, T.IntegralType) else F.lit(None)).cast("long").alias("whole"))

    values = F.explode(F.array(*[value(f) for f in before.schema.fields])).alias("v")
    both = before.select(values, F.lit(1).alias("before"), F.lit(0).alias("after")).unionAll(
        after.select(*before.columns).select(values, F.lit(0).alias("before"), F.lit(1).alias("after")))
    return both.groupBy("v.column_name", "v.text", "v.number", "v.whole").agg(*[F.sum(s).alias(s) for s in SIDES])


def _distances(counts: DataFrame) -> DataFrame:
    """Per number column, the greatest gap between the two loads' shares of values up to any number.

    The values are sorted over all tasks. Each task adds up its own range, starting from the sums of
    the ranges before it, so no column passes through one task.
    """
    placed = counts.repartitionByRange("column_name", "number", "whole").withColumn("part", F.spark_partition_id()).checkpoint()
    ranges = placed.groupBy("column_name", "part").agg(*[F.sum(s).alias(f"{s}_here") for s in SIDES])
    so_far, whole = Window.partitionBy("column_name").orderBy("part"), Window.partitionBy("column_name")
    starts = ranges.select("column_name", "part", *[(F.sum(f"{s}_here").over(so_far) - F.col(f"{s}_here")).alias(f"{s}_start") for s in SIDES],
                           *[F.sum(f"{s}_here").over(whole).alias(f"{s}_all") for s in SIDES])
    inside = Window.partitionBy("column_name", "part").orderBy("number", "whole")
    share = [(F.col(f"{s}_start") + F.sum(s).over(inside)) / F.nullif(F.col(f"{s}_all"), F.lit(0)) for s in SIDES]
    return placed.join(F.broadcast(starts), ["column_name", "part"]).select("column_name", F.abs(share[0] - share[1]).alias("gap")) \
        .groupBy("column_name").agg(F.max("gap").alias("distance"))


def load_drift_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two loads column by column: one row per column of ``before``.

    ``null_share_before`` and ``null_share_after`` are the shares of NULL rows, ``unseen_share`` that of
    the new load's values which the column never held before, and ``distance`` (numbers only) the
    Kolmogorov-Smirnov distance of the two loads' values. A share of nothing is NULL.
    """
    counts = _value_counts(before, after).checkpoint()
    known = F.coalesce("text", F.col("number").cast("string")).isNotNull()

    def share(part, of):
        return F.sum(part) / F.nullif(F.sum(of), F.lit(0))

    shares = counts.groupBy("column_name").agg(
        *[share(F.when(known, 0).otherwise(F.col(s)), F.col(s)).alias(f"null_share_{s}") for s in SIDES],
        share(F.when(known & (F.col("before") == 0), F.col("after")).otherwise(0), F.when(known, F.col("after")).otherwise(0)).alias("unseen_share"))
    columns = before.sparkSession.createDataFrame([(c,) for c in before.columns], "column_name string")
    return columns.join(shares, "column_name", "left").join(_distances(counts.where("number is not null")), "column_name", "left")
