"""Queries over the daily export feed (``movie_exports``).

The feed has one row per movie and export day, with exact repeats from
reloads and rows that arrive days late. Per-movie windows are partitioned by
id after the feed is reduced to one value per (id, day), so a busy movie holds
at most one row per calendar day in its window.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import hours_after_day_start, week_start
from starmart.operators.sketches import approx_distinct_by
from starmart.sources.keyed import KeyedTables
from starmart.sources.tables import TableStore

FEED_COLUMNS = ["id", "export_day", "loaded_at", "popularity", "vote_average", "vote_count", "revenue", "status"]
MEASURES = ["popularity", "vote_average", "vote_count", "revenue", "status"]


def dedup_exports(exports: DataFrame) -> DataFrame:
    """The feed without exact repeated rows."""
    return exports.select(*FEED_COLUMNS).dropDuplicates()


def late_arrival_report(exports: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Rows, late rows and the greatest delay per export day."""
    d = dedup_exports(exports).select("export_day", hours_after_day_start("loaded_at", "export_day").alias("delay"))
    return (d.groupBy("export_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay") > late_after_hours, 1)).alias("late_rows"),
                 F.max("delay").alias("max_delay_hours")))


def daily_popularity(exports: DataFrame) -> DataFrame:
    """Mean non-NULL popularity per (id, export day); days without a value are absent."""
    return (dedup_exports(exports).where(F.col("popularity").isNotNull())
            .groupBy("id", "export_day").agg(F.avg("popularity").alias("daily_popularity")))


def popularity_moving_average(exports: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean of each movie's daily popularity over ``days`` calendar days."""
    d = daily_popularity(exports).withColumn("_day", F.unix_date("export_day"))
    w = Window.partitionBy("id").orderBy("_day").rangeBetween(-(days - 1), 0)
    return d.select("id", "export_day", "daily_popularity",
                    F.avg("daily_popularity").over(w).alias("ma7"),
                    F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))


def popularity_spikes(exports: DataFrame, factor: float = 2.0) -> DataFrame:
    """Days whose popularity is at least ``factor`` times the previous exported day's."""
    d = daily_popularity(exports)
    w = Window.partitionBy("id").orderBy("export_day")
    x = d.select("id", "export_day", F.col("daily_popularity").alias("popularity"),
                 F.lag("export_day").over(w).alias("previous_day"),
                 F.lag("daily_popularity").over(w).alias("previous_popularity"))
    x = x.where((F.col("previous_popularity") > 0) & (F.col("popularity") >= F.lit(factor) * F.col("previous_popularity")))
    return x.select("id", "export_day", "previous_day", "previous_popularity", "popularity",
                    (F.col("popularity") / F.col("previous_popularity")).alias("ratio"))


def daily_popularity_chart(exports: DataFrame, places: int = 100) -> DataFrame:
    """The most popular movies of every calendar day, with their rank the day before and their days on the chart.

    A movie keeps its latest popularity over days without an export. The last place among a day's own
    exports bounds the chart from below, so only rows that reach it are ranked.
    """
    last = exports.agg(F.max("export_day")).first()[0]
    known = exports.where(F.col("popularity").isNotNull() & ~F.isnan("popularity")).groupBy("id", "export_day") \
        .agg(F.max(F.struct("loaded_at", "popularity"))["popularity"].alias("popularity"))
    by_id, by_place = Window.partitionBy("id"), (F.desc("popularity"), "id")
    until = F.coalesce(F.date_sub(F.lead("export_day").over(by_id.orderBy("export_day")), 1), F.lit(last).cast("date"))
    held = known.withColumn("_until", until).checkpoint()
    exported = held.withColumn("_place", F.row_number().over(Window.partitionBy("export_day").orderBy(*by_place)))
    least = exported.where(F.col("_place") <= places).groupBy(F.col("export_day").alias("day")) \
        .agg(F.when(F.count(F.lit(1)) == places, F.min("popularity")).alias("_least"))  # one row per calendar day
    spread = held.select("id", "popularity", F.explode(F.sequence("export_day", "_until")).alias("day")) \
        .join(F.broadcast(least), "day", "left").where(F.col("_least").isNull() | (F.col("popularity") >= F.col("_least")))
    chart = spread.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*by_place))).where(F.col("rank") <= places)
    days = by_id.orderBy("day")
    return chart.select("day", "rank", "id", "popularity",
                        F.when(F.lag("day").over(days) == F.date_sub("day", 1), F.lag("rank").over(days)).alias("previous_rank"),
                        F.row_number().over(days).alias("days_on_chart"))


def daily_status(exports: DataFrame) -> DataFrame:
    """Greatest non-NULL status per (id, export day)."""
    return (dedup_exports(exports).where(F.col("status").isNotNull())
            .groupBy("id", "export_day").agg(F.max("status").alias("status")))


def status_versions(daily: DataFrame) -> DataFrame:
    """Type-2 versions from one status per (id, day): a version starts where the status changes."""
    w = Window.partitionBy("id").orderBy("export_day")
    starts = daily.withColumn("_prev", F.lag("status").over(w)) \
                  .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("status")))
    return starts.select("id", "status", F.col("export_day").alias("valid_from"),
                         F.lead("export_day").over(w).alias("valid_to")) \
                 .withColumn("is_current", F.col("valid_to").isNull())


def movie_status_history(exports: DataFrame) -> DataFrame:
    """Type-2 history of each movie's release status with validity intervals."""
    return status_versions(daily_status(exports))


def status_tables(store: TableStore) -> KeyedTables:
    """The kept status of every id and day, and the history made from it."""
    return KeyedTables(store, "id", {"daily_status": "id long, export_day date, status string",
                                     "status_history": "id long, status string, valid_from date, valid_to date, is_current boolean"})


def update_status_history(store: TableStore, exports: DataFrame) -> None:
    """Bring new export rows, however late, into the status history kept in ``store``.

    The greatest status of each id and day is kept, so a late row can change, split or join versions
    that are closed already. Only the buckets of ids in ``exports`` are walked and written again, and
    rows that came before change nothing.
    """
    tables, new = status_tables(store), daily_status(exports).checkpoint()
    buckets = tables.touched(new)
    if buckets:
        daily = tables.read("daily_status", buckets).unionByName(new.select("id", "export_day", "status")) \
            .groupBy("id", "export_day").agg(F.max("status").alias("status")).checkpoint()
        tables.update({"daily_status": daily, "status_history": status_versions(daily)}, buckets)


def daily_box_office(exports: DataFrame) -> DataFrame:
    """What each movie earned since its last exported day, from its cumulative revenue.

    A day's figure is the revenue loaded last (ties: the greatest); NULL, NaN and 0 are unknown and left out.
    """
    known = exports.where(F.col("revenue").isNotNull() & ~F.isnan("revenue") & (F.col("revenue") != 0))
    figures = known.groupBy("id", "export_day").agg(F.max(F.struct("loaded_at", "revenue"))["revenue"].alias("revenue_to_date"))
    w = Window.partitionBy("id").orderBy("export_day")
    return figures.select("id", "export_day", "revenue_to_date", (F.col("revenue_to_date") - F.lag("revenue_to_date").over(w)).alias("earned"),
                          F.date_diff("export_day", F.lag("export_day").over(w)).alias("days"))


def latest_exports(exports: DataFrame) -> DataFrame:
    """Per id, the latest export (greatest day, then loaded_at); ties take each column's greatest non-NULL.

    One aggregation: the max of struct(day, loaded_at, value) picks the value of
    the latest rows, and NULL sorts below any value, so a non-NULL value wins a tie.
    """
    ts = [F.col("export_day"), F.col("loaded_at")]
    aggs = [F.max(F.struct(*ts)).alias("_k")] + [F.max(F.struct(*ts, F.col(c).alias("v"))).alias(f"_{c}")
                                                 for c in MEASURES]
    per = exports.groupBy("id").agg(*aggs)
    return per.select("id", F.col("_k.export_day").alias("export_day"), F.col("_k.loaded_at").alias("loaded_at"),
                      *[F.col(f"_{c}.v").alias(c) for c in MEASURES])


def upsert_movie_exports(merged: DataFrame, exports: DataFrame) -> DataFrame:
    """Merged movies with each measure replaced by its latest non-NULL exported value.

    Exports of ids without a merged movie are ignored; movies without exports are unchanged.
    """
    latest = latest_exports(exports).select("id", *[F.col(c).alias(f"_new_{c}") for c in MEASURES])
    j = merged.join(latest, "id", "left")
    return j.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in MEASURES else F.col(c)
                      for c in merged.columns])


def orphan_exports(merged: DataFrame, exports: DataFrame) -> DataFrame:
    """Export ids that have no merged movie, with their row counts (side report of the upsert)."""
    return (exports.join(merged.select("id"), "id", "left_anti")
            .groupBy("id").agg(F.count(F.lit(1)).alias("rows")))


@F.pandas_udf(T.StringType())
def double_text(s: pd.Series) -> pd.Series:
    """Shortest text that reads back as the same double (Python ``repr``), Arrow-batched."""
    return s.map(lambda v: None if v != v or v is None else repr(float(v)))


def merged_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id and changed measure column: the old and new values as text."""
    o = old.where(F.col("id").isNotNull()).select("id", *[F.col(c).alias(f"o_{c}") for c in MEASURES])
    n = new.where(F.col("id").isNotNull()).select("id", *[F.col(c).alias(f"n_{c}") for c in MEASURES])
    j = o.join(n, "id")

    def text(c, col):
        return col if c == "status" else double_text(col)

    cells = [F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")),
                    F.struct(F.lit(c).alias("column_name"), text(c, F.col(f"o_{c}")).alias("old_value"),
                             text(c, F.col(f"n_{c}")).alias("new_value")))
             for c in MEASURES]
    return j.select("id", F.explode(F.array_compact(F.array(*cells))).alias("d")) \
            .select("id", "d.column_name", "d.old_value", "d.new_value")


def daily_active_movies(exports: DataFrame, merged: DataFrame) -> DataFrame:
    """Distinct movies exported per day, how many are catalogue movies, and their share."""
    ids = merged.where(F.col("id").isNotNull()).select("id").distinct()
    catalogue = ids.count()
    marked = exports.select("export_day", "id").distinct().join(
        ids.withColumn("_known", F.lit(True)), "id", "left")
    per = marked.groupBy("export_day").agg(F.count("id").alias("movies"),
                                           F.count(F.when(F.col("_known"), 1)).alias("known_movies"))
    share = F.col("known_movies") / F.lit(float(catalogue)) if catalogue else F.lit(None).cast("double")
    return per.select("export_day", "movies", "known_movies", share.alias("share"))


def approx_daily_distinct_movies(exports: DataFrame) -> DataFrame:
    """Approximate distinct movies per export day (exact below 100)."""
    return approx_distinct_by(exports, "export_day", "id", "movies_estimate", rsd=0.01, exact_below=100)


def weekly_genre_popularity(exports: DataFrame, genre_bridge: DataFrame) -> DataFrame:
    """Mean non-NULL popularity per genre and week (Monday), counting a movie in each of its genres.

    The feed is first reduced to one (sum, count) per movie and week, so a
    movie with a large share of the feed sends at most one row per week into
    the join with its genres; the mean is then rebuilt from the sums.
    """
    per_week = (dedup_exports(exports).where(F.col("popularity").isNotNull())
                .groupBy("id", week_start("export_day").alias("week"))
                .agg(F.sum("popularity").alias("_s"), F.count(F.lit(1)).alias("_n")))
    j = per_week.join(genre_bridge.select("id", "genre"), "id")
    return j.groupBy("genre", "week").agg(F.sum("_n").alias("rows"),
                                          (F.sum("_s") / F.sum("_n")).alias("avg_popularity"))

def popularity_forecast(exports: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast each movie's popularity for the ``horizon`` days after its last export day.

    Per movie, a least-squares line through its daily values (built-in
    regression aggregates, one pass) is damped towards the mean of its last
    seven daily values as the horizon grows; forecasts are never negative.
    A movie with a single day keeps that value.
    """
    d = daily_popularity(exports).withColumn("x", F.unix_date("export_day").cast("double"))
    w_last = Window.partitionBy("id").orderBy(F.col("x").desc())
    recent = d.withColumn("_r", F.row_number().over(w_last)).where(F.col("_r") <= 7) \
              .groupBy("id").agg(F.avg("daily_popularity").alias("level"))
    fit = d.groupBy("id").agg(F.regr_slope("daily_popularity", "x").alias("slope"),
                              F.max("x").alias("last_x"), F.max("export_day").alias("last_day"),
                              F.count(F.lit(1)).alias("n"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    f = fit.join(recent, "id").select("id", "slope", "last_day", "level", steps)
    damp = F.pow(F.lit(0.8), F.col("horizon"))
    trend = F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("horizon") * damp
    return f.select("id", F.date_add("last_day", F.col("horizon")).alias("forecast_day"),
                    F.col("horizon").cast("int").alias("horizon"),
                    F.greatest(F.col("level") + trend, F.lit(0.0)).alias("forecast_popularity"))


FEED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("export_day", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("status", T.StringType()),
])
