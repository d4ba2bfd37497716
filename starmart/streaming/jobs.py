"""Structured Streaming jobs over the raw movie records and the export feed.

Sources are folders of Parquet files read with ``readStream`` (new files are
picked up as they land). Each job runs until the files present are processed
(``availableNow``) and keeps its progress in a checkpoint folder, so a
restarted job resumes where it stopped. Sinks are written per micro-batch
with ``foreachBatch`` in an idempotent way: a batch replayed after a failure
overwrites its own output or recomputes the same keyed rows, so no row is
lost or counted twice. Keyed results are order-independent because every
combine step is a maximum (merge, latest measures) or a recount over
de-duplicated rows (daily statistics).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import epoch_day_start_micros
from starmart.operators.reshape import merge_duplicates
from starmart.plans import feed, models
from starmart.sources.keyed import KeyedTables
from starmart.sources.tables import TableStore, _Fs, fresh_dir


def stream_source(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files in ``folder`` (optionally only names matching ``glob``).

    ``glob`` may also name a table that is a folder of part files.
    """
    r = spark.readStream.schema(schema)
    if glob in _Fs(spark).list_names(folder):
        folder, glob = f"{folder.rstrip('/')}/{glob}", None
    if glob:
        r = r.option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    return r.parquet(folder)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available in micro-batches with ``handler`` and stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _exists(spark: SparkSession, path: str) -> bool:
    return _Fs(spark).exists(path)


class AppendOnlyDistinct:
    """An append-only Parquet table that never stores a row twice.

    Rows of batch ``n`` live under ``batch_id=n``, partitioned by the month of
    ``day_col``. A batch keeps only rows not stored by an earlier batch (a
    null-safe anti join that reads just the months present in the batch). A
    replayed batch finds its committed folder and reuses it, so it adds
    nothing twice.
    """

    def __init__(self, spark: SparkSession, path: str, day_col: str, schema: T.StructType):
        self.spark, self.path, self.day_col, self.schema = spark, path.rstrip("/"), day_col, schema
        self._stored_schema = T.StructType(list(schema.fields) + [T.StructField("_month", T.StringType()),
                                                                  T.StructField("batch_id", T.LongType())])

    def _month(self):
        return F.date_format(F.col(self.day_col), "yyyy-MM")

    def stored(self) -> DataFrame | None:
        if not _exists(self.spark, self.path):
            return None
        return self.spark.read.schema(self._stored_schema).option("basePath", self.path).parquet(self.path)

    def read_days(self, cols: list[str], days: list, before_batch: int | None = None) -> DataFrame | None:
        """Stored rows of the given days (optionally only from batches before ``before_batch``)."""
        seen = self.stored()
        if seen is None:
            return None
        months = sorted({d.strftime("%Y-%m") for d in days})
        seen = seen.where(F.col("_month").isin(months) & F.col(self.day_col).isin(days))
        if before_batch is not None:
            seen = seen.where(F.col("batch_id") < before_batch)
        return seen.select(*cols)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.select(*self.schema.fieldNames()).dropDuplicates()
        cols = rows.columns
        days = [r[0] for r in rows.select(self.day_col).distinct().collect()]  # at most one row per calendar day
        seen = self.read_days(cols, days, before_batch=batch_id) if days else None
        if seen is not None:
            cond = [rows[c].eqNullSafe(seen[c]) for c in cols]
            rows = rows.join(seen, cond, "left_anti")
        out = f"{self.path}/batch_id={batch_id}"
        month_schema = T.StructType(list(self.schema.fields) + [T.StructField("_month", T.StringType())])
        if not _exists(self.spark, f"{out}/_SUCCESS"):
            # A committed folder from an earlier attempt of this batch already holds the same rows;
            # only a folder left half-written by a failed attempt is rewritten.
            # Several tasks share a month, so a batch of one month is not written by a single task.
            rows.withColumn("_month", self._month()).repartition("_month", F.pmod(F.xxhash64(*cols), F.lit(16))) \
                .write.mode("overwrite").partitionBy("_month").parquet(out)
        return self.spark.read.schema(month_schema).parquet(out).select(*cols)

    def read(self, cols: list[str]) -> DataFrame:
        seen = self.stored()
        if seen is None:
            raise FileNotFoundError(self.path)
        return seen.select(*cols)


def stream_dedup_exports(spark: SparkSession, source: str, glob: str | None = "movie_exports.parquet",
                         target: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each distinct export row once, in an append-only table, whatever the batch order."""
    target = target or fresh_dir(spark, "stream-dedup")
    table = AppendOnlyDistinct(spark, f"{target}/exports_distinct", "export_day", feed.FEED_SCHEMA)
    src = stream_source(spark, source, feed.FEED_SCHEMA, glob, files_per_batch).select(*feed.FEED_COLUMNS)
    run_batches(src, lambda b, i: table.add(b, i), f"{target}/_checkpoints/dedup")
    return table.read(feed.FEED_COLUMNS)


def stream_latest_measures(spark: SparkSession, source: str, glob: str | None = "movie_exports.parquet",
                           target: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Each movie's latest exported measures, upserted into a keyed table after every batch."""
    store = TableStore(spark, target or fresh_dir(spark, "stream-latest"))
    tables = KeyedTables(store, "id", {"latest_measures": feed.FEED_SCHEMA})
    src = stream_source(spark, source, feed.FEED_SCHEMA, glob, files_per_batch).select(*feed.FEED_COLUMNS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = feed.latest_exports(batch).select(*feed.FEED_COLUMNS).checkpoint()
        if buckets := tables.touched(latest):
            tables.update({"latest_measures": feed.latest_exports(tables.read("latest_measures", buckets).unionByName(latest))}, buckets)

    run_batches(src, upsert, f"{store.root}/_checkpoints/latest")
    return tables.read("latest_measures")


def stream_movie_status_history(spark: SparkSession, source: str, glob: str | None = "movie_exports.parquet",
                                target: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The type-2 history of release statuses, kept current from the export stream, late rows included.

    Taking in a batch twice changes nothing, so a restart neither loses nor repeats rows.
    """
    store = TableStore(spark, target or fresh_dir(spark, "stream-status"))
    src = stream_source(spark, source, feed.FEED_SCHEMA, glob, files_per_batch).select(*feed.FEED_COLUMNS)
    run_batches(src, lambda batch, _: feed.update_status_history(store, batch), f"{store.root}/_checkpoints/status")
    return feed.status_tables(store).read("status_history")


def _merged_tables(store: TableStore) -> KeyedTables:
    fields = [T.StructField(c, T.DateType() if c == "release_date" else models.RAW_TYPES[c]) for c in models.MERGED_COLUMNS]
    return KeyedTables(store, "id", {"merged_movies": T.StructType(fields)})


def _merge_batch(store: TableStore, batch: DataFrame) -> DataFrame:
    """Combine a batch's merge with the stored one, in the buckets of its ids; returns the whole merged table."""
    tables, partial = _merged_tables(store), models.merge_movie_records(batch).checkpoint()
    if buckets := tables.touched(partial):
        both = tables.read("merged_movies", buckets).unionByName(partial)
        tables.update({"merged_movies": merge_duplicates(both, "id", models.MERGED_COLUMNS).select(*models.MERGED_COLUMNS)}, buckets)
    return tables.read("merged_movies")


def stream_merge_movie_records(spark: SparkSession, source: str, glob: str | None = "movies.parquet",
                               target: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the merged movie table current as raw records stream in.

    After each batch the batch's merge is combined with the stored merged
    table by another per-column maximum, which does not depend on batch
    boundaries or order and gives the same table when a batch is replayed.
    """
    store = TableStore(spark, target or fresh_dir(spark, "stream-merge"))
    src = stream_source(spark, source, models.RAW_SCHEMA, glob, files_per_batch)
    run_batches(src, lambda b, i: _merge_batch(store, b), f"{store.root}/_checkpoints/merge")
    return _merged_tables(store).read("merged_movies")


def dimension_tokens(merged: DataFrame) -> DataFrame:
    """The three token dimensions as (dimension, token, token_id) rows."""
    parts = [
        models.dim_credits(merged).select(F.lit("credits").alias("dimension"), F.col("credits").alias("token"),
                                          F.col("credits_id").alias("token_id")),
        models.dim_genres(merged).select(F.lit("genres").alias("dimension"), F.col("genre").alias("token"),
                                         F.col("genre_id").alias("token_id")),
        models.dim_production_companies(merged).select(
            F.lit("production_companies").alias("dimension"), F.col("production_company").alias("token"),
            F.col("production_company_id").alias("token_id")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_dimension_tokens(spark: SparkSession, source: str, glob: str | None = "movies.parquet",
                            target: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Keep the three token dimensions current while raw records stream in.

    Tokens come from the merged lists, so a token that only an earlier record
    carried disappears once the merge replaces that list.
    """
    store = TableStore(spark, target or fresh_dir(spark, "stream-dims"))
    src = stream_source(spark, source, models.RAW_SCHEMA, glob, files_per_batch)

    def update(batch: DataFrame, batch_id: int) -> None:
        merged = _merge_batch(store, batch)
        store.write("dimension_tokens", dimension_tokens(merged))

    run_batches(src, update, f"{store.root}/_checkpoints/dims")
    return store.read("dimension_tokens")


def on_time(allowed_late_days: int = 7):
    """True when a row arrived before midnight UTC starting export_day + allowed_late_days + 1."""
    deadline = epoch_day_start_micros("export_day") + F.lit((allowed_late_days + 1) * 86_400_000_000)
    return F.unix_micros("loaded_at") < deadline


def daily_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("export_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("movies"),
        F.avg("popularity").alias("avg_popularity"), F.max("popularity").alias("max_popularity"))


def stream_daily_popularity(spark: SparkSession, source: str, glob: str | None = "movie_exports.parquet",
                            target: str | None = None, files_per_batch: int | None = None,
                            allowed_late_days: int = 7) -> DataFrame:
    """Daily popularity statistics of the de-duplicated feed, rows up to seven days late accepted.

    Lateness is judged per row (loaded_at against its export_day), so the
    result depends only on the rows. Later rows go to a side table. Days
    touched by a batch are recounted from the stored distinct rows, which
    keeps the distinct movie count exact across batches and restarts.
    """
    target = target or fresh_dir(spark, "stream-daily")
    store = TableStore(spark, target)
    distinct = AppendOnlyDistinct(spark, f"{target}/exports_distinct", "export_day", feed.FEED_SCHEMA)
    late = AppendOnlyDistinct(spark, f"{target}/late_rows", "export_day", feed.FEED_SCHEMA)
    src = stream_source(spark, source, feed.FEED_SCHEMA, glob, files_per_batch).select(*feed.FEED_COLUMNS)
    ok = on_time(allowed_late_days)

    def update(batch: DataFrame, batch_id: int) -> None:
        late.add(batch.where(~ok), batch_id)
        fresh = distinct.add(batch.where(ok), batch_id)
        days = [r[0] for r in fresh.select("export_day").distinct().collect()]  # one row per calendar day
        if not days:
            return
        recount = daily_stats(distinct.read_days(feed.FEED_COLUMNS, days))
        if store.exists("daily_popularity"):
            kept = store.read("daily_popularity").where(~F.col("export_day").isin(days))
            recount = kept.unionByName(recount)
        store.write("daily_popularity", recount)

    run_batches(src, update, f"{target}/_checkpoints/daily")
    if not store.exists("daily_popularity"):
        return spark.createDataFrame([], "export_day date, rows long, movies long, avg_popularity double, "
                                         "max_popularity double")
    return store.read("daily_popularity")


def stream_enrich_exports(spark: SparkSession, source: str, dim_movie: DataFrame,
                          glob: str | None = "movie_exports.parquet", target: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Each export row with the title and language label of its movie (a stream-static left join).

    The sink is Spark's file sink, whose commit log makes each batch's files
    visible exactly once, also after a restart.
    """
    target = target or fresh_dir(spark, "stream-enrich")
    movies = dim_movie.where(F.col("id").isNotNull()).select("id", "title", "orig_language")
    src = stream_source(spark, source, feed.FEED_SCHEMA, glob, files_per_batch).select(*feed.FEED_COLUMNS)
    out = src.join(movies, "id", "left").select(*feed.FEED_COLUMNS, "title", "orig_language")
    q = (out.writeStream.format("parquet").option("path", f"{target}/enriched_exports")
         .option("checkpointLocation", f"{target}/_checkpoints/enrich").outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{target}/enriched_exports")


def stream_enrich_exports_job(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Enrich the export stream of ``base`` with the movie dimension built from the same folder."""
    from starmart.plans import jobs

    target = target or fresh_dir(spark, "stream-enrich")
    dim = TableStore(spark, target).write("dim_movies", models.dim_movies(jobs.merged(spark, base),
                                                                          jobs.languages(spark, base)))
    return stream_enrich_exports(spark, base, dim, target=target)
