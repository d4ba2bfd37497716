"""Streams over multi-file sources: batch order, restarts and replays give the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import feed, models
from starmart.streaming import jobs as streaming
from tests.conftest import data_root
from tests.oracle import rows


def _split(df, folder, parts, seed):
    """Write ``df`` as ``parts`` Parquet files in a shuffled row order."""
    df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _stage(src_files, src_dir, dst_dir, names):
    os.makedirs(dst_dir, exist_ok=True)
    for n in names:
        os.link(os.path.join(src_dir, n), os.path.join(dst_dir, n))


@pytest.fixture(scope="module")
def odd_tables(spark):
    base = os.path.join(data_root(), "odd")
    return (spark.read.parquet(f"{base}/movies.parquet"), spark.read.parquet(f"{base}/movie_exports.parquet"),
            spark.read.parquet(f"{base}/languages.parquet"))


def _two_runs(spark, df, job, parts=4):
    """Run ``job`` on the first half of the files, restart it with all files; return the final result."""
    work = tempfile.mkdtemp(prefix="stream-")
    files = _split(df, f"{work}/all", parts, 3)
    src = f"{work}/src"
    _stage(files, f"{work}/all", src, files[: parts // 2])
    target = f"{work}/target"
    job(spark, src, glob="*.parquet", target=target, files_per_batch=1)
    _stage(files, f"{work}/all", src, files[parts // 2:])
    return job(spark, src, glob="*.parquet", target=target, files_per_batch=1)


def test_dedup_exports_restart(spark, odd_tables):
    _, exports, _ = odd_tables
    got = _two_runs(spark, exports, streaming.stream_dedup_exports)
    want = exports.select(*feed.FEED_COLUMNS).distinct()
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_merge_movie_records_restart(spark, odd_tables):
    movies, _, _ = odd_tables
    got = _two_runs(spark, movies, streaming.stream_merge_movie_records)
    assert rows(got.toPandas()) == rows(models.merge_movie_records(movies).toPandas())


def test_latest_measures_restart(spark, odd_tables):
    _, exports, _ = odd_tables
    got = _two_runs(spark, exports, streaming.stream_latest_measures)
    assert rows(got.toPandas()) == rows(feed.latest_exports(exports).toPandas())


def test_dimension_tokens_drop_replaced_tokens(spark, odd_tables):
    movies, _, _ = odd_tables
    got = _two_runs(spark, movies, streaming.stream_dimension_tokens)
    want = streaming.dimension_tokens(models.merge_movie_records(movies))
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_daily_popularity_restart_and_late_rows(spark, odd_tables):
    _, exports, _ = odd_tables
    got = _two_runs(spark, exports, streaming.stream_daily_popularity)
    distinct = exports.select(*feed.FEED_COLUMNS).distinct()
    want = streaming.daily_stats(distinct.where(streaming.on_time(7)))
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_replayed_batch_writes_nothing_twice(spark, odd_tables):
    _, exports, _ = odd_tables
    work = tempfile.mkdtemp(prefix="replay-")
    table = streaming.AppendOnlyDistinct(spark, f"{work}/t", "export_day", feed.FEED_SCHEMA)
    batch = exports.select(*feed.FEED_COLUMNS)
    table.add(batch, 0)
    table.add(batch, 0)
    table.add(batch, 1)
    assert table.read(feed.FEED_COLUMNS).count() == batch.distinct().count()


def test_enrich_exports_left_join(spark, odd_tables):
    movies, exports, langs = odd_tables
    work = tempfile.mkdtemp(prefix="enrich-")
    files = _split(exports, f"{work}/src", 3, 5)
    assert files
    dim = models.dim_movies(models.merge_movie_records(movies), langs)
    got = streaming.stream_enrich_exports(spark, f"{work}/src", dim, glob="*.parquet", target=f"{work}/t",
                                          files_per_batch=1)
    want = exports.select(*feed.FEED_COLUMNS).join(
        dim.where("id IS NOT NULL").select("id", "title", "orig_language"), "id", "left").select(
        *feed.FEED_COLUMNS, "title", "orig_language")
    assert rows(got.toPandas()) == rows(want.toPandas())


@pytest.mark.parametrize("job", [streaming.stream_dedup_exports, streaming.stream_latest_measures, streaming.stream_movie_status_history])
def test_a_table_may_be_a_folder_of_part_files(spark, odd_tables, scratch, job):
    exports = odd_tables[1].select(*feed.FEED_COLUMNS)
    exports.coalesce(1).write.parquet(f"{scratch}/one")
    part = next(f for f in os.listdir(f"{scratch}/one") if f.startswith("part-"))
    os.makedirs(f"{scratch}/file")
    os.link(f"{scratch}/one/{part}", f"{scratch}/file/movie_exports.parquet")
    exports.repartition(3).write.parquet(f"{scratch}/folder/movie_exports.parquet")
    got = rows(job(spark, f"{scratch}/folder").toPandas())
    assert got and got == rows(job(spark, f"{scratch}/file").toPandas())


def test_streamed_movies_may_be_a_folder_of_part_files(spark, odd_tables, scratch):
    movies, _, _ = odd_tables
    movies.repartition(3).write.parquet(f"{scratch}/movies.parquet")
    want = streaming.dimension_tokens(models.merge_movie_records(movies))
    assert rows(streaming.stream_dimension_tokens(spark, scratch).toPandas()) == rows(want.toPandas())


def test_enriched_exports_may_come_from_folders_of_part_files(spark, odd_tables, scratch):
    for name, table in zip(("movies", "movie_exports", "languages"), odd_tables):
        table.repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    got = streaming.stream_enrich_exports_job(spark, scratch)
    assert rows(got.select(*feed.FEED_COLUMNS).toPandas()) == rows(odd_tables[1].select(*feed.FEED_COLUMNS).toPandas())
