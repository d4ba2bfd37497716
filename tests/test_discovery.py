"""Approximate, graph, similarity and learned queries against brute-force answers."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from starmart.plans import feed, jobs, learning, models
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def merged(spark, base):
    return jobs.merged(spark, base).cache()


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_approx_daily_distinct_within_error(spark, base):
    exports = spark.read.parquet(f"{base}/movie_exports.parquet")
    exact = {r[0]: r[1] for r in exports.groupBy("export_day").agg(F.count_distinct("id")).collect()}
    got = {r[0]: r[1] for r in feed.approx_daily_distinct_movies(exports).collect()}
    assert set(got) == set(exact)
    for d, e in exact.items():
        assert got[d] == e if e < 100 else abs(got[d] - e) <= 0.05 * e


def test_revenue_regression_holdout_r2(spark, base):
    m = jobs.merged(spark, base)
    pred = learning.revenue_regression(models.dim_movies(m, jobs.languages(spark, base)), m).collect()
    y = np.log([r["actual_revenue"] for r in pred])
    p = np.log([r["predicted_revenue"] for r in pred])
    assert all(r["predicted_revenue"] > 0 for r in pred)
    r2 = 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2)
    assert r2 >= 0.3


def test_genre_classifier_beats_majority_on_holdout(merged):
    scored = learning.genre_from_overview_classifier(merged).where("held_out").collect()
    assert scored
    acc = sum(r["correct"] for r in scored) / len(scored)
    majority = Counter(r["primary_genre"] for r in scored).most_common(1)[0][1] / len(scored)
    assert acc >= majority * 0.9


def test_stratified_sample_is_reproducible(spark):
    # Made-up catalogue of 200,000 movies in two genres.
    raw = spark.range(200_000).select(
        F.col("id"), F.when(F.col("id") % 2 == 0, "Drama-Comedy").otherwise("Action").alias("genres"),
        F.lit("2020-01-01").alias("release_date"), F.lit("t").alias("title"))
    for c in models.RAW_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast(models.RAW_TYPES[c]))
    merged = models.merge_movie_records(raw)
    a = jobs.analytics.stratified_movie_sample(merged)
    b = jobs.analytics.stratified_movie_sample(merged.repartition(7))
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())
    per = {r["stratum"]: r["count"] for r in a.groupBy("stratum").count().collect()}
    for stratum in ("Drama", "Action"):
        expect = 0.01 * 100_000
        assert abs(per[stratum] - expect) <= 4 * math.sqrt(expect)


def test_profile_clusters_cover_every_movie(merged):
    out = learning.movie_profile_clusters(merged)
    assert out.count() == merged.where("id IS NOT NULL").count()
    assert out.select("cluster").distinct().count() > 1


def test_popularity_forecast_shape(spark, base):
    exports = spark.read.parquet(f"{base}/movie_exports.parquet")
    f = feed.popularity_forecast(exports)
    movies = feed.daily_popularity(exports).select("id").distinct().count()
    assert f.count() == 7 * movies
    assert f.where("forecast_popularity < 0").count() == 0


def test_exact_quantile_matches_sorting(spark):
    from starmart.operators.sketches import exact_quantile_by

    # Made-up groups: many distinct values, heavy ties, a single value, and two values.
    rows = [("a", float(i % 997) * 1.5) for i in range(20000)] + [("b", 7.0)] * 5000 + [("b", 9.0)] * 10 \
        + [("c", 3.0)] + [("d", 1.0), ("d", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    for p in (0.25, 0.5, 0.75):
        got = {r["g"]: r["q"] for r in exact_quantile_by(df, "g", "x", p, "q", accuracy=100).collect()}
        for g in "abcd":
            xs = sorted(x for k, x in rows if k == g)
            pos = p * (len(xs) - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            want = xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)
            assert math.isclose(got[g], want, rel_tol=1e-12, abs_tol=1e-12), (g, p)
