"""Properties of the models on generated raw records (made-up values drawn by Hypothesis)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.plans import analytics, models, refresh, star_paths
from tests.oracle import rows

TOKENS = ["Ann", "Bob", "ann", " Bob", "", "Zoë", "Drama", "X-Y"]
DATES = ["2020-01-05", "2020-1-5", " 2019-12-31 ", "2019-02-30", "NA", "", None, "1999-7-04"]

token_list = st.one_of(st.none(), st.lists(st.sampled_from(TOKENS), min_size=1, max_size=5).map("-".join))
record = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(["A", "B", "NA", "Ä", ""])),
    token_list, token_list, token_list,
    st.sampled_from(DATES),
    st.one_of(st.none(), st.sampled_from([0.0, 10.0, 250.5, -3.0, float("nan")])),
    st.one_of(st.none(), st.sampled_from([0.0, 5.0, 1000.0])),
    st.sampled_from(["en", "fr", "EN", "zz", None]),
)
COLS = ["id", "title", "genres", "production_companies", "credits", "release_date", "budget", "revenue",
        "original_language"]
LANGS = [("en", "English"), ("fr", "French")]

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _raw(spark, recs):
    data = [tuple(dict(zip(COLS, r)).get(c) for c in models.RAW_COLUMNS) for r in recs]
    return spark.createDataFrame(data, models.RAW_SCHEMA)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=12))
def test_staging_size_and_fact_grain(spark, recs):
    merged = models.merge_movie_records(_raw(spark, recs)).cache()
    stg = models.stg_movies(merged)
    expected = analytics.fanout_size_report(merged).agg(F.sum("staging_rows")).first()[0] or 0
    assert stg.count() == expected
    assert models.fct_movies_data(merged).count() == expected
    assert stg.distinct().count() == expected


@SETTINGS
@given(st.lists(record, min_size=1, max_size=12))
def test_merge_is_idempotent_and_order_free(spark, recs):
    merged = models.merge_movie_records(_raw(spark, recs))
    as_raw = merged.withColumn("release_date", F.date_format("release_date", "yyyy-MM-dd"))
    for c in ("poster_path", "backdrop_path"):
        as_raw = as_raw.withColumn(c, F.lit(None).cast("string"))
    again = models.merge_movie_records(as_raw.select(*models.RAW_COLUMNS))
    assert rows(again.toPandas()) == rows(merged.toPandas())
    shuffled = models.merge_movie_records(_raw(spark, list(reversed(recs))).repartition(3))
    assert rows(shuffled.toPandas()) == rows(merged.toPandas())


@SETTINGS
@given(st.lists(record, min_size=1, max_size=12))
def test_keys_unique_and_fact_keys_resolve(spark, recs):
    merged = models.merge_movie_records(_raw(spark, recs)).cache()
    langs = spark.createDataFrame(LANGS, "alpha2 string, English string")
    report = refresh.star_integrity_check(
        models.dim_movies(merged, langs), models.dim_credits(merged), models.dim_genres(merged),
        models.dim_production_companies(merged), models.fct_movies_data(merged))
    assert all(r["violations"] == 0 for r in report.collect())


@SETTINGS
@given(st.lists(record, min_size=1, max_size=12))
def test_star_paths_equal_direct_marts(spark, recs):
    merged = models.merge_movie_records(_raw(spark, recs)).cache()
    langs = spark.createDataFrame(LANGS, "alpha2 string, English string")
    pairs = [
        (star_paths.mart_productions_through_star(merged, langs), models.mart_productions(merged, langs)),
        (star_paths.mart_genres_through_star(merged, langs), models.mart_genres(merged, langs)),
        (star_paths.mart_actors_through_star(merged, langs), models.mart_actors(merged, langs)),
        (star_paths.fact_through_dimensions(merged, langs), models.fct_movies_data(merged)),
    ]
    for through_star, direct in pairs:
        assert rows(through_star.toPandas()) == rows(direct.toPandas())
