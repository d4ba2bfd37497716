"""Runnable jobs over a folder of input tables.

Every job takes a ``SparkSession`` and the folder holding the input Parquet
tables (``movies.parquet``, ``languages.parquet``, ...) and returns a
DataFrame. Jobs whose result is a published table write it to a fresh table
folder under the cluster's shared checkpoint folder (or ``target`` when given)
and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analytics, catalogue, discovery, feed, learning, models, partners
from starmart.sources.tables import TableStore, fresh_dir, read_table


def _store(spark: SparkSession, target: str | None) -> TableStore:
    return TableStore(spark, target or fresh_dir(spark, "star"))


def merged(spark: SparkSession, base: str) -> DataFrame:
    return models.merge_movie_records(read_table(spark, base, "movies"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "languages")


def normalize_missing_markers(spark: SparkSession, base: str) -> DataFrame:
    return models.normalize_missing_markers(read_table(spark, base, "movies"))


def merge_movie_records(spark: SparkSession, base: str) -> DataFrame:
    return merged(spark, base)


def stg_movies(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("stg_movies", models.stg_movies(merged(spark, base)))


def dim_movies(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("dim_movies", models.dim_movies(merged(spark, base), languages(spark, base)))


def dim_credits(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("dim_credits", models.dim_credits(merged(spark, base)))


def dim_genres(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("dim_genres", models.dim_genres(merged(spark, base)))


def dim_production_companies(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("dim_production_companies",
                                       models.dim_production_companies(merged(spark, base)))


def fct_movies_data(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("fct_movies_data", models.fct_movies_data(merged(spark, base)))


def fct_movie_money(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("fct_movie_money", models.fct_movie_money(merged(spark, base)))


def link_partner_movies(spark: SparkSession, base: str) -> DataFrame:
    return partners.link_partner_movies(merged(spark, base), read_table(spark, base, "partner_movies"))


def fill_movies_from_partner(spark: SparkSession, base: str) -> DataFrame:
    movies, offers = merged(spark, base).checkpoint(), read_table(spark, base, "partner_movies")
    return partners.fill_movies_from_partner(movies, offers, partners.link_partner_movies(movies, offers))


def new_partner_films(spark: SparkSession, base: str) -> DataFrame:
    offers = read_table(spark, base, "partner_movies")
    return partners.new_partner_films(offers, partners.link_partner_movies(merged(spark, base), offers))


def movie_documents(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One JSON document per movie, written and read back."""
    return catalogue.write_documents(catalogue.movie_documents(merged(spark, base).checkpoint(), languages(spark, base)), _store(spark, target))


def mart_movies(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    dm = models.dim_movies(merged(spark, base), languages(spark, base))
    return _store(spark, target).write("mart_movies", models.mart_movies(dm))


def mart_genres(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("mart_genres", models.mart_genres(merged(spark, base), languages(spark, base)))


def mart_productions(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("mart_productions",
                                       models.mart_productions(merged(spark, base), languages(spark, base)))


def mart_actors(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    return _store(spark, target).write("mart_actors", models.mart_actors(merged(spark, base), languages(spark, base)))


def movie_genre_bridge(spark: SparkSession, base: str) -> DataFrame:
    return models.movie_genre_bridge(merged(spark, base))


def movie_credit_bridge(spark: SparkSession, base: str) -> DataFrame:
    return models.movie_credit_bridge(merged(spark, base))


def movie_company_bridge(spark: SparkSession, base: str) -> DataFrame:
    return models.movie_company_bridge(merged(spark, base))


def movie_keyword_bridge(spark: SparkSession, base: str) -> DataFrame:
    return models.movie_keyword_bridge(merged(spark, base))


# Reports over the merged movies, marts and bridges.

def _exports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movie_exports")


def _mart_genres(spark: SparkSession, base: str) -> DataFrame:
    return models.mart_genres(merged(spark, base), languages(spark, base))


def _dim_movies(spark: SparkSession, base: str) -> DataFrame:
    return models.dim_movies(merged(spark, base), languages(spark, base))


def genre_year_summary(spark: SparkSession, base: str) -> DataFrame:
    return analytics.genre_year_summary(_mart_genres(spark, base))


def company_revenue_leaders(spark: SparkSession, base: str) -> DataFrame:
    return analytics.company_revenue_leaders(merged(spark, base), languages(spark, base))


def actor_career_span(spark: SparkSession, base: str) -> DataFrame:
    return analytics.actor_career_span(merged(spark, base))


def language_market_share(spark: SparkSession, base: str) -> DataFrame:
    return analytics.language_market_share(_dim_movies(spark, base))


def top_movies_per_year(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_movies_per_year(_dim_movies(spark, base))


def cumulative_releases_by_year(spark: SparkSession, base: str) -> DataFrame:
    return analytics.cumulative_releases_by_year(merged(spark, base))


def genre_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    return analytics.genre_yoy_growth(_mart_genres(spark, base))


def genre_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    return analytics.genre_cooccurrence(merged(spark, base))


def actor_pair_collaborations(spark: SparkSession, base: str) -> DataFrame:
    return analytics.actor_pair_collaborations(merged(spark, base))


def genre_language_year_cube(spark: SparkSession, base: str) -> DataFrame:
    return analytics.genre_language_year_cube(_mart_genres(spark, base))


def region_rollup_movies(spark: SparkSession, base: str) -> DataFrame:
    return analytics.region_rollup_movies(merged(spark, base), read_table(spark, base, "countries"),
                                          read_table(spark, base, "lang_to_countries"))


def language_country_reach(spark: SparkSession, base: str) -> DataFrame:
    return analytics.language_country_reach(merged(spark, base), read_table(spark, base, "countries"),
                                            read_table(spark, base, "lang_to_countries"))


def runtime_percentiles_by_genre(spark: SparkSession, base: str) -> DataFrame:
    return analytics.runtime_percentiles_by_genre(_mart_genres(spark, base))


def budget_band_returns(spark: SparkSession, base: str) -> DataFrame:
    return analytics.budget_band_returns(_dim_movies(spark, base))


def keyword_frequency(spark: SparkSession, base: str) -> DataFrame:
    return analytics.keyword_frequency(merged(spark, base))


def recommendation_edges(spark: SparkSession, base: str) -> DataFrame:
    return analytics.recommendation_edges(merged(spark, base))


def dangling_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return analytics.dangling_recommendations(analytics.recommendation_edges(merged(spark, base)))


def reciprocal_recommendations(spark: SparkSession, base: str) -> DataFrame:
    m = merged(spark, base)
    return analytics.reciprocal_recommendations(analytics.recommendation_edges(m), m)


def status_by_year(spark: SparkSession, base: str) -> DataFrame:
    return analytics.status_by_year(merged(spark, base))


def movies_by_release_month(spark: SparkSession, base: str) -> DataFrame:
    return analytics.movies_by_release_month(merged(spark, base))


def actor_genre_affinity(spark: SparkSession, base: str) -> DataFrame:
    return analytics.actor_genre_affinity(merged(spark, base))


def fanout_size_report(spark: SparkSession, base: str) -> DataFrame:
    return analytics.fanout_size_report(merged(spark, base))


def unmatched_language_codes(spark: SparkSession, base: str) -> DataFrame:
    return analytics.unmatched_language_codes(merged(spark, base), languages(spark, base))


def lookup_seed_audit(spark: SparkSession, base: str) -> DataFrame:
    return analytics.lookup_seed_audit(languages(spark, base), read_table(spark, base, "countries"),
                                       read_table(spark, base, "lang_to_countries"))


def stratified_movie_sample(spark: SparkSession, base: str) -> DataFrame:
    return analytics.stratified_movie_sample(merged(spark, base))


def validate_movie_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Quarantine table of failed raw records, written beside the raw table."""
    bad = analytics.validate_movie_records(read_table(spark, base, "movies"))
    return _store(spark, target).write("movies_quarantine", bad)


def data_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    return analytics.data_quality_profile(read_table(spark, base, "movies"))


# Graph, similarity, search and approximate queries.

def recommendation_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return discovery.recommendation_pagerank(merged(spark, base))


def recommendation_components(spark: SparkSession, base: str) -> DataFrame:
    return discovery.recommendation_components(merged(spark, base))


def co_credit_components(spark: SparkSession, base: str) -> DataFrame:
    return discovery.co_credit_components(merged(spark, base))


def actor_distance(spark: SparkSession, base: str) -> DataFrame:
    return discovery.actor_distance(merged(spark, base))


def heavy_hitter_actors(spark: SparkSession, base: str) -> DataFrame:
    return discovery.heavy_hitter_actors(merged(spark, base))


def approx_distinct_actors_by_year(spark: SparkSession, base: str) -> DataFrame:
    return discovery.approx_distinct_actors_by_year(merged(spark, base))


def approx_budget_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return discovery.approx_budget_quantiles(merged(spark, base))


def near_duplicate_overviews(spark: SparkSession, base: str) -> DataFrame:
    return discovery.near_duplicate_overviews(merged(spark, base))


def similar_movies_by_keywords(spark: SparkSession, base: str) -> DataFrame:
    return discovery.similar_movies_by_keywords(merged(spark, base))


def title_word_index(spark: SparkSession, base: str) -> DataFrame:
    return discovery.title_word_index(merged(spark, base))


def unify_name_variants(spark: SparkSession, base: str) -> DataFrame:
    movies = merged(spark, base).select("id", "credits", "genres", "production_companies").checkpoint()
    return discovery.unify_name_variants({"credits": models.movie_credit_bridge(movies), "genres": models.movie_genre_bridge(movies),
                                          "production_companies": models.movie_company_bridge(movies)})


def duplicate_title_groups(spark: SparkSession, base: str) -> DataFrame:
    return discovery.duplicate_title_groups(merged(spark, base))


# Learned models.

def revenue_regression(spark: SparkSession, base: str) -> DataFrame:
    m = merged(spark, base)
    return learning.revenue_regression(models.dim_movies(m, languages(spark, base)), m)


def genre_from_overview_classifier(spark: SparkSession, base: str) -> DataFrame:
    return learning.genre_from_overview_classifier(merged(spark, base))


def movie_profile_clusters(spark: SparkSession, base: str) -> DataFrame:
    return learning.movie_profile_clusters(merged(spark, base))


# The export feed.

def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return feed.late_arrival_report(_exports(spark, base))


def popularity_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return feed.popularity_moving_average(_exports(spark, base))


def daily_popularity_chart(spark: SparkSession, base: str) -> DataFrame:
    return feed.daily_popularity_chart(_exports(spark, base))


def popularity_spikes(spark: SparkSession, base: str) -> DataFrame:
    return feed.popularity_spikes(_exports(spark, base))


def movie_status_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Type-2 status history; a history kept under ``target`` takes in the feed's rows, late ones too."""
    store = _store(spark, target)
    feed.update_status_history(store, _exports(spark, base))
    return feed.status_tables(store).read("status_history")


def daily_box_office(spark: SparkSession, base: str) -> DataFrame:
    return feed.daily_box_office(_exports(spark, base))


def daily_active_movies(spark: SparkSession, base: str) -> DataFrame:
    return feed.daily_active_movies(_exports(spark, base), merged(spark, base))


def approx_daily_distinct_movies(spark: SparkSession, base: str) -> DataFrame:
    return feed.approx_daily_distinct_movies(_exports(spark, base))


def weekly_genre_popularity(spark: SparkSession, base: str) -> DataFrame:
    return feed.weekly_genre_popularity(_exports(spark, base), models.movie_genre_bridge(merged(spark, base)))


def popularity_forecast(spark: SparkSession, base: str) -> DataFrame:
    return feed.popularity_forecast(_exports(spark, base))


def upsert_movie_exports(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merged table updated with the latest exported measures, plus a side report of unknown ids."""
    store = _store(spark, target)
    m = store.write("merged_movies", merged(spark, base))
    exports = _exports(spark, base)
    store.write("orphan_exports", feed.orphan_exports(m, exports))
    return store.write("merged_movies", feed.upsert_movie_exports(m, exports))


def merged_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    m = merged(spark, base)
    return feed.merged_snapshot_diff(m, feed.upsert_movie_exports(m, _exports(spark, base)))


# Checks and extracts of the published star.

def star_integrity_check(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate dimension keys and unresolved fact keys of the star built from ``base``."""
    from starmart.plans import refresh

    m = merged(spark, base)
    return refresh.star_integrity_check(models.dim_movies(m, languages(spark, base)), models.dim_credits(m),
                                        models.dim_genres(m), models.dim_production_companies(m),
                                        models.fct_movies_data(m))


def surrogate_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Key values of any dimension that belong to two or more distinct natural values."""
    from pyspark.sql import functions as F

    m = merged(spark, base)
    dims = [
        ("dim_movies", models.dim_movies(m, languages(spark, base)), "movie_id", ["id", "title"]),
        ("dim_credits", models.dim_credits(m), "credits_id", ["credits"]),
        ("dim_genres", models.dim_genres(m), "genre_id", ["genre"]),
        ("dim_production_companies", models.dim_production_companies(m), "production_company_id",
         ["production_company"]),
    ]
    out = None
    for name, dim, key, natural in dims:
        c = (dim.groupBy(key).agg(F.count_distinct(F.struct(*natural)).alias("natural_values"))
             .where(F.col("natural_values") > 1)
             .select(F.lit(name).alias("dimension"), F.col(key).alias("key_value"), "natural_values"))
        out = c if out is None else out.unionByName(c)
    return out


def export_reporting_extracts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The four marts written as headed CSV folders, with the rows each holds."""
    from starmart.plans import refresh

    m, langs = merged(spark, base), languages(spark, base)
    marts = {"mart_movies": models.mart_movies(models.dim_movies(m, langs)),
             "mart_genres": models.mart_genres(m, langs),
             "mart_productions": models.mart_productions(m, langs),
             "mart_actors": models.mart_actors(m, langs)}
    return refresh.export_reporting_extracts(spark, marts, _store(spark, target))
