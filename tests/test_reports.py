"""Reports, feed queries, streams and operator jobs against their reference SQL."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import analytics_sql as sql
from starmart.plans import feed, jobs, models_sql, operator_jobs
from starmart.sources.keyed import KeyedTables
from starmart.sources.tables import TableStore
from starmart.streaming import jobs as streaming
from tests.conftest import data_root
from tests.oracle import assert_same, rows

CASES = [
    (jobs.genre_year_summary, sql.GENRE_YEAR_SUMMARY_SQL),
    (jobs.daily_box_office, sql.DAILY_BOX_OFFICE_SQL),
    (jobs.fct_movie_money, models_sql.FCT_MOVIE_MONEY_SQL),
    (streaming.stream_movie_status_history, sql.MOVIE_STATUS_HISTORY_SQL),
    (jobs.company_revenue_leaders, sql.COMPANY_REVENUE_LEADERS_SQL),
    (jobs.actor_career_span, sql.ACTOR_CAREER_SPAN_SQL),
    (jobs.language_market_share, sql.LANGUAGE_MARKET_SHARE_SQL),
    (jobs.top_movies_per_year, sql.TOP_MOVIES_PER_YEAR_SQL),
    (jobs.cumulative_releases_by_year, sql.CUMULATIVE_RELEASES_BY_YEAR_SQL),
    (jobs.genre_yoy_growth, sql.GENRE_YOY_GROWTH_SQL),
    (jobs.genre_cooccurrence, sql.GENRE_COOCCURRENCE_SQL),
    (jobs.actor_pair_collaborations, sql.ACTOR_PAIR_COLLABORATIONS_SQL),
    (jobs.genre_language_year_cube, sql.GENRE_LANGUAGE_YEAR_CUBE_SQL),
    (jobs.language_country_reach, sql.LANGUAGE_COUNTRY_REACH_SQL),
    (jobs.region_rollup_movies, sql.REGION_ROLLUP_MOVIES_SQL),
    (jobs.runtime_percentiles_by_genre, sql.RUNTIME_PERCENTILES_BY_GENRE_SQL),
    (jobs.budget_band_returns, sql.BUDGET_BAND_RETURNS_SQL),
    (jobs.keyword_frequency, sql.KEYWORD_FREQUENCY_SQL),
    (jobs.recommendation_edges, sql.RECOMMENDATION_EDGES_SQL),
    (jobs.dangling_recommendations, sql.DANGLING_RECOMMENDATIONS_SQL),
    (jobs.reciprocal_recommendations, sql.RECIPROCAL_RECOMMENDATIONS_SQL),
    (jobs.status_by_year, sql.STATUS_BY_YEAR_SQL),
    (jobs.movies_by_release_month, sql.MOVIES_BY_RELEASE_MONTH_SQL),
    (jobs.actor_genre_affinity, sql.ACTOR_GENRE_AFFINITY_SQL),
    (jobs.fanout_size_report, sql.FANOUT_SIZE_REPORT_SQL),
    (jobs.unmatched_language_codes, sql.UNMATCHED_LANGUAGE_CODES_SQL),
    (jobs.lookup_seed_audit, sql.LOOKUP_SEED_AUDIT_SQL),
    (jobs.duplicate_title_groups, sql.DUPLICATE_TITLE_GROUPS_SQL),
    (jobs.title_word_index, sql.TITLE_WORD_INDEX_SQL),
    (jobs.late_arrival_report, sql.LATE_ARRIVAL_REPORT_SQL),
    (jobs.popularity_moving_average, sql.POPULARITY_MOVING_AVERAGE_SQL),
    (jobs.daily_popularity_chart, sql.DAILY_POPULARITY_CHART_SQL),
    (jobs.unify_name_variants, sql.UNIFY_NAME_VARIANTS_SQL),
    (jobs.popularity_spikes, sql.POPULARITY_SPIKES_SQL),
    (jobs.movie_status_history, sql.MOVIE_STATUS_HISTORY_SQL),
    (jobs.daily_active_movies, sql.DAILY_ACTIVE_MOVIES_SQL),
    (jobs.weekly_genre_popularity, sql.WEEKLY_GENRE_POPULARITY_SQL),
    (jobs.upsert_movie_exports, sql.UPSERT_MOVIE_EXPORTS_SQL),
    (jobs.merged_snapshot_diff, sql.MERGED_SNAPSHOT_DIFF_SQL),
    (jobs.validate_movie_records, sql.VALIDATE_MOVIE_RECORDS_SQL),
    (jobs.data_quality_profile, sql.DATA_QUALITY_PROFILE_SQL),
    (jobs.export_reporting_extracts, sql.EXPORT_REPORTING_EXTRACTS_SQL),
    (jobs.star_integrity_check, sql.STAR_INTEGRITY_CHECK_SQL),
    (jobs.similar_movies_by_keywords, sql.SIMILAR_MOVIES_BY_KEYWORDS_SQL),
    (jobs.surrogate_key_collisions, sql.SURROGATE_KEY_COLLISIONS_SQL),
    (streaming.stream_dedup_exports, sql.STREAM_DEDUP_EXPORTS_SQL),
    (streaming.stream_daily_popularity, sql.STREAM_DAILY_POPULARITY_SQL),
    (streaming.stream_latest_measures, sql.STREAM_LATEST_MEASURES_SQL),
    (streaming.stream_merge_movie_records, models_sql.MERGE_MOVIE_RECORDS_SQL),
    (streaming.stream_dimension_tokens, sql.STREAM_DIMENSION_TOKENS_SQL),
    (streaming.stream_enrich_exports_job, sql.STREAM_ENRICH_EXPORTS_SQL),
    (operator_jobs.null_markers, sql.NULL_MARKERS_SQL),
    (operator_jobs.resolve_keys, sql.RESOLVE_KEYS_SQL),
    (operator_jobs.star_join, sql.STAR_JOIN_SQL),
    (operator_jobs.join_residual, sql.JOIN_RESIDUAL_SQL),
    (operator_jobs.grouped_max, sql.GROUPED_MAX_SQL),
    (operator_jobs.fan_out, sql.FAN_OUT_SQL),
    (operator_jobs.distinct_pairs, sql.DISTINCT_PAIRS_SQL),
    (operator_jobs.composite_key, sql.COMPOSITE_KEY_SQL),
    (operator_jobs.percent_return, sql.PERCENT_RETURN_SQL),
    (operator_jobs.regrain, sql.REGRAIN_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("folder", ["odd"])
def test_query_matches_sql(spark, job, query, folder):
    base = os.path.join(data_root(), folder)
    assert_same(job(spark, base), base, query)


def test_status_history_takes_late_days(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    days = "id long, export_day date, loaded_at timestamp, popularity double, vote_average double, vote_count double, revenue double, status string"
    row = lambda id_, day, status: (id_, dt.date(2024, 1, day), None, None, None, None, None, status)
    # A late day splits a version that was open, and then one that was closed; a greater status of the same day joins them again.
    loads = [[row(1, d, "A") for d in (1, 2, 4, 5)] + [row(2, 1, "B")], [row(1, 3, "B")], [row(1, 2, "C")], [row(1, 3, None)], [row(1, 3, "C"), row(3, 9, "A")]]
    seen = []
    for load in loads:
        seen += load
        feed.update_status_history(store, spark.createDataFrame(load, days))
        found = feed.status_tables(store).read("status_history")
        assert rows(found.toPandas()) == rows(feed.movie_status_history(spark.createDataFrame(seen, days)).toPandas())
    assert found.where("id = 1").count() == 3


def test_small_updates_leave_other_buckets_alone(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    tables = KeyedTables(store, "id", {"t": "id long, n long"}, buckets=16)
    rows_ = spark.range(200).select("id", F.lit(1).cast("long").alias("n"))
    tables.update({"t": rows_}, tables.touched(rows_))
    before = store.released()
    buckets = tables.touched(spark.range(1))
    tables.update({"t": tables.read("t", buckets).withColumn("n", F.lit(2).cast("long"))}, buckets)
    changed = [t for t, v in store.released().items() if before[t] != v]
    assert len(changed) == 1 and tables.read("t").count() == 200
    assert 0 < tables.read("t").where("n = 2").count() < 60
