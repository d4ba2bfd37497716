"""The ten model tables and the merge, against their warehouse-style SQL."""

import pytest

from starmart.plans import jobs
from starmart.plans import models_sql as sql
from tests.oracle import assert_same

CASES = [
    ("normalize_missing_markers", sql.NORMALIZE_MISSING_MARKERS_SQL),
    ("merge_movie_records", sql.MERGE_MOVIE_RECORDS_SQL),
    ("stg_movies", sql.STG_MOVIES_SQL),
    ("dim_movies", sql.DIM_MOVIES_SQL),
    ("dim_credits", sql.DIM_CREDITS_SQL),
    ("dim_genres", sql.DIM_GENRES_SQL),
    ("dim_production_companies", sql.DIM_PRODUCTION_COMPANIES_SQL),
    ("fct_movies_data", sql.FCT_MOVIES_DATA_SQL),
    ("mart_movies", sql.MART_MOVIES_SQL),
    ("mart_genres", sql.MART_GENRES_SQL),
    ("mart_productions", sql.MART_PRODUCTIONS_SQL),
    ("mart_actors", sql.MART_ACTORS_SQL),
    ("movie_genre_bridge", sql.MOVIE_GENRE_BRIDGE_SQL),
    ("movie_credit_bridge", sql.MOVIE_CREDIT_BRIDGE_SQL),
    ("movie_company_bridge", sql.MOVIE_COMPANY_BRIDGE_SQL),
    ("movie_keyword_bridge", sql.MOVIE_KEYWORD_BRIDGE_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_matches_sql(spark, name, query, folder):
    import os
    from tests.conftest import data_root

    base = os.path.join(data_root(), folder)
    n = assert_same(getattr(jobs, name)(spark, base), base, query)
    assert n > 0
