"""Eight made-up raw records covering the merge, split, key and return rules, with known outputs."""

import pytest

from starmart.plans import models

COLS = ["id", "title", "genres", "production_companies", "credits", "original_language", "release_date",
        "budget", "revenue"]
RECORDS = [
    (1, "Alpha", "Action-Drama", "Acme", "Ann-Bob", "en", "2020-01-05", 100.0, 150.0),
    (1, "Alpha II", "Drama-Comedy", "Acme-North", "Ann-Bob-Ann", "en", "2019-12-31", 50.0, 250.0),
    (1, "Zzz", "Western", "Zeta", "Zed", "en", None, 999.0, 999.0),
    (2, "Beta", None, "Acme", "Jean-Luc", "fr", "2021-06-01", 0.0, 10.0),
    (3, None, "Drama", None, None, "xx", "2018-03-09", 200.0, 50.0),
    (4, "Delta", "-Horror", "North", "Cy- Cy", "de", "2022-2-3", 10.0, 0.0),
    (5, "Gone", "Drama", "Acme", "Ann", "en", None, 1.0, 2.0),
    (None, "Orphan", "Music", "Solo", "Dee", "en", "2000-01-01", None, 5.0),
]
LANGS = [("en", "English"), ("fr", "French"), ("de", "German"), ("es", "Spanish")]


@pytest.fixture(scope="module")
def merged(spark):
    rows = []
    for rec in RECORDS:
        d = dict(zip(COLS, rec))
        rows.append(tuple(d.get(c) for c in models.RAW_COLUMNS))
    raw = spark.createDataFrame(rows, models.RAW_SCHEMA)
    return models.merge_movie_records(raw)


@pytest.fixture(scope="module")
def languages(spark):
    return spark.createDataFrame(LANGS, "alpha2 string, English string")


def test_dim_movies_keys_and_returns(merged, languages):
    got = {r["id"]: r for r in models.dim_movies(merged, languages).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    assert got[1]["movie_id"] == "972793b4a20a0a5b7cb0a1f42ecae04e"
    assert got[1]["title"] == "Alpha II" and got[1]["orig_language"] == "English"
    assert str(got[1]["release_date"]) == "2020-01-05"
    assert (got[1]["budget"], got[1]["revenue"], got[1]["percent_pure_income"]) == (100.0, 250.0, 150.0)
    assert got[2]["movie_id"] == "f6e26b10e16bfe5332441c8c25557b36" and got[2]["percent_pure_income"] is None
    assert got[3]["movie_id"] == "53eadc9247ad6fcddfd30b39e6f3c465"
    assert got[3]["orig_language"] is None and got[3]["percent_pure_income"] == -75.0
    assert got[4]["movie_id"] == "9c53a18550b882ce1e75517703334297"
    assert str(got[4]["release_date"]) == "2022-02-03" and got[4]["percent_pure_income"] is None
    assert got[None]["movie_id"] == "4ea7278fcd13bcfc0fc715abcdbea3ba"


def test_staging_counts(merged):
    stg = models.stg_movies(merged)
    per_id = {r["id"]: r["count"] for r in stg.groupBy("id").count().collect()}
    assert per_id == {1: 8, 2: 2, 3: 1, 4: 4, None: 1}
    assert models.fct_movies_data(merged).count() == 16
    null_row = stg.where("id IS NULL").first()
    assert (null_row["credits_row"], null_row["production_companies_row"], null_row["genres_row"]) == (None,) * 3


def test_token_dimensions(merged):
    credits = {r["credits"] for r in models.dim_credits(merged).collect()}
    assert credits == {"Ann", "Bob", "Jean", "Luc", "Cy", " Cy", None}
    genres = {r["genre"]: r["genre_id"] for r in models.dim_genres(merged).collect()}
    assert set(genres) == {"Drama", "Comedy", "Horror", "", None}
    assert genres["Drama"] == "205b8c9a6b18d476abc94908e0280ea5"
    assert genres[""] == "d41d8cd98f00b204e9800998ecf8427e"
    assert genres[None] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    companies = {r["production_company"] for r in models.dim_production_companies(merged).collect()}
    assert companies == {"Acme", "North", None}


def test_fact_null_keys(merged):
    fact = models.fct_movies_data(merged).collect()
    assert sum(r["movie_id"] is None for r in fact) == 1
    assert sum(r["credits_id"] is None for r in fact) == 2
    assert sum(r["production_company_id"] is None for r in fact) == 2
    assert sum(r["genre_id"] is None for r in fact) == 3
    assert "f14cc5cdce0420f4a5a6b6d9d7b85f39" not in {r["genre_id"] for r in fact}


def test_marts(merged, languages):
    assert models.mart_movies(models.dim_movies(merged, languages)).count() == 5
    genres = {(r["id"], r["genre"]) for r in models.mart_genres(merged, languages).collect()}
    assert genres == {(1, "Drama"), (1, "Comedy"), (3, "Drama"), (4, "Horror"), (4, "")}
    prods = {(r["id"], r["production_company"]) for r in models.mart_productions(merged, languages).collect()}
    assert prods == {(1, "Acme"), (1, "North"), (2, "Acme"), (4, "North")}
    actors = {(r["id"], r["actor"], r["genre"]) for r in models.mart_actors(merged, languages).collect()}
    assert actors == {(1, "Ann", "Drama"), (1, "Bob", "Drama"), (4, "Cy", "Horror"), (4, " Cy", "Horror")}


def test_bridge_positions(merged):
    rows = {(r["id"], r["credit"]): r["position"] for r in models.movie_credit_bridge(merged).collect()}
    assert rows[(1, "Ann")] == 1 and rows[(1, "Bob")] == 2
    assert rows[(4, "Cy")] == 1 and rows[(4, " Cy")] == 2
    genres = {(r["id"], r["genre"]): r["position"] for r in models.movie_genre_bridge(merged).collect()}
    assert genres[(4, "")] == 1 and genres[(4, "Horror")] == 2


def test_merge_ignores_order_and_repeats(spark, merged):
    rows = []
    for rec in reversed(RECORDS):
        d = dict(zip(COLS, rec))
        rows.append(tuple(d.get(c) for c in models.RAW_COLUMNS))
    raw = spark.createDataFrame(rows + rows, models.RAW_SCHEMA).repartition(3)
    again = models.merge_movie_records(raw)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_integrity_check_counts_violations(spark, merged, languages):
    from pyspark.sql import functions as F

    from starmart.plans import refresh

    fact = models.fct_movies_data(merged)
    # Made-up damage: two fact rows pointing at a genre key no dimension holds, and a repeated credit key.
    bad_fact = fact.unionByName(fact.limit(2).withColumn("genre_id", F.lit("0" * 32)))
    credits = models.dim_credits(merged)
    bad_credits = credits.unionByName(credits.limit(1))
    report = {(r["object"], r["check_name"]): r["violations"] for r in refresh.star_integrity_check(
        models.dim_movies(merged, languages), bad_credits, models.dim_genres(merged),
        models.dim_production_companies(merged), bad_fact).collect()}
    assert report[("genre_id", "orphan_keys")] == 2
    assert report[("dim_credits", "duplicate_keys")] == 1
    assert sum(report.values()) == 3
