"""The star schema's tables built the warehouse way: through the fact and the dimensions.

``models`` builds every table straight from the merged movies. The functions
here build the same tables the long way (staging product, key joins, inner
star joins, DISTINCT and GROUP BY), as a user querying the published star
would. They give equal results and serve as cross-checks of the direct plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.reshape import fan_out, grouped_max, regrain
from starmart.operators.star import join_residual, resolve_keys, star_join
from starmart.plans import models


def fact_through_dimensions(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """The fact from staging by four left joins to the dimensions' natural values."""
    stg = models.stg_movies(merged)
    dim_m = models.dim_movies(merged, languages)
    joined = resolve_keys(stg, [
        (dim_m.select("id", "movie_id"), "id", "id", "movie_id"),
        (models.dim_credits(merged), "credits_row", "credits", "credits_id"),
        (models.dim_genres(merged), "genres_row", "genre", "genre_id"),
        (models.dim_production_companies(merged), "production_companies_row", "production_company",
         "production_company_id"),
    ])
    return joined.select("release_date", "movie_id", "credits_id", "genre_id", "production_company_id")


def _movie_attrs(dim_movie: DataFrame) -> DataFrame:
    return dim_movie.select("movie_id", *models.LIST_MART_COLUMNS)


def mart_productions_through_star(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """Movie attributes per company: DISTINCT fact keys, then inner joins to two dimensions."""
    keys = regrain(models.fct_movies_data(merged), ["movie_id", "production_company_id"])
    j = star_join(keys, [(_movie_attrs(models.dim_movies(merged, languages)), "movie_id"),
                         (models.dim_production_companies(merged), "production_company_id")])
    return j.select(*models.LIST_MART_COLUMNS, "production_company")


def mart_genres_through_star(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """Movie attributes per genre, with the NULL-genre member excluded in the join condition."""
    keys = regrain(models.fct_movies_data(merged), ["movie_id", "genre_id"])
    movies = star_join(keys, [(_movie_attrs(models.dim_movies(merged, languages)), "movie_id")])
    genres = models.dim_genres(merged)
    j = join_residual(movies, genres, "genre_id", genres["genre"].isNotNull())
    return j.select(*models.LIST_MART_COLUMNS, "genre")


def mart_actors_through_star(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """Movie measures per actor from the fact, grouped with the greatest genre token."""
    keys = regrain(models.fct_movies_data(merged), ["movie_id", "credits_id", "genre_id"])
    dm = models.dim_movies(merged, languages).select("movie_id", *models.ACTOR_MART_COLUMNS[:10])
    j = star_join(keys, [(dm, "movie_id"), (models.dim_credits(merged), "credits_id"),
                         (models.dim_genres(merged), "genre_id")])
    j = j.withColumnRenamed("credits", "actor")
    return grouped_max(j, ["id", "title", "orig_language", "actor"],
                       ["popularity", "release_date", "budget", "revenue", "runtime", "vote_average", "vote_count",
                        "genre"], order=models.ACTOR_MART_COLUMNS)


def movie_grain(merged: DataFrame) -> DataFrame:
    """Movies spread out by genre, reduced back to one row per movie (multi-column DISTINCT)."""
    return regrain(fan_out(merged, "id", {"genres": "genres_row"}), models.MERGED_COLUMNS)
