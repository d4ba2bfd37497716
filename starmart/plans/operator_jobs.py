"""One job per building-block operator, each applied to the movie tables of a folder.

These show each operator of ``functions``, ``operators`` and ``sources`` on
real input: every job reads whole tables and returns what the operator
produces, so the operators can be run and checked one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import functions as fn
from starmart.operators import reshape, star
from starmart.plans import jobs, models, star_paths
from starmart.sources import files, tables


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "movies")


def null_markers(spark: SparkSession, base: str) -> DataFrame:
    """Raw records with missing-value markers in their text columns as NULL."""
    return files.null_markers(_raw(spark, base))


def source_scan(spark: SparkSession, base: str) -> DataFrame:
    """The raw movie table read from its namespace folder."""
    return tables.source_scan(spark, base, "movies")


def materialize_table(spark: SparkSession, base: str) -> DataFrame:
    """The merged movies stored as a table and read back."""
    store = tables.TableStore(spark, tables.fresh_dir(spark, "tables"))
    return tables.materialize_table(jobs.merged(spark, base), store, "merged_movies")


def model_scan(spark: SparkSession, base: str) -> DataFrame:
    """A built table (the genre dimension) read back by name."""
    store = tables.TableStore(spark, tables.fresh_dir(spark, "tables"))
    tables.materialize_table(models.dim_genres(jobs.merged(spark, base)), store, "dim_genres")
    return tables.model_scan(store, "dim_genres")


def materialize_view(spark: SparkSession, base: str) -> DataFrame:
    """The staging product named as a session view, without storing rows."""
    return tables.materialize_view(models.stg_movies(jobs.merged(spark, base)), "stg_movies_view")


def project(spark: SparkSession, base: str) -> DataFrame:
    """Merged movies narrowed and reordered to the actor mart's measure columns."""
    return reshape.project(jobs.merged(spark, base), ["id", "title", "popularity", "release_date", "budget",
                                                      "revenue", "runtime", "vote_average", "vote_count"])


def rename(spark: SparkSession, base: str) -> DataFrame:
    """The language lookup with its columns renamed to the dimension's names."""
    return reshape.rename(jobs.languages(spark, base), {"alpha2": "original_language", "English": "orig_language"})


def star_extend(spark: SparkSession, base: str) -> DataFrame:
    """Every merged column followed by the three token arrays."""
    m = jobs.merged(spark, base)
    return reshape.star_extend(m, fn.distinct_tokens("credits").alias("credit_tokens"),
                               fn.distinct_tokens("production_companies").alias("company_tokens"),
                               fn.distinct_tokens("genres").alias("genre_tokens"))


def filter_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Raw records that have a release date (before the merge)."""
    return reshape.filter_not_null(models.normalize_missing_markers(_raw(spark, base)), "release_date")


def nonzero_guard(spark: SparkSession, base: str) -> DataFrame:
    """Per merged movie: whether revenue and budget are both non-NULL and non-zero."""
    m = jobs.merged(spark, base)
    return m.select("id", "revenue", "budget", fn.nonzero_guard("revenue", "budget").alias("has_return"))


def case_when(spark: SparkSession, base: str) -> DataFrame:
    """Per merged movie: the revenue when it is known (non-zero), else NULL."""
    m = jobs.merged(spark, base)
    return m.select("id", "revenue", F.when(fn.nonzero_guard("revenue"), F.col("revenue")).alias("known_revenue"))


def shared_subquery(spark: SparkSession, base: str) -> DataFrame:
    """One merged result, stored once and read by two branches: per movie its list sizes and its key."""
    m = jobs.merged(spark, base).select("id", "title", "credits").checkpoint()
    sizes = m.transform(lambda d: d.select("id", F.size(fn.distinct_tokens("credits")).alias("n_credits")))
    keys = m.transform(lambda d: d.select("id", fn.surrogate_key("id", "title").alias("movie_id")))
    return sizes.join(keys, sizes["id"].eqNullSafe(keys["id"])).select(sizes["id"], "n_credits", "movie_id")


def unnest(spark: SparkSession, base: str) -> DataFrame:
    """One row per merged movie and distinct credit token (none for a NULL list)."""
    m = jobs.merged(spark, base).select("id", fn.distinct_tokens("credits").alias("credit_tokens"))
    return reshape.unnest(m, "credit_tokens", "credit", keep=False)


def fan_out(spark: SparkSession, base: str) -> DataFrame:
    """Per merged movie, the product of its distinct credit, company and genre tokens."""
    m = jobs.merged(spark, base).select("id", "credits", "production_companies", "genres")
    return reshape.fan_out(m, "id", {"credits": "credits_row", "production_companies": "production_companies_row",
                                     "genres": "genres_row"})


def lookup_join(spark: SparkSession, base: str) -> DataFrame:
    """Merged movies with their language code replaced by its label."""
    langs = jobs.languages(spark, base)
    star.assert_unique(langs, "alpha2", "languages")
    return star.lookup_join(jobs.merged(spark, base).select("id", "title", "original_language"), langs,
                            "original_language", "alpha2", "English", out="orig_language", drop_code=True)


def resolve_keys(spark: SparkSession, base: str) -> DataFrame:
    """The fact built by joining staging rows to the dimensions' natural values."""
    return star_paths.fact_through_dimensions(jobs.merged(spark, base), jobs.languages(spark, base))


def star_join(spark: SparkSession, base: str) -> DataFrame:
    """The production mart built through the fact and two inner dimension joins."""
    return star_paths.mart_productions_through_star(jobs.merged(spark, base), jobs.languages(spark, base))


def join_residual(spark: SparkSession, base: str) -> DataFrame:
    """The genre mart built through the fact, with a residual predicate in the dimension join."""
    return star_paths.mart_genres_through_star(jobs.merged(spark, base), jobs.languages(spark, base))


def merge_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Raw records (markers cleaned) merged to one row per id, column by column."""
    clean = models.normalize_missing_markers(_raw(spark, base))
    return reshape.merge_duplicates(clean, "id")


def distinct_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (movie, genre token) pairs of the merged movies."""
    return reshape.distinct_pairs(jobs.merged(spark, base).where(F.col("id").isNotNull()), "id", "genres", "genre")


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """Distinct credit tokens of the staging product, NULL included; only this list is spread out."""
    credits = reshape.fan_out(jobs.merged(spark, base).select("id", "credits"), "id", {"credits": "credits_row"})
    return reshape.distinct_values(credits, "credits_row")


def regrain(spark: SparkSession, base: str) -> DataFrame:
    """Movies spread out by genre, reduced back to one row per merged movie."""
    return star_paths.movie_grain(jobs.merged(spark, base))


def grouped_max(spark: SparkSession, base: str) -> DataFrame:
    """The actor mart built through the fact, grouped by movie and actor with MAX measures."""
    return star_paths.mart_actors_through_star(jobs.merged(spark, base), jobs.languages(spark, base))


def parse_date(spark: SparkSession, base: str) -> DataFrame:
    """Each raw release-date text with its parsed date (NULL when not a real date)."""
    raw = models.conform_raw(_raw(spark, base), ["id", "release_date"])
    return raw.select("id", "release_date", fn.parse_date("release_date").alias("parsed_date"))


def split_list(spark: SparkSession, base: str) -> DataFrame:
    """Each merged movie's genre list split into tokens (repeats and empty tokens kept)."""
    return jobs.merged(spark, base).select("id", "genres", fn.split_list("genres").alias("genre_tokens"))


def surrogate_key(spark: SparkSession, base: str) -> DataFrame:
    """Distinct genre tokens with their single-column keys."""
    genres = reshape.fan_out(jobs.merged(spark, base).select("id", "genres"), "id", {"genres": "genres_row"})
    toks = reshape.distinct_values(genres, "genres_row")
    return toks.select("genres_row", fn.surrogate_key("genres_row").alias("genre_id"))


def composite_key(spark: SparkSession, base: str) -> DataFrame:
    """Per merged movie the key of (id, title)."""
    return jobs.merged(spark, base).select("id", "title", fn.composite_key("id", "title").alias("movie_id"))


def percent_return(spark: SparkSession, base: str) -> DataFrame:
    """Per merged movie the percent return on budget."""
    m = jobs.merged(spark, base)
    return m.select("id", "revenue", "budget", fn.percent_return("revenue", "budget").alias("percent_pure_income"))
