"""The movie star schema: merge, staging, four dimensions, the fact and four marts.

``merge_movie_records`` produces the merged movie table (called M below); every
other model is a function of M and the language lookup. The staging product
(credit x company x genre per movie) is only built where its grain is the
output (``stg_movies`` and ``fct_movies_data``); dimensions, marts and bridges
explode at most one list of M, so each needs only the merge's shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import (
    clean_value,
    distinct_tokens,
    parse_date,
    percent_return,
    surrogate_key,
)
from starmart.operators.reshape import fan_out, merge_duplicates, token_bridge
from starmart.operators.star import lookup_join

# Raw record columns in export order, with the types the models expect.
RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("production_companies", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("runtime", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.DoubleType()),
    T.StructField("credits", T.StringType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("recommendations", T.StringType()),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
RAW_TYPES = {f.name: f.dataType for f in RAW_SCHEMA.fields}

# Columns the models read; the two image paths are carried by the raw table only.
MERGED_COLUMNS = [c for c in RAW_COLUMNS if c not in ("poster_path", "backdrop_path")]

# Columns of the movie dimension, in output order.
DIM_MOVIE_COLUMNS = [
    "movie_id", "id", "title", "orig_language", "overview", "popularity", "release_date",
    "budget", "revenue", "percent_pure_income", "runtime", "status", "tagline",
    "vote_average", "vote_count", "keywords", "recommendations",
]
MART_MOVIE_COLUMNS = DIM_MOVIE_COLUMNS[1:]
LIST_MART_COLUMNS = [c for c in MART_MOVIE_COLUMNS if c != "percent_pure_income"]
ACTOR_MART_COLUMNS = [
    "id", "title", "orig_language", "popularity", "release_date", "budget", "revenue",
    "runtime", "vote_average", "vote_count", "actor", "genre",
]

# The three multi-valued lists, with their staging token column, dimension
# token column and dimension key column.
TOKEN_LISTS = {
    "credits": ("credits_row", "credits", "credits_id"),
    "production_companies": ("production_companies_row", "production_company", "production_company_id"),
    "genres": ("genres_row", "genre", "genre_id"),
}


def conform_raw(movies: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Bind raw columns by name and cast them to the model types; extra columns are dropped."""
    return movies.select(*[F.col(c).cast(RAW_TYPES[c]).alias(c) for c in columns])


def normalize_missing_markers(movies: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Missing-value markers in text and NaN in doubles become NULL; other values are kept."""
    typed = conform_raw(movies, columns)
    return typed.select(*[clean_value(c, RAW_TYPES[c]).alias(c) for c in columns])


def merge_movie_records(movies: DataFrame) -> DataFrame:
    """Merged movies (M): clean, parse dates, drop undated records, merge per id.

    Every column is the greatest non-NULL value of its id's records, chosen
    independently per column; records with a NULL id merge into one row.
    """
    clean = normalize_missing_markers(movies, MERGED_COLUMNS)
    dated = clean.withColumn("release_date", parse_date("release_date")).where(F.col("release_date").isNotNull())
    return merge_duplicates(dated, "id", MERGED_COLUMNS).select(*MERGED_COLUMNS)


def fanout_partitions(merged: DataFrame, rows_per_partition: int = 2_000_000) -> int:
    """Partitions that keep the staging product near ``rows_per_partition`` rows per task.

    The product can be tens of times larger than the merged table, and its
    size is only known after the explode; one narrow aggregation over the
    merged table gives it up front.
    """
    has_id = F.col("id").isNotNull()

    def n(c):
        return F.when(has_id & F.col(c).isNotNull(), F.size(distinct_tokens(c))).otherwise(F.lit(1)).cast("long")

    total = merged.select((n("credits") * n("production_companies") * n("genres")).alias("r")) \
                  .agg(F.sum("r")).first()[0] or 0
    return max(1, -(-int(total) // rows_per_partition))


def _spread(merged: DataFrame, partitions: int | None) -> DataFrame:
    return merged.repartition(partitions, "id") if partitions else merged


def stg_movies(merged: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per movie and distinct (credit, company, genre) token combination.

    With ``partitions``, movies are first spread over that many tasks by id,
    so the product's rows are generated evenly across the cluster.
    """
    return fan_out(_spread(merged, partitions), "id", {lst: cols[0] for lst, cols in TOKEN_LISTS.items()})


def enrich_language(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """M with ``original_language`` replaced by its English label (``orig_language``)."""
    return lookup_join(merged, languages, "original_language", "alpha2", "English",
                       out="orig_language", drop_code=True)


def dim_movies(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """One keyed row per merged movie with its language label and percent return."""
    e = enrich_language(merged, languages)
    return e.select(
        surrogate_key("id", "title").alias("movie_id"),
        "id", "title", "orig_language", "overview", "popularity", "release_date", "budget", "revenue",
        percent_return("revenue", "budget").alias("percent_pure_income"),
        "runtime", "status", "tagline", "vote_average", "vote_count", "keywords", "recommendations",
    )


def token_dimension(merged: DataFrame, list_col: str) -> DataFrame:
    """Keyed distinct tokens of one list over all merged movies, NULL member included.

    A NULL list, and every list of the NULL-id movie, contributes the token
    NULL, whose key is the key of a lone NULL.
    """
    _, token, key = TOKEN_LISTS[list_col]
    tokens = F.when(F.col("id").isNotNull(), distinct_tokens(list_col))
    values = merged.select(F.explode_outer(tokens).alias(token)).distinct()
    return values.select(surrogate_key(token).alias(key), token)


def dim_credits(merged: DataFrame) -> DataFrame:
    return token_dimension(merged, "credits")


def dim_genres(merged: DataFrame) -> DataFrame:
    return token_dimension(merged, "genres")


def dim_production_companies(merged: DataFrame) -> DataFrame:
    return token_dimension(merged, "production_companies")


def fct_movies_data(merged: DataFrame, partitions: int | None = None) -> DataFrame:
    """Factless fact at staging grain: release date and four foreign keys.

    Keys are hashed in place instead of joined: a key is a pure function of its
    natural value, and a NULL value gives a NULL key. Lists are hashed before
    the explode, so the product carries 32-character keys instead of movie text.
    ``partitions`` spreads movies over that many tasks first, as for staging.
    """
    has_id = F.col("id").isNotNull()

    def hashed(list_col):
        return F.when(has_id, F.transform(distinct_tokens(list_col), lambda t: F.md5(t)))

    base = _spread(merged, partitions).select(
        "release_date",
        F.when(has_id, surrogate_key("id", "title")).alias("movie_id"),
        hashed("credits").alias("_c"),
        hashed("genres").alias("_g"),
        hashed("production_companies").alias("_p"),
    )
    return (base.withColumn("credits_id", F.explode_outer("_c"))
                .withColumn("genre_id", F.explode_outer("_g"))
                .withColumn("production_company_id", F.explode_outer("_p"))
                .select("release_date", "movie_id", "credits_id", "genre_id", "production_company_id"))


def fct_movie_money(merged: DataFrame) -> DataFrame:
    """Each movie's budget and revenue, shared equally among its genre and company combinations.

    Summed over any genres or companies the shares never count a movie twice. Keys are as in the fact.
    """
    has_id = F.col("id").isNotNull()
    lists = {c: F.when(has_id, F.transform(distinct_tokens(c), lambda t: F.md5(t))) for c in ("genres", "production_companies")}
    keyed = merged.select("release_date", F.when(has_id, surrogate_key("id", "title")).alias("movie_id"), "budget", "revenue",
                          *[F.coalesce(v, F.array(F.lit(None).cast("string"))).alias(c) for c, v in lists.items()])
    shares = F.size("genres") * F.size("production_companies")
    return keyed.select("release_date", "movie_id", F.explode("genres").alias("genre_id"), "production_companies", *[(F.col(c) / shares).alias(c) for c in ("budget", "revenue")]) \
        .select("release_date", "movie_id", "genre_id", F.explode("production_companies").alias("production_company_id"), "budget", "revenue")


def mart_movies(dim_movie: DataFrame) -> DataFrame:
    """One reporting row per merged movie: the movie dimension without its key."""
    return dim_movie.select(*MART_MOVIE_COLUMNS)


def _list_mart(merged: DataFrame, languages: DataFrame, list_col: str, out: str) -> DataFrame:
    e = enrich_language(merged, languages).where(F.col("id").isNotNull() & F.col(list_col).isNotNull())
    return e.select(*LIST_MART_COLUMNS, F.explode(distinct_tokens(list_col)).alias(out))


def mart_genres(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """Movie attributes once per distinct genre token of the movie."""
    return _list_mart(merged, languages, "genres", "genre")


def mart_productions(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """Movie attributes once per distinct production company token of the movie."""
    return _list_mart(merged, languages, "production_companies", "production_company")


def mart_actors(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """Movie measures per distinct credit token, with the movie's greatest genre token."""
    e = enrich_language(merged, languages).where(
        F.col("id").isNotNull() & F.col("credits").isNotNull() & F.col("genres").isNotNull())
    return e.select(
        *ACTOR_MART_COLUMNS[:10],
        F.explode(distinct_tokens("credits")).alias("actor"),
        F.array_max(distinct_tokens("genres")).alias("genre"),
    )


def movie_genre_bridge(merged: DataFrame) -> DataFrame:
    return token_bridge(merged, "id", "genres", "genre")


def movie_credit_bridge(merged: DataFrame) -> DataFrame:
    return token_bridge(merged, "id", "credits", "credit")


def movie_company_bridge(merged: DataFrame) -> DataFrame:
    return token_bridge(merged, "id", "production_companies", "production_company")


def movie_keyword_bridge(merged: DataFrame) -> DataFrame:
    return token_bridge(merged, "id", "keywords", "keyword")
