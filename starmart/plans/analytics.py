"""Reporting queries over the merged movies, the marts and the bridges.

Each function takes the DataFrames it reads and returns the report; the
``*_job`` wrappers at the end read them from a folder of input tables.
Aggregations are all partial-then-final (map-side combine), windows are
partitioned by a bounded key, and global orderings only appear after a limit
or on an already tiny grouped result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import (
    MISSING_MARKERS,
    distinct_tokens,
    null_marker,
    parse_date,
    percent_return,
    release_year,
    split_list,
)
from starmart.operators.sketches import exact_quantile_by
from starmart.operators.star import broadcast_if_small
from starmart.plans import models


def genre_year_summary(mart_genre: DataFrame) -> DataFrame:
    """Movies, money totals and mean rating per genre token and release year.

    ``mart_genres`` holds one row per (movie, genre), so counting rows counts
    distinct movies without a distinct aggregation.
    """
    return (mart_genre.groupBy("genre", release_year().alias("release_year"))
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.sum("budget").alias("budget_total"),
                 F.sum("revenue").alias("revenue_total"),
                 F.avg("vote_average").alias("avg_vote")))


def company_revenue_leaders(merged: DataFrame, languages: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` production companies by total revenue of their movies, ranked without gaps."""
    mart = models.mart_productions(merged, languages).withColumn(
        "percent_pure_income", percent_return("revenue", "budget"))
    per_company = (mart.groupBy("production_company")
                   .agg(F.count(F.lit(1)).alias("movies"),
                        F.sum("revenue").alias("revenue_total"),
                        F.avg("percent_pure_income").alias("mean_percent_return")))
    # A top-k: each task keeps its own best rows before the final merge.
    leaders = per_company.orderBy(F.col("revenue_total").desc_nulls_last(), F.col("production_company").asc()) \
                         .limit(top)
    w = Window.orderBy(F.col("revenue_total").desc_nulls_last(), F.col("production_company").asc())
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "production_company", "movies",
                          "revenue_total", "mean_percent_return")


def _credit_genre_base(merged: DataFrame) -> DataFrame:
    """One projection of the merged movies with distinct credit and genre token arrays.

    Every branch of a query starts from this same subplan, so Spark computes
    the merge's shuffle once and reuses it instead of re-merging per branch.
    """
    return merged.where(F.col("id").isNotNull()).select(
        "id", "release_date",
        F.coalesce(distinct_tokens("credits"), F.array().cast("array<string>")).alias("_credits"),
        F.coalesce(distinct_tokens("genres"), F.array().cast("array<string>")).alias("_genres"))


def actor_career_span(merged: DataFrame) -> DataFrame:
    """First and last release, movie count and distinct genre count per credit token.

    One aggregation over (actor, movie, genre) rows: each movie's credits are
    crossed with its own genre list in place, so the merge runs once.
    """
    rows = (_credit_genre_base(merged)
            .select("id", "release_date", F.explode("_credits").alias("actor"), "_genres")
            .select("id", "release_date", "actor", F.explode_outer("_genres").alias("genre")))
    return rows.groupBy("actor").agg(
        F.min("release_date").alias("first_release"), F.max("release_date").alias("last_release"),
        F.count_distinct("id").alias("movies"), F.count_distinct("genre").alias("genres"))


def language_market_share(dim_movie: DataFrame) -> DataFrame:
    """Movies and share of all known revenue per language label (NULL label included)."""
    per_lang = dim_movie.groupBy("orig_language").agg(F.count(F.lit(1)).alias("movies"),
                                                     F.sum("revenue").alias("revenue_total"))
    # One row per language label: a window over the whole grouped result is small.
    total = F.sum("revenue_total").over(Window.partitionBy(F.lit(0)))
    return per_lang.select("orig_language", "movies", "revenue_total",
                           F.when(total != 0, F.col("revenue_total") / total).alias("revenue_share"))


def top_movies_per_year(dim_movie: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` highest-revenue movies per release year, ties sharing a rank.

    The rank filter lets Spark keep only each task's best rows per year before
    the shuffle (window group limit), so a crowded year does not reach one task whole.
    """
    src = dim_movie.where(F.col("id").isNotNull() & (F.col("revenue") > 0)) \
                   .select(release_year().alias("release_year"), "id", "title", "revenue")
    w = Window.partitionBy("release_year").orderBy(F.col("revenue").desc())
    ranked = src.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("release_year", "rank", "id", "title", "revenue")


def cumulative_releases_by_year(merged: DataFrame) -> DataFrame:
    """Movies per release year with running totals of movies and revenue over years."""
    per_year = merged.groupBy(release_year().alias("release_year")).agg(
        F.count(F.lit(1)).alias("movies"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    # One row per calendar year: the running window is over a tiny table.
    w = Window.orderBy("release_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select("release_year", "movies",
                           F.sum("movies").over(w).alias("cumulative_movies"),
                           F.sum("revenue").over(w).alias("cumulative_revenue"))


def genre_yoy_growth(mart_genre: DataFrame) -> DataFrame:
    """Change in movies per genre against the previous calendar year."""
    per = mart_genre.groupBy("genre", release_year().alias("release_year")).agg(F.count(F.lit(1)).alias("movies"))
    prev = per.select("genre", (F.col("release_year") + 1).alias("release_year"), F.col("movies").alias("prev"))
    j = per.join(prev, ["genre", "release_year"], "left")
    p = F.coalesce("prev", F.lit(0)).cast("long")
    return j.select("genre", "release_year", "movies", p.alias("prev_movies"),
                    F.when(p > 0, (F.col("movies") - p) / p).alias("growth"))


def genre_cooccurrence(merged: DataFrame) -> DataFrame:
    """Movies listing each unordered pair of distinct genre tokens.

    Pairs are formed inside each movie's (short) genre list with array
    functions, so there is no self-join and no second pass over the movies.
    """
    g = merged.where(F.col("id").isNotNull() & F.col("genres").isNotNull()).select(
        distinct_tokens("genres").alias("g"))
    pairs = F.flatten(F.transform("g", lambda a: F.transform(
        F.filter("g", lambda b: b > a), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (g.select(F.explode(pairs).alias("p")).groupBy("p.genre_a", "p.genre_b")
            .agg(F.count(F.lit(1)).alias("movies")))


def actor_pair_collaborations(merged: DataFrame, min_movies: int = 2) -> DataFrame:
    """Unordered pairs of credit tokens credited together on at least ``min_movies`` movies.

    People credited on fewer than ``min_movies`` movies cannot be in such a
    pair, so they are removed before the per-movie self-join. Both sides of
    the join come from one exploded projection partitioned by movie id.
    """
    c = _credit_genre_base(merged).select("id", F.explode("_credits").alias("actor"))
    busy = c.groupBy("actor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_movies).select("actor")
    c = c.join(busy, "actor", "left_semi")
    a, b = c.alias("a"), c.alias("b")
    pairs = a.join(b, (F.col("a.id") == F.col("b.id")) & (F.col("a.actor") < F.col("b.actor")))
    return (pairs.groupBy(F.col("a.actor").alias("actor_a"), F.col("b.actor").alias("actor_b"))
            .agg(F.count(F.lit(1)).alias("movies"))
            .where(F.col("movies") >= min_movies))


def genre_language_year_cube(mart_genre: DataFrame) -> DataFrame:
    """Distinct movies for all eight groupings of (genre, language label, release year).

    ``level`` has bit 4 for genre, 2 for language and 1 for year set when that
    column is rolled up.
    """
    src = mart_genre.select("id", "genre", "orig_language", release_year().alias("release_year"))
    return (src.cube("genre", "orig_language", "release_year")
            .agg(F.count_distinct("id").alias("movies"), F.grouping_id().cast("int").alias("level"))
            .select("genre", "orig_language", "release_year", "level", "movies"))


def country_languages(countries: DataFrame, lang_to_countries: DataFrame) -> DataFrame:
    """Distinct (alpha_2, language code) pairs: the languages spoken in each country.

    A lookup row links a country when its upper-cased country code equals the
    country's ``alpha_2``; rows without a language code link nothing.
    """
    l2c = lang_to_countries.where(F.col("lang_code").isNotNull() & (F.col("lang_code") != "")) \
                           .select(F.upper("country_code_name").alias("alpha_2"), "lang_code")
    return countries.select("alpha_2").join(l2c, "alpha_2").distinct()


def language_country_reach(merged: DataFrame, countries: DataFrame, lang_to_countries: DataFrame) -> DataFrame:
    """Per country: languages spoken there and distinct movies in one of them."""
    spoken = country_languages(countries, lang_to_countries)
    spoken = broadcast_if_small(spoken)
    n_lang = spoken.groupBy("alpha_2").agg(F.count(F.lit(1)).alias("languages"))
    movies = merged.where(F.col("id").isNotNull()).select("id", F.col("original_language").alias("lang_code"))
    reach = (movies.join(spoken, "lang_code").groupBy("alpha_2")
             .agg(F.count_distinct("id").alias("movies")))
    return (countries.select("alpha_2", "name", "region").join(n_lang, "alpha_2")
            .join(reach, "alpha_2", "left")
            .select("alpha_2", "name", "region", "languages",
                    F.coalesce("movies", F.lit(0)).cast("long").alias("movies")))


def region_rollup_movies(merged: DataFrame, countries: DataFrame, lang_to_countries: DataFrame) -> DataFrame:
    """Distinct movies reaching each country, sub-region, region and in total."""
    spoken = broadcast_if_small(country_languages(countries, lang_to_countries)
                                .join(countries.select("alpha_2", "region", "sub_region"), "alpha_2"))
    movies = merged.where(F.col("id").isNotNull()).select("id", F.col("original_language").alias("lang_code"))
    reach = movies.join(spoken, "lang_code").select("id", "region", "sub_region", "alpha_2")
    level = (F.grouping("region").cast("int") + F.grouping("sub_region").cast("int")
             + F.grouping("alpha_2").cast("int"))
    return (reach.rollup("region", "sub_region", "alpha_2")
            .agg(F.count_distinct("id").alias("movies"), level.alias("level"))
            .select("region", "sub_region", "alpha_2", "level", "movies"))


def runtime_percentiles_by_genre(mart_genre: DataFrame) -> DataFrame:
    """Exact runtime quartiles per genre, linear interpolation between ranks.

    Spark's exact percentile keeps a count per distinct value, and runtimes in
    minutes have few distinct values, so a large genre stays cheap.
    """
    src = mart_genre.where(F.col("runtime") > 0)
    q = F.percentile("runtime", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (src.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("genre", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def budget_band_returns(dim_movie: DataFrame) -> DataFrame:
    """Profitable share and median percent return per power-of-ten budget band."""
    src = dim_movie.where(F.col("percent_pure_income").isNotNull() & (F.col("budget") > 0)) \
                   .select(F.floor(F.log10("budget")).cast("int").alias("band"), "percent_pure_income")
    per_band = (src.groupBy("band")
                .agg(F.count(F.lit(1)).alias("movies"),
                     F.avg(F.when(F.col("percent_pure_income") > 0, 1.0).otherwise(0.0)).alias("profitable_share")))
    # The exact median without holding a band's values in one task.
    median = exact_quantile_by(src, "band", "percent_pure_income", 0.5, "median_return")
    return per_band.join(median, "band").select("band", "movies", "profitable_share", "median_return")


def keyword_tokens(merged: DataFrame) -> DataFrame:
    """Distinct non-empty keyword tokens per movie with a non-NULL id: (id, keyword)."""
    toks = F.filter(distinct_tokens("keywords"), lambda t: t != "")
    return merged.where(F.col("id").isNotNull()).select("id", "release_date", F.explode(toks).alias("keyword"))


def keyword_frequency(merged: DataFrame) -> DataFrame:
    """Movies carrying each keyword and the earliest release year among them."""
    return (keyword_tokens(merged).groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("movies"), F.min(release_year()).alias("first_year")))


def recommendation_edges(merged: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) edges from the recommendation lists, with dst_known.

    The edges and the known ids come from the same exploded projection of the
    merged movies, so both read one merge.
    """
    toks = F.filter(split_list("recommendations"), lambda t: t.rlike("^[0-9]+$"))
    x = merged.where(F.col("id").isNotNull()).select(F.col("id").alias("src"), F.explode_outer(toks).alias("_t"))
    edges = (x.select("src", F.col("_t").try_cast("long").alias("dst"))
             .where(F.col("dst").isNotNull()).distinct())
    known = x.select(F.col("src").alias("dst")).distinct().withColumn("_known", F.lit(True))
    return edges.join(known, "dst", "left").select(
        "src", "dst", F.coalesce("_known", F.lit(False)).alias("dst_known"))


def dangling_recommendations(edges: DataFrame) -> DataFrame:
    """Recommended ids with no merged movie and how many movies recommend them."""
    return (edges.where(~F.col("dst_known")).groupBy("dst")
            .agg(F.count(F.lit(1)).alias("recommenders")))


def reciprocal_recommendations(edges: DataFrame, merged: DataFrame) -> DataFrame:
    """Unordered pairs of movies recommending each other, with both titles."""
    e = edges.select("src", "dst")
    fwd = e.where(F.col("src") < F.col("dst")).alias("f")
    back = e.where(F.col("src") > F.col("dst")).alias("b")
    pairs = fwd.join(back, (F.col("f.src") == F.col("b.dst")) & (F.col("f.dst") == F.col("b.src"))) \
               .select(F.col("f.src").alias("movie_a"), F.col("f.dst").alias("movie_b"))
    titles = merged.where(F.col("id").isNotNull()).select("id", "title")
    ta = titles.select(F.col("id").alias("movie_a"), F.col("title").alias("title_a"))
    tb = titles.select(F.col("id").alias("movie_b"), F.col("title").alias("title_b"))
    return pairs.join(ta, "movie_a", "left").join(tb, "movie_b", "left") \
                .select("movie_a", "movie_b", "title_a", "title_b")


def status_by_year(merged: DataFrame) -> DataFrame:
    """Movies per release year and exact status value (NULL a group)."""
    return merged.groupBy(release_year().alias("release_year"), "status").agg(F.count(F.lit(1)).alias("movies"))


def movies_by_release_month(merged: DataFrame) -> DataFrame:
    """Movies and money totals per release month (first day of the month)."""
    return (merged.groupBy(F.trunc("release_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("movies"), F.sum("budget").alias("budget_total"),
                 F.sum("revenue").alias("revenue_total")))


def actor_genre_affinity(merged: DataFrame) -> DataFrame:
    """Movies per (credit token, genre token) and whether it is the actor's top genre.

    Each movie's credits are crossed with its own (short) genre list in place,
    so no join is needed.
    """
    per = (_credit_genre_base(merged).select(F.explode("_credits").alias("actor"), "_genres")
           .select("actor", F.explode("_genres").alias("genre"))
           .groupBy("actor", "genre").agg(F.count(F.lit(1)).alias("movies")))
    # An actor has at most a handful of genres, so the per-actor window is small.
    best = F.max("movies").over(Window.partitionBy("actor"))
    return per.select("actor", "genre", "movies", (F.col("movies") == best).alias("is_top"))


def fanout_size_report(merged: DataFrame) -> DataFrame:
    """Distinct token counts of the three lists per movie and the staging rows they give."""
    has_id = F.col("id").isNotNull()

    def n(list_col):
        return F.when(has_id & F.col(list_col).isNotNull(), F.size(distinct_tokens(list_col))) \
                .otherwise(F.lit(1)).cast("long")

    return merged.select("id", n("credits").alias("n_credits"), n("production_companies").alias("n_companies"),
                         n("genres").alias("n_genres")) \
                 .withColumn("staging_rows", F.col("n_credits") * F.col("n_companies") * F.col("n_genres"))


def unmatched_language_codes(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """Language codes of merged movies with no label (NULL code as one row) and their movies."""
    codes = broadcast_if_small(languages.select(F.col("alpha2").alias("original_language")))
    return (merged.join(codes, "original_language", "left_anti")
            .groupBy("original_language").agg(F.count(F.lit(1)).alias("movies")))


def lookup_seed_audit(languages: DataFrame, countries: DataFrame, lang_to_countries: DataFrame) -> DataFrame:
    """Findings in the lookup tables, one row per (issue, value)."""
    l2c = lang_to_countries
    unknown_lang = (l2c.where(F.col("lang_code").isNotNull() & (F.col("lang_code") != ""))
                    .join(languages.select(F.col("alpha2").alias("lang_code")), "lang_code", "left_anti")
                    .groupBy(F.col("lang_code").alias("value")).agg(F.count(F.lit(1)).alias("n"))
                    .select(F.lit("unknown_lang_code").alias("issue"), "value", "n"))
    blank = (l2c.where(F.trim(F.coalesce("lang_name", F.lit(""))) == "")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 0)
             .select(F.lit("blank_language").alias("issue"), F.lit(None).cast("string").alias("value"), "n"))
    repeated = (l2c.groupBy(F.col("country_code_name").alias("value")).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select(F.lit("repeated_country").alias("issue"), "value", "n"))
    unknown_country = (l2c.withColumn("alpha_2", F.upper("country_code_name"))
                       .join(countries.select("alpha_2"), "alpha_2", "left_anti")
                       .groupBy(F.col("country_code_name").alias("value")).agg(F.count(F.lit(1)).alias("n"))
                       .select(F.lit("unknown_country").alias("issue"), "value", "n"))
    return unknown_lang.unionByName(blank).unionByName(repeated).unionByName(unknown_country)


def stratified_movie_sample(merged: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each movie chosen independently with probability ``fraction``, by a seeded hash of its id.

    The choice depends only on the id and the seed, not on partitioning, so
    reruns and rescaled clusters give the same sample.
    """
    buckets = 1_000_000
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(buckets))
    m = merged.where(F.col("id").isNotNull())
    return m.where(u < F.lit(int(round(fraction * buckets)))) \
            .select("id", split_list("genres")[0].alias("stratum"), "title")


def validate_movie_records(movies: DataFrame) -> DataFrame:
    """One row per raw record and failed check: missing_id, missing_date or bad_date."""
    raw = models.conform_raw(movies, ["id", "title", "release_date"])
    src = raw.select("id", null_marker("title").alias("title"),
                     F.col("release_date").alias("raw_release_date"),
                     null_marker("release_date").alias("_date"))
    reasons = F.array_compact(F.array(
        F.when(F.col("id").isNull(), F.lit("missing_id")),
        F.when(F.col("_date").isNull(), F.lit("missing_date")),
        F.when(F.col("_date").isNotNull() & parse_date("_date").isNull(), F.lit("bad_date")),
    ))
    return src.select(F.explode(reasons).alias("reason"), "id", "title", "raw_release_date")


def data_quality_profile(movies: DataFrame) -> DataFrame:
    """Per raw column: rows, NULLs, missing markers, NaNs and distinct remaining values.

    The table is unpivoted to (column, value) once, so all twenty columns are
    profiled in one aggregation with a single distinct count.
    """
    typed = models.conform_raw(movies)
    cells = []
    for c in models.RAW_COLUMNS:
        t = models.RAW_TYPES[c]
        v = F.col(c)
        is_null = v.isNull()
        if isinstance(t, T.StringType):
            marker, nan = v.isin(*MISSING_MARKERS), F.lit(False)
        elif isinstance(t, T.DoubleType):
            marker, nan = F.lit(False), F.isnan(v)
        else:
            marker, nan = F.lit(False), F.lit(False)
        rest = F.when(~is_null & ~F.coalesce(marker, F.lit(False)) & ~F.coalesce(nan, F.lit(False)),
                      v.cast("string"))
        cells.append(F.struct(F.lit(c).alias("column_name"), is_null.alias("is_null"),
                              F.coalesce(marker, F.lit(False)).alias("is_marker"),
                              F.coalesce(nan, F.lit(False)).alias("is_nan"), rest.alias("value")))
    long = typed.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    return (long.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("rows_total"),
                 F.count(F.when(F.col("is_null"), 1)).alias("null_count"),
                 F.count(F.when(F.col("is_marker"), 1)).alias("marker_count"),
                 F.count(F.when(F.col("is_nan"), 1)).alias("nan_count"),
                 F.count_distinct("value").alias("distinct_count")))
