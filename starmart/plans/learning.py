"""Models learned from the catalogue with Spark ML (distributed fitting and scoring)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    IndexToString,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import distinct_tokens, release_year


def _log1p(c: str):
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))


def revenue_regression(dim_movie: DataFrame, merged: DataFrame, holdout_modulus: int = 7) -> DataFrame:
    """Fit ln(revenue) on movie attributes and predict revenue for held-out movies.

    Features: ln budget, ln votes, rating, runtime, ln popularity, release year
    and the movie's genre tokens (bag of tokens). Training rows are the movies
    whose id is not a multiple of ``holdout_modulus``; the others are predicted.
    """
    genres = merged.where(F.col("id").isNotNull()).select(
        "id", F.coalesce(distinct_tokens("genres"), F.array().cast("array<string>")).alias("genre_tokens"))
    rows = (dim_movie.where(F.col("id").isNotNull() & (F.col("budget") > 0) & (F.col("revenue") > 0))
            .join(genres, "id", "left")
            .select("id", "revenue", F.log("revenue").alias("label"),
                    F.log("budget").alias("f_budget"), _log1p("vote_count").alias("f_votes"),
                    F.coalesce("vote_average", F.lit(0.0)).alias("f_rating"),
                    F.coalesce("runtime", F.lit(0.0)).alias("f_runtime"),
                    _log1p("popularity").alias("f_popularity"),
                    F.coalesce(release_year(), F.lit(2000)).cast("double").alias("f_year"),
                    F.coalesce("genre_tokens", F.array().cast("array<string>")).alias("genre_tokens")))
    held_out = (F.col("id") % holdout_modulus) == 0
    train, test = rows.where(~held_out), rows.where(held_out)
    pipeline = Pipeline(stages=[
        CountVectorizer(vocabSize=2**31 - 1, inputCol="genre_tokens", outputCol="f_genres", minDF=1.0),
        VectorAssembler(inputCols=["f_budget", "f_votes", "f_rating", "f_runtime", "f_popularity", "f_year",
                                   "f_genres"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("id", F.col("revenue").alias("actual_revenue"),
                                        F.exp("prediction").alias("predicted_revenue"))


def genre_from_overview_classifier(merged: DataFrame, holdout_fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Predict a movie's primary genre from its overview and tagline text.

    Text is tokenised, hashed into term frequencies and weighted by IDF; a
    multinomial naive Bayes model is trained on the movies outside a seeded
    hash hold-out. Every movie with text and genres is scored; ``held_out``
    marks the movies not used for training, ``correct`` whether the predicted
    genre is one of the movie's genre tokens.
    """
    m = merged.where(F.col("id").isNotNull() & F.col("genres").isNotNull())
    text = F.concat_ws(" ", F.coalesce("overview", F.lit("")), F.coalesce("tagline", F.lit("")))
    buckets = 1000
    held = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(buckets)) < F.lit(int(holdout_fraction * buckets))
    rows = m.select("id", text.alias("text"), distinct_tokens("genres").alias("genre_tokens"),
                    F.split("genres", "-")[0].alias("primary_genre"), held.alias("held_out")) \
            .where(F.length(F.trim("text")) > 0)
    train = rows.where(~F.col("held_out"))
    indexer = StringIndexer(inputCol="primary_genre", outputCol="label", handleInvalid="keep")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])
    model = pipeline.fit(train)
    labels = model.stages[0].labelsArray[0]
    scored = IndexToString(inputCol="prediction", outputCol="predicted_genre", labels=list(labels)).transform(
        model.transform(rows))
    return scored.select("id", "primary_genre", "predicted_genre",
                         F.array_contains("genre_tokens", F.col("predicted_genre")).alias("correct"), "held_out")


def movie_profile_clusters(merged: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Cluster movies on standardised ln budget, ln revenue, runtime and rating with k-means."""
    rows = merged.where(F.col("id").isNotNull()).select(
        "id", _log1p("budget").alias("f_budget"), _log1p("revenue").alias("f_revenue"),
        F.coalesce("runtime", F.lit(0.0)).alias("f_runtime"),
        F.coalesce("vote_average", F.lit(0.0)).alias("f_rating"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["f_budget", "f_revenue", "f_runtime", "f_rating"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select("id", F.col("cluster").cast("int").alias("cluster"), "f_budget",
                                        "f_revenue", "f_runtime", "f_rating")
