"""Nested movie documents for a catalogue website."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import distinct_tokens, split_list
from starmart.plans.models import enrich_language
from starmart.sources.tables import TableStore


def _listed(column: str) -> Column:
    return F.coalesce(F.filter(distinct_tokens(column), lambda t: t != ""), F.array().cast("array<string>"))


def movie_documents(merged: DataFrame, languages: DataFrame) -> DataFrame:
    """One document per movie: its lists in listed order and the known movies it recommends, by id and title.

    Lists hold each token once and are empty, never NULL, where nothing is listed. A movie does not
    recommend itself; one without a title is still recommended. ``merged`` is read twice.
    """
    movies = merged.where(F.col("id").isNotNull())
    digits = F.filter(split_list("recommendations"), lambda t: t.rlike("^[0-9]+$"))
    ids = F.array_distinct(F.transform(digits, lambda t: t.try_cast("long")))
    named = movies.select(F.col("id").alias("other"), "title")
    recommended = movies.select("id", F.posexplode(ids).alias("place", "other")).where("other != id").join(named, "other") \
        .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", F.col("other").alias("id"), "title"))).alias("others"))
    others = F.transform("others", lambda o: F.struct(o["id"].alias("id"), o["title"].alias("title")))
    return enrich_language(movies, languages).join(recommended, "id", "left").select(
        "id", "title", F.col("orig_language").alias("language"), "release_date", _listed("genres").alias("genres"),
        _listed("production_companies").alias("companies"), _listed("credits").alias("credits"), _listed("keywords").alias("keywords"),
        F.coalesce(others, F.array().cast("array<struct<id:bigint,title:string>>")).alias("recommended"))


def write_documents(documents: DataFrame, store: TableStore, name: str = "movie_documents") -> DataFrame:
    """Write documents as JSON, one per line, and return them read back."""
    store.write(name, documents, fmt="json", ignoreNullFields="false")
    return documents.sparkSession.read.schema(documents.schema).option("mode", "FAILFAST").json(store.current_path(name))
