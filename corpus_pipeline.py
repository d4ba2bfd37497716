"""Prepare a corpus of documents for training a language model.

``STAGES`` lists the steps in order. Each takes the Spark session, the documents that the step
before left, and the folder of input tables. ``run`` applies them to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, language_id, mixing, similar_sets, toxicity
from starmart.llm.jobs import tokenizer_path
from starmart.llm.text import broadcast_up_to
from starmart.sources.tables import fresh_dir, read_table

LEAST_LANGUAGE_SHARE = 0.3
TOXIC = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a letter, or whose main language has under 30 % of the letters.

    Languages are learned from the documents that name theirs; if none does, all documents stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    columns = docs.columns
    return language_id.identify(docs, model).where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SHARE)) \
        .select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the classifier chain calls toxic; if there are no labels, all stay."""
    chain = toxicity.train(docs, read_table(spark, base, "labels"), ["quality", "toxic"])
    return toxicity.score(docs, chain).where(F.coalesce("toxic_probability", F.lit(0.0)) < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by five-word shingles at 0.8 or more.

    Of rows with the same id one stays. Documents without words or without an id all stay.
    """
    found = similar_sets.similar_components(docs, size=5, percent=80)
    repeated = broadcast_up_to(500_000, found.groupBy("key").count().where("count > 1").select(F.col("key").alias("doc_id")))
    others = broadcast_up_to(500_000, found.where("component_id != key").select(F.col("key").alias("doc_id")))
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat documents so that large sources weigh by the root of their size, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode(docs, tokenizer_path(None))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixture", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one leaves."""
    docs, target = read_table(spark, base, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
