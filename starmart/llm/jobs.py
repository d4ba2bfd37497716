"""Corpus jobs over a folder of input tables.

Every job takes a ``SparkSession`` and the folder that holds the Parquet tables ``documents``,
``labels``, ``pages`` and ``embeddings``, and returns a DataFrame over all of its table's rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, language_id, language_model, mixing, pii, quality, similar_sets, topk, toxicity, warc
from starmart.sources.tables import fresh_dir, read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(tokenizer: str | None) -> str:
    """The given tokenizer file, else the word BPE file in the folder that TOKENIZER_DIR names."""
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def every(n: int, key: str = "doc_id") -> Column:
    """A fixed n-th of the rows, chosen by the checksum of their key."""
    return F.crc32(F.col(key).cast("string")) % n == 0


def encode_and_decode(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every text and decode it again; per document the number of tokens and digests of both results."""
    path = tokenizer_path(tokenizer)
    encoded = bpe.encode(read_table(spark, base, "documents").select("doc_id", "text"), path, keep=["doc_id"])
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.decode(encoded, path, keep=["doc_id", "token_ids"]).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of 0.9 or more over three-word shingles."""
    docs = read_table(spark, base, "documents")
    return similar_sets.similar_components(docs, size=3, percent=90).withColumnRenamed("key", "doc_id")


def warc_round_trip(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Archive all pages as WARC files, normalise the files, and read every record back through the index."""
    target = target or fresh_dir(spark, "warc")
    warc.write_archives(read_table(spark, base, "pages"), f"{target}/streams")
    index = warc.normalise(spark, f"{target}/streams", f"{target}/records")
    return warc.read_records(index, f"{target}/records").select(
        warc.page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id(F.col("refers_to")).alias("refers_to"))


def toxicity_scores(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Score every document for low quality and then toxicity, and mark the toxic ones.

    The table ``labels`` has both categories for some documents; the chain learns from at most
    about 20,000 of them.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    chain = toxicity.train(docs, read_table(spark, base, "labels"), ["quality", "toxic"])
    return toxicity.score(docs, chain).select(
        "doc_id", (F.col("toxic_probability") >= threshold).alias("toxic"), "toxic_probability", "quality_probability")


def nearest_vectors(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """For every twentieth vector, the ``k`` others with the greatest inner product, components rounded down to 1/64."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", topk.quantise(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), k).withColumnRenamed("id", "vec_id")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every text and whether it passes: at least 20 words, at most 30 % of them repeated, and all rules."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality.apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("passed")).alias("kept"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """log10 probability of every text under models learned from nine tenths of the documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", every(10).alias("held_out"))
    return language_model.score(docs, docs.where("not held_out"), keep=["doc_id", "held_out"])


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """All documents, repeated so that large sources weigh by the root of their size, in random order."""
    return mixing.mix_sources(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every text, learned from four fifths of the labelled documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang", every(5).alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    return language_id.identify(docs, model, keep=["doc_id", "held_out"]).select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every text: counts and a digest of what the fixed rules find, and all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")

    def written(spans: str) -> Column:
        names = F.array(*map(F.lit, pii.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("usual_spans", lambda s: s["kind"] == kind)).cast("long")

    return pii.find_spans(docs, pii.train(docs), keep=["doc_id"]).select(
        "doc_id", *[count(kind).alias(f"n_{name}") for kind, name in enumerate(pii.KINDS)],
        F.sha2(written("usual_spans"), 256).alias("base_sha256"), written("pii_spans").alias("spans"))
