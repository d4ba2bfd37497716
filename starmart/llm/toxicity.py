"""Toxicity by a classifier chain.

Categories are predicted one after the other with linear models. Each model also sees the
probabilities of the earlier categories. While training, those come from models that did not see
the row, so later models learn how far earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import column, named, numbered

STEMS = (4, 5)  # lengths of word beginnings that are features of their own
FOLDS = 3


def beginnings(words: Column, length: int) -> Column:
    return F.transform(words, lambda w: F.left(w, F.lit(length)))


def among(words: Column, wanted: list[str] | None) -> Column:
    """The words that are wanted; all if that is None."""
    if wanted is None:
        return words
    return F.filter(words, lambda w: w.isin(wanted)) if wanted else F.array().cast("array<string>")


def with_words(docs: DataFrame, text: Column) -> DataFrame:
    """Add ``_words``, the lower-case words of a text; a NULL text has none."""
    return docs.withColumn("_words", F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def evidence(words: Column, wanted: list[str] | None = None) -> Column:
    """The features of a text: its words, and their beginnings marked by ``*``; only ``wanted`` ones if given."""
    found = [F.array_distinct(among(words, None if wanted is None else [w for w in wanted if not w.endswith("*")]))]
    for length in STEMS:
        stems = None if wanted is None else [w[:-1] for w in wanted if w.endswith("*") and len(w) == length + 1]
        found.append(F.transform(F.array_distinct(among(beginnings(words, length), stems)), lambda w: F.concat(w, F.lit("*"))))
    return F.concat(*found)


@dataclass
class Chain:
    """A fitted chain: its features, and a model for each category in order (None: nothing to learn from)."""

    features: list[str]
    models: dict[str, LogisticRegressionModel | None]


def sample_labelled(docs: DataFrame, labels: DataFrame, key_col: str, text_col: str, categories: list[str], rows: int) -> DataFrame:
    """About ``rows`` labelled texts, chosen by a hash of the key, with a fold number from 0.

    ``rows`` bounds the join side that is broadcast.
    """
    complete = labels.dropna(subset=[key_col, *categories]).select(
        column(key_col).alias("_key"), *[column(c).cast("double").alias(f"_{i}") for i, c in enumerate(categories)])
    share = min(1.0, rows / max(1, complete.count()))
    chosen = complete.where(F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.join(F.broadcast(chosen), column(key_col) == F.col("_key")).select(
        column(text_col).alias("_text"), *[f"_{i}" for i in range(len(categories))],
        F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(FOLDS)).alias("_fold"))


def select_features(sample: DataFrame, categories: int, per_category: int, least_texts: int) -> list[str]:
    """For each category, the features whose presence depends on it most, by the chi-square statistic."""
    sums = [F.sum(f"_{i}").alias(f"_{i}") for i in range(categories)]
    totals = sample.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    counted = with_words(sample, F.col("_text")).select(F.explode(evidence(F.col("_words"))).alias("feature"), *[f"_{i}" for i in range(categories)]) \
        .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), *sums).where(F.col("n") >= least_texts).checkpoint()
    names: dict[str, None] = {}
    for i in range(categories):
        n, positive = float(totals["n"]), float(totals[f"_{i}"] or 0)
        away = F.col(f"_{i}") * n - F.col("n") * positive
        spread = F.col("n") * (n - F.col("n")) * positive * (n - positive)
        best = counted.where(spread > 0).orderBy(F.desc(away * away / spread), "feature").limit(per_category)
        names |= dict.fromkeys(r["feature"] for r in best.select("feature").collect())
    return sorted(names)


def vectors(docs: DataFrame, text: Column, features: list[str]) -> DataFrame:
    """Add the column ``_features``: which features a text has."""
    counter = CountVectorizerModel.from_vocabulary(features or ["*"], inputCol="_evidence", outputCol="_features", binary=True)
    found = with_words(docs, text).withColumn("_evidence", evidence(F.col("_words"), features))
    return counter.transform(found).drop("_words", "_evidence")


def with_earlier(df: DataFrame, earlier: list[str]) -> DataFrame:
    """Add ``_input``: the features and the earlier categories' probabilities."""
    return VectorAssembler(inputCols=["_features", *earlier], outputCol="_input").transform(df)


def predicted(df: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    """Add the probability of a category as column ``name``."""
    return model.transform(df).withColumn(name, vector_to_array("_probability")[1]).drop("_raw", "_probability", "_guess")


def train(docs: DataFrame, labels: DataFrame, categories: list[str], key_col: str = "doc_id", text_col: str = "text",
          sample_rows: int = 20_000, features_per_category: int = 400, least_texts: int = 10) -> Chain:
    """Fit the chain on labelled texts: ``labels`` has the key and a 0/1 column for each category.

    At most about ``sample_rows`` labelled texts are used, chosen by a hash of their key; rows with a
    NULL label are left out. Without a labelled text there are no models.
    """
    sample = sample_labelled(docs, labels, key_col, text_col, categories, sample_rows).checkpoint()
    features = select_features(sample, len(categories), features_per_category, least_texts)
    rows = vectors(sample, F.col("_text"), features).drop("_text").coalesce(4).checkpoint()
    if rows.isEmpty():
        return Chain([], dict.fromkeys(categories))
    models, earlier = {}, []
    for i, category in enumerate(categories):
        rows = with_earlier(rows, earlier)
        fitter = LogisticRegression(featuresCol="_input", labelCol=f"_{i}", rawPredictionCol="_raw", probabilityCol="_probability",
                                    predictionCol="_guess", regParam=1e-3, maxIter=25)
        models[category] = fitter.fit(rows)
        if i < len(categories) - 1:
            unseen = [predicted(rows.where(F.col("_fold") == fold), fitter.fit(rows.where(F.col("_fold") != fold)), f"_p{i}")
                      for fold in range(FOLDS) if not rows.where(F.col("_fold") != fold).isEmpty()]
            together = unseen[0]
            for more in unseen[1:]:
                together = together.unionByName(more)
            rows = together.coalesce(4).checkpoint()
            earlier.append(f"_p{i}")
        rows = rows.drop("_input")
    return Chain(features, models)


def score(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """Add ``<category>_probability`` for each category of the chain.

    A NULL text counts as empty. Columns that already have these names are replaced. If there was
    nothing to learn from, the probabilities are NULL.
    """
    names = {category: f"{category}_probability" for category in chain.models}
    taken = {name.lower() for name in names.values()}
    kept = [c for c in docs.columns if c.lower() not in taken]
    if None in chain.models.values():
        return docs.select(*map(column, kept), *[F.lit(None).cast("double").alias(name) for name in names.values()])
    # The documents' columns bear numbers until the end, so that none can clash with a column made here.
    out = vectors(docs.select(*numbered(kept), column(text_col).alias("_text")), F.col("_text"), chain.features)
    earlier = []
    for i, (category, model) in enumerate(chain.models.items()):
        out = predicted(with_earlier(out, earlier), model, f"_p{i}").drop("_input")
        earlier.append(f"_p{i}")
    return out.select(*named(kept), *[F.col(f"_p{i}").alias(name) for i, name in enumerate(names.values())])
