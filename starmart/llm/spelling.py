"""Group spelling variants of words by searching the neighbourhood of each word.

Two words are near if one letter inserted, deleted or replaced turns one into the other. Every word
of the vocabulary generates the words next to it as rolling hashes, and a Bloom filter tells which of
them may exist. The filter is cut by word length, and each word sets its bits in a single block of
it, so that a probe reads one number. Only what passes the filter is shuffled and joined with the
vocabulary, which removes the false positives.

The filter that is broadcast has a fixed greatest size. A larger vocabulary is searched in several
passes, each with the filter of a part of the words.
"""

from __future__ import annotations

import string
from functools import reduce
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import column, mix

LETTERS = "a-zÀ-ÿ"  # of a word, after A-Z are lower-cased
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
LONG = 64  # words of this length or more share a part of the filter
FILTER_BLOCKS = 1 << 21  # of 64 bits: the most that is broadcast at a time
BLOCK_WORDS = 3  # words for each block on average
PROBES = 1 << 20  # generated at a time


def lower_words(text: Column, least_length: int) -> Column:
    """The words of a text that have ``least_length`` letters or more, with A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least_length},}}+"), F.lit(0))


def powers(count: int) -> np.ndarray:
    """The powers of BASE from 0 on, modulo 2^64."""
    out = np.full(count, np.uint64(BASE))
    out[:1] = 1
    return np.multiply.accumulate(out)


def by_length(words: list[str], most: int = PROBES):
    """Words of one length at a time: their positions and a matrix of their letters' codes."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        which = np.flatnonzero(lengths == length)
        for some in np.array_split(which, ceil(len(which) * length / most)):
            letters = "".join([words[i] for i in some]).encode("utf-32-le")
            yield some, np.frombuffer(letters, np.uint32).reshape(len(some), length).astype(np.uint64)


def word_keys(words: list[str]) -> np.ndarray:
    """A 64-bit key for each word, made from the sum that neighbours are derived from."""
    out = np.empty(len(words), np.uint64)
    for which, codes in by_length(words):
        out[which] = mix((codes * powers(codes.shape[1])).sum(1))
    return out


def bits(keys: np.ndarray) -> np.ndarray:
    """The five bits that a key sets in its block."""
    one = np.uint64(1)
    return reduce(np.bitwise_or, (one << (keys >> np.uint64(6 * i) & np.uint64(63)) for i in range(5)))


def blocks(keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The block of each key, given the first block of its part of the filter and the number of blocks there."""
    return starts + (((keys >> np.uint64(32)) * counts.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)


def neighbours(codes: np.ndarray, alphabet: np.ndarray):
    """Keys of the words that words of one length turn into: ``(their length, keys, which exist)``.

    Of two near words only one generates the other: the longer one, or the one whose letter has the
    lower code. Deleting any of several equal letters in a row gives the same word, so only the last
    one is deleted.
    """
    length = codes.shape[1]
    power = powers(length)
    terms = codes * power
    total = terms.sum(1, keepdims=True)
    after = total - np.cumsum(terms, 1)
    last = np.ones(codes.shape, bool)
    last[:, :-1] = codes[:, 1:] != codes[:, :-1]
    yield length - 1, mix(total - terms - after + after * np.uint64(pow(BASE, -1, 1 << 64))), last
    for letter in alphabet:
        yield length, mix(total + (letter - codes) * power), codes < letter


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words, each once: ``word``, ``n``, ``other``, ``other_n``.

    ``vocabulary`` is a stored table of distinct words with ``n`` and their ``key``.
    """
    spark = vocabulary.sparkSession
    part = F.least(F.length("word"), F.lit(LONG))
    sizes = np.zeros(LONG + 1, np.int64)
    for row in vocabulary.groupBy(part.alias("part")).count().collect():
        sizes[row["part"]] = row["count"]
    passes = max(1, ceil(sizes.sum() / BLOCK_WORDS / FILTER_BLOCKS))
    counts = -(-sizes // (BLOCK_WORDS * passes))
    starts = np.cumsum(counts) - counts
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint64)

    def marks(batches):
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            at = batch["part"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(blocks(keys, starts[at], counts[at])), pa.array(bits(keys).view(np.int64))],
                                             names=["block", "bits"])

    def probe(shared, turn: int):
        def run(batches):
            bloom = shared.value
            for batch in batches:
                words = batch["word"].to_pylist()
                for which, codes in by_length(words):
                    rows, found = [], []
                    for length, keys, real in neighbours(codes, alphabet):
                        at = min(length, LONG)
                        if not counts[at]:
                            continue
                        row, place = np.nonzero(real & (keys.view(np.int64) % passes == turn) if passes > 1 else real)
                        keys = keys[row, place]
                        wanted = bits(keys)
                        passed = bloom[blocks(keys, starts[at], counts[at])] & wanted == wanted
                        rows.append(row[passed])
                        found.append(keys[passed])
                    if rows:
                        both = np.unique(np.stack([np.concatenate(rows).astype(np.uint64), np.concatenate(found)]), axis=1)
                        source = batch.take(pa.array(which[both[0].astype(np.int64)]))
                        yield pa.RecordBatch.from_arrays([source["word"], source["n"], pa.array(both[1].view(np.int64))], names=["word", "n", "key"])
        return run

    found = []
    for turn in range(passes):
        marked = vocabulary.where(F.pmod("key", F.lit(passes)) == turn).select("key", part.alias("part")).mapInArrow(marks, "block long, bits long") \
            .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        bloom = np.zeros(int(counts.sum()), np.uint64)
        bloom[marked["block"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
        found.append(vocabulary.select("word", "n").mapInArrow(probe(spark.sparkContext.broadcast(bloom), turn), "word string, n long, key long"))
    other = vocabulary.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return reduce(DataFrame.unionAll, found).join(other, "key").where(F.levenshtein("word", "other", 1) == 1).drop("key")


def count_words(texts: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """The vocabulary of all texts: ``word`` and how often it occurs, ``n``.

    Words are runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) with A-Z in lower case. Shorter
    and rarer words are left out.
    """
    return texts.select(F.explode(lower_words(column(text_col), least_length)).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def spelling_forms(texts: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual spelling of every word of the texts.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``form`` is the most
    frequent near word (ties: the first in code-point order), if it occurs at least ``ratio`` times as
    often as the word; else NULL. ``root`` is where the forms of forms end, the word itself if it has
    none. NULL and empty texts have no words, repeated rows count as often as they occur, an empty table
    gives an empty one, and other columns are ignored. ``ratio`` must be above 1, so that chains end.
    """
    def add_keys(batches):
        for batch in batches:
            yield batch.append_column("key", pa.array(word_keys(batch["word"].to_pylist()).view(np.int64)))

    vocabulary = count_words(texts, text_col, least_length, least_count).mapInArrow(add_keys, "word string, n long, key long").checkpoint()
    pairs = near_pairs(vocabulary)
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = pairs.unionAll(pairs.select("other", "other_n", "word", "n")).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    forms = vocabulary.select("word", "n").join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")).checkpoint()

    # Each step along a chain multiplies n, so the greatest n bounds the steps; every round doubles those taken.
    steps = 1 + int(log(forms.agg(F.max("n")).first()[0] or 1, ratio))
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
