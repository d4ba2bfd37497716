"""Language identification of mixed-language texts.

Every word gets a score for each language from the letter sequences learned for it. Only languages
that use the word's script compete. A Viterbi pass over the words, with a penalty for switching,
labels spans of one language; the language with the most letters is the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import add_columns, column, slices, word_codes

UNKNOWN = "und"
BUCKETS = 1 << 16
LENGTHS = (1, 2, 3, 4)
SLICE_BYTES = 16 << 20
WORD_BYTES = 1 << 17  # words whose letter sequences are held at once; these take some hundred times the space

# First code points of script ranges. Other letters count as the script of the range they fall in.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Odia"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1800, "Mongolian"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Symbols"), (0x3040, "Kana"), (0x3100, "Han"), (0x3130, "Hangul"),
    (0x3190, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"),
    (0x20000, "Han"),
]
STARTS = np.array([start for start, _ in SCRIPTS])
NAMES = [*dict.fromkeys(name for _, name in SCRIPTS)]
SCRIPT_OF = np.array([NAMES.index(name) for _, name in SCRIPTS])


def is_letter(points: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter; each distinct one is looked up once."""
    distinct, which = np.unique(points, return_inverse=True)
    return np.fromiter((chr(p).isalpha() for p in distinct.tolist()), bool, len(distinct))[which]


@dataclass
class Letters:
    """Letter sequences of words: hashed ``grams`` with their ``owner`` word, and per word its number
    of letters and the script of its letters."""

    grams: np.ndarray
    owner: np.ndarray
    letters: np.ndarray
    script: np.ndarray


def letters_of(words: pa.Array) -> Letters:
    text = "\n" + "".join(w + "\n" for w in words.to_pylist()).lower()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = is_letter(points)
    gap = points == 10
    points = np.where(letter, points, 10)  # what is no letter ends a sequence like a word's end
    word = np.cumsum(gap) - 1
    grams, owner = [], []
    hashed = np.zeros(len(points), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        hashed = hashed[:len(points) - n + 1] * np.uint64(0x100000001B3) + points[n - 1:].astype(np.uint64) + np.uint64(n)
        if n in LENGTHS:
            at = np.arange(len(hashed))
            inside = np.ones(len(at), bool)
            for i in range(1, n - 1):
                inside &= letter[at + i]
            inside &= letter[at] | letter[at + min(1, n - 1)]  # at least one letter
            at = at[inside]
            grams.append((hashed[at] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64) % BUCKETS)
            owner.append(word[at])
    count = np.bincount(word[letter], minlength=len(words))[:len(words)]
    script = np.zeros(len(words), np.int64)
    script[word[letter]] = SCRIPT_OF[np.searchsorted(STARTS, points[letter], side="right") - 1]
    return Letters(np.concatenate(grams), np.concatenate(owner), count, script)


def some_words(words: pa.Array) -> Iterator[pa.Array]:
    """The words in order, in pieces of ``WORD_BYTES`` or a single word."""
    for part in slices([pa.RecordBatch.from_arrays([words], names=["word"])], "word", WORD_BYTES):
        yield part["word"]


@dataclass
class Model:
    """``scores[gram, language]`` are log probabilities; ``uses[script, language]`` says who competes."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray
    worst: float = -3.0
    switch: float = 6.0


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_share: float = 0.001) -> Model:
    """Learn from all labelled texts; rows with a NULL text or language are left out.

    The counts are summed in Spark. What reaches the driver is at most one row per language and
    hash bucket, whatever the corpus holds. A language uses a script if at least ``least_share`` of
    its letters belong to it.
    """
    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches, "text"):
            bounds, codes, words = word_codes(part["text"])
            if not len(words):
                continue
            langs = part["lang"].to_pylist()
            owner = np.repeat(np.arange(len(langs)), np.diff(bounds))
            names = [*dict.fromkeys(langs)]
            lang = np.array([names.index(x) for x in langs])[owner]
            times = [np.bincount(codes[lang == i], minlength=len(words)) for i in range(len(names))]
            start = 0
            for piece in some_words(words):
                found, end = letters_of(piece), start + len(piece)
                for name, all_times in zip(names, times, strict=True):
                    here = all_times[start:end]
                    total = sums.setdefault(name, np.zeros(BUCKETS + len(NAMES)))
                    total[:BUCKETS] += np.bincount(found.grams, here[found.owner], BUCKETS)
                    total[BUCKETS:] += np.bincount(found.script, here * found.letters, len(NAMES))
                start = end
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(total[at].astype(np.int64))],
                                             names=["lang", "bucket", "n"])

    labelled = docs.select(column(text_col).alias("text"), column(lang_col).cast("string").alias("lang")) \
        .where("text is not null and lang is not null")
    counts = labelled.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    table = np.zeros((BUCKETS + len(NAMES), len(languages)))
    if languages:
        table[counts["bucket"].to_numpy(), pc.index_in(counts["lang"], pa.array(languages)).to_numpy()] = counts["n"].to_numpy()
    grams, scripts = table[:BUCKETS], table[BUCKETS:]
    scores = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * BUCKETS))
    uses = (scripts > 0) & (scripts >= least_share * scripts.sum(0))
    return Model(languages, scores.astype(np.float32), uses)


def word_scores(model: Model, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores of each word, 0 for its best language and not below the model's worst; its number of
    letters; and how many of them belong to a script that some language uses."""
    known = model.uses.any(1)
    rivals = model.uses | ~known[:, None]  # a script that no language uses leaves all in the running
    scores, letters, claimed = [np.empty((0, len(model.languages)), np.float32)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for piece in some_words(words):
        found = letters_of(piece)
        sums = np.stack([np.bincount(found.owner, model.scores[found.grams, i], len(piece))[:len(piece)]
                         for i in range(len(model.languages))], axis=1)
        sums = np.where(rivals[found.script], sums, -np.inf)
        best = np.maximum(sums - sums.max(1, keepdims=True), model.worst)
        best[found.letters == 0] = 0
        scores.append(best.astype(np.float32))
        letters.append(found.letters)
        claimed.append(found.letters * known[found.script])
    return np.concatenate(scores), np.concatenate(letters), np.concatenate(claimed)


def spans(scores: np.ndarray, codes: np.ndarray, bounds: np.ndarray, switch: float) -> np.ndarray:
    """The best language for each word of each text, all texts side by side."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, longest = bounds[:-1][order], int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    stay = np.empty((len(codes), scores.shape[1]), bool)
    source = np.empty(len(codes), np.int16)
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    rows = np.arange(len(order))
    for step in range(longest):
        n = active[step]
        at, now = starts[:n] + step, best[:n]
        top = now.argmax(1)
        moved = (now[rows[:n], top] - switch)[:, None]
        stay[at], source[at] = now >= moved, top
        best[:n] = np.maximum(now, moved) + scores[codes[at]]
    state, labels = best.argmax(1), np.empty(len(codes), np.int16)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at, now = starts[:n] + step, state[:n]
        labels[at] = now
        state[:n] = np.where(stay[at, now], now, source[at])
    return labels


def identify(docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every text.

    ``lang_spans`` lists the runs of one language: ``lang``, first ``word`` (from 0) and number of
    ``words``. ``lang_pred`` has the most letters, ties going to the first in alphabetical order;
    ``score`` is its share of the letters, so letters of scripts never seen in training lower it.
    NULL texts and texts without a letter get ``und``, score
    0 and no spans, as does every text if no language was learned. Input columns with these names are replaced.
    """
    added = "lang_pred string, score double, lang_spans array<struct<lang:string,word:int,words:int>>"
    if not model.languages:
        names = {f.name.lower() for f in T.StructType.fromDDL(added)}
        rest = [column(c) for c in docs.columns if c.lower() not in names and (keep is None or c in keep)]
        return docs.select(*rest, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<lang:string,word:int,words:int>>").alias("lang_spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        bounds, codes, words = word_codes(part[text_col])
        rows, langs = part.num_rows, len(model.languages)
        scores, letters, claimed = word_scores(model, words)
        labels = spans(scores, codes, bounds, model.switch)
        text = np.repeat(np.arange(rows), np.diff(bounds))
        shares = np.bincount(text * langs + labels, claimed[codes], rows * langs).reshape(rows, langs)
        total = np.bincount(text, letters[codes], rows)
        known = total > 0
        first = np.ones(len(codes), bool)
        first[1:] = (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])
        first &= known[text]
        at = np.flatnonzero(first)
        ends = np.append(at[1:], len(codes))
        ends = np.minimum(ends, bounds[1:][text[at]])
        names = pa.array([*model.languages, UNKNOWN])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(text[at], minlength=rows))]).astype(np.int32)
        items = pa.StructArray.from_arrays([names.take(pa.array(labels[at])), pa.array((at - bounds[text[at]]).astype(np.int32)),
                                            pa.array((ends - at).astype(np.int32))], names=["lang", "word", "words"])
        return [names.take(pa.array(np.where(known, shares.argmax(1), langs))),
                pa.array(shares.max(1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(offsets), items)]

    return add_columns(docs, text_col, added, work, keep, SLICE_BYTES)
