"""Quality rules: a table of thresholds compiled into Spark expressions.

Every rule bounds one ratio of a text. The ratios and the verdict are plain column expressions,
so filtering a corpus is one pass without a shuffle or a user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import column, named, numbered

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
OTHER_SCRIPT = r"[[\p{L}\p{M}]&&[^\p{IsLatin}]]"
WINDOW = 8

# Frequent function words of languages in Latin script: English, German, French and Spanish, then Italian,
# Portuguese, Dutch, Polish, Czech, Romanian, Swedish and Danish, Finnish, Hungarian, Turkish, Indonesian and Vietnamese.
STOP_WORDS = """
a an and are as at be by for from in is it of on or that the this to was with
als auf aus das dem den der des die ein eine für im in ist mit nicht sich und von zu
au aux ce dans de des du elle en est et il la le les ne pas par pour que qui sur un une
al con de del el en es la las lo los mi no para por que se su un una y
di che il per non sono
não uma com do da os
het een van niet dat
nie się na że jest w
je že v
și în nu să
och att det som är på og ikke til
ja on ei että
az és hogy egy nem
bir ve bu için
yang dan untuk dengan
và của là có không
""".split()

# Ratio, least and greatest accepted value (None: unbounded).
RULES: list[tuple[str, float | None, float | None]] = [
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_ratio", 0.02, None),
    ("repeated_line_ratio", None, 0.5),
    ("repeated_word_ratio", None, 0.3),
]


def verdict(rules: list[tuple[str, float | None, float | None]], ratios: dict[str, Column]) -> Column:
    """True if every ratio lies within its bounds; a NULL ratio breaks no rule."""
    passed = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            passed = passed & F.coalesce(ratios[name] >= F.lit(least), F.lit(True))
        if most is not None:
            passed = passed & F.coalesce(ratios[name] <= F.lit(most), F.lit(True))
    return passed


def total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, n: acc + n)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules compare: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_stop_words`` and ``n_other_script`` (all long).

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier one; ``n_repeat_words`` the words that lie in an eight-word window found at
    least twice in the text; ``n_other_script`` the letters of other scripts than Latin. A NULL or empty text has zero everywhere. Input columns with these
    names are replaced.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_other_script"]
    kept = [c for c in docs.columns if c.lower() not in counts]
    columns = [str(i) for i in range(len(kept))]  # numbers until the end, so that none can clash with a column made here
    text = F.coalesce(column(text_col), F.lit(""))
    stop = [*dict.fromkeys(w for word in STOP_WORDS for w in (word, word.capitalize()))]

    # Each step names arrays that the next one reads several times, so none is computed twice.
    split = docs.select(*numbered(kept), text.alias("_text"),
                        F.filter(F.split(text, SPACE), lambda w: w != "").alias("_words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    starts = F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1))
    windows = F.when(F.size("_words") > WINDOW,
                     F.transform(starts, lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))) \
        .otherwise(F.array().cast("array<bigint>"))
    hashed = split.select(
        *columns, F.size("_words").cast("long").alias("n_words"),
        total(F.transform("_words", F.length)).alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: w.isin(stop))).cast("long").alias("n_stop_words"),
        (F.length("_text") - F.length(F.regexp_replace("_text", OTHER_SCRIPT, ""))).cast("long").alias("n_other_script"),
        windows.alias("_windows"))
    pairs = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    ordered = hashed.withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"),
                                                   F.sort_array(pairs)))

    def repeats(window: Column, i: Column) -> Column:
        before, after = F.get("_ordered", i - 1)["hash"], F.get("_ordered", i + 1)["hash"]
        return window["hash"].eqNullSafe(before) | window["hash"].eqNullSafe(after)

    found = ordered.withColumn("_found", F.sort_array(F.transform(F.filter("_ordered", repeats), lambda w: w["at"])))
    new_words = F.transform("_found", lambda at, i: F.when(i == 0, F.lit(WINDOW)).otherwise(
        F.least(F.lit(WINDOW), at - F.get("_found", i - 1))))
    return found.withColumn("n_repeat_words", F.coalesce(total(new_words), F.lit(0).cast("long"))) \
        .select(*named(kept), *counts)


def apply_rules(docs: DataFrame, text_col: str = "text",
                rules: list[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """Add the counts of :func:`measure` and ``passed``: whether the text satisfies every rule.

    A text without words fails. The rules on stop words and on the length of words say nothing about
    texts that are mostly in another script than Latin: the stop words are Latin, and some scripts
    have no blanks between words.
    """
    latin = 2 * F.col("n_other_script") <= F.col("word_chars")
    words = F.greatest(F.col("n_words"), F.lit(1))
    ratios = {
        "mean_word_length": F.when(latin, F.col("word_chars") / words),
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_ratio": F.when(latin, F.col("n_stop_words") / words),
        "repeated_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_ratio": F.col("n_repeat_words") / words,
    }
    return measure(docs, text_col).withColumn("passed", (F.col("n_words") > 0) & verdict(rules, ratios))
