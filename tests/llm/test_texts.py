"""Operators on single texts: encoding, quality rules, language labels and language-model scores."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import bpe, language_id, language_model, quality

# Made-up texts with control strings, odd white space, capitals with special lower case, and very long words.
ODD_TEXTS = [None, "", " \t\n", "Hello, WORLD's test 123", "a<|endoftext|>b <|startoftext|>", "ΑΣ İstanbul ẞ é", "x\x00y\x1cz w",
             "\U0001f600 ½ ②", "a" * 3000, "abc" * 2000, "the the the", "don't'S <|endoftext"]


def texts(spark, rows, names="doc_id long, text string"):
    return spark.createDataFrame(rows, names)


def test_encoding_equals_the_tokenizer_and_decodes(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact = tokenizers.Tokenizer.from_file(path)
    docs = texts(spark, [*enumerate(ODD_TEXTS)]).withColumn("token_ids", F.lit("replaced"))
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = exact.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == exact.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_quality_counts_equal_a_plain_count(spark):
    window = "one two three four five six seven eight "
    rows = [*enumerate([*ODD_TEXTS, window * 2 + "nine", window + "x " + window, "a b\n\na b\n \na b", "### the | and $"])]
    for row in quality.apply_rules(texts(spark, rows)).collect():
        text = dict(rows)[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        spans = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(spans)
        covered = {j for i, span in enumerate(spans) if times[span] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"], row["n_symbols"]) == \
            (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))


def test_clean_texts_of_many_languages_pass(spark):
    clean = [
        "The weather was good and they went to the sea with their friends.", "Погода была хорошая, и они поехали на море со своими друзьями.",
        "天气很好，他们和朋友们一起去了海边，晚上才回到城里的家中。", "อากาศดีและพวกเขาไปทะเลกับเพื่อนๆของพวกเขาในวันหยุด",
        "मौसम अच्छा था और वे अपने दोस्तों के साथ समुद्र तट पर गए।", "Pogoda była dobra i pojechali na plażę, a potem nie wrócili do domu.",
        "Hava güzeldi ve arkadaşları ile bir hafta için denize gittiler.", "Cuaca baik dan mereka pergi ke laut dengan teman yang lama."]
    # Made-up rubbish: names without a sentence, letters without blanks, symbols, and a repeated line in another script.
    bad = ["Katalog Produkt Nummer Preis Farbe", "abcdefghij" * 9 + " the", "## ** $$ the || %%", "море\n" * 9]
    found = {r["doc_id"]: r["passed"] for r in quality.apply_rules(texts(spark, [*enumerate(clean + bad)])).collect()}
    assert found == {i: i < len(clean) for i in range(len(clean + bad))}


ENGLISH, GERMAN = "the weather was good and they went to the sea with their friends ", "das wetter war gut und sie gingen mit ihren freunden an die see "


def test_languages_are_labelled_by_span(spark):
    model = language_id.train(texts(spark, [(ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    rows = [(0, ENGLISH), (1, GERMAN * 2 + ENGLISH), (2, None), (3, "12 !"), (4, "Привет мир")]
    found = {r["doc_id"]: r for r in language_id.identify(texts(spark, rows), model).collect()}
    assert [found[i]["lang_pred"] for i in range(4)] == ["en", "de", "und", "und"]
    assert [span["lang"] for span in found[1]["lang_spans"]] == ["de", "en"]
    assert abs(found[1]["lang_spans"][1]["word"] - 26) <= 1
    assert found[4]["score"] == 0  # a script that no learned language uses
    nothing = language_id.train(texts(spark, [], "text string, lang string"))
    assert language_id.identify(texts(spark, rows), nothing).where("lang_pred = 'und'").count() == 5


def test_letter_sequences_of_few_words_are_held_at_once(monkeypatch):
    words = pa.array([f"word{i}" for i in range(40_000)] + ["x" * 200_000, "море", ""])
    model = language_id.Model(["en", "ru"], np.random.default_rng(0).normal(size=(language_id.BUCKETS, 2)).astype(np.float32),
                              np.ones((len(language_id.NAMES), 2), bool))
    held, letters_of = [], language_id.letters_of

    def watched(some):
        held.append((len(some), sum(map(len, some.to_pylist()))))
        return letters_of(some)

    monkeypatch.setattr(language_id, "letters_of", watched)
    in_pieces = language_id.word_scores(model, words)
    assert all(n == 1 or size <= 1 << 17 for n, size in held)
    monkeypatch.setattr(language_id, "WORD_BYTES", 1 << 30)
    for some, whole in zip(in_pieces, language_id.word_scores(model, words), strict=True):
        assert np.array_equal(some, whole)


def test_language_model_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 3)  # so that most words take the join
    training, rows = [(0, ENGLISH * 3), (1, None), (2, ENGLISH)], [(0, ENGLISH), (1, "zq xv " * 10), (2, None), (3, "The")]
    found = {r["doc_id"]: r for r in language_model.score(texts(spark, rows), texts(spark, training)).collect()}
    counts = Counter(w for _, t in training for w in [*(t or "").split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in rows:
        tokens = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
    assert found[0]["score"] / len(ENGLISH) > 2 * found[1]["score"] / 60  # both negative


def tree_score(training, text):
    """log10 probability of a text by a context tree that is weighted node by node."""
    depth, seen = language_model.DEPTH, {}

    def steps(text):
        data = b"\xff" * depth + " ".join((text or "").split()).encode().lower() + b"\xff"
        for i in range(depth, len(data)):
            bits = f"{data[i]:08b}"
            yield from ((data[i - depth:i], bits[:j], int(bits[j])) for j in range(8))

    for context, before, bit in (step for t in training for step in steps(t)):
        for d in range(depth + 1):
            seen.setdefault((context[depth - d:], before), [0, 0])[bit] += 1
    own = {node: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for node, (a, b) in seen.items()}
    weight, below = {}, Counter()
    for node in sorted(seen, key=lambda node: -len(node[0])):
        context, before = node
        parts = (own[node], below[node])
        weight[node] = own[node] if len(context) == depth else max(parts) + math.log1p(math.exp(-abs(parts[0] - parts[1]))) - math.log(2)
        if context:
            below[context[1:], before] += weight[node]
    total = 0
    for context, before, bit in steps(text):
        chance = None
        for d in range(depth, -1, -1):
            node = context[depth - d:], before
            if node in seen:
                mine = (seen[node][bit] + 0.5) / (sum(seen[node]) + 1)
                share = 1 if chance is None else math.exp(own[node] - math.log(2) - weight[node])
                chance = share * mine + (1 - share) * (chance or 0)
        total += math.log10(0.5 if chance is None else chance)
    return total


@pytest.mark.parametrize("frequent", [0, 40])
def test_byte_scores_equal_a_plain_context_tree(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_KEYS", frequent)  # so that all or most contexts take the join
    chinese = "天气很好 他们和朋友一起去海边 "
    training = [ENGLISH * 3, None, GERMAN, chinese * 2, "Привет мир"]
    rows = [*enumerate([ENGLISH, chinese, "天边 很好", "привет", None, "zq\x01 \U0001f600", "a"])]
    found = language_model.score(texts(spark, rows), texts(spark, [*enumerate(training)])).collect()
    assert {r["doc_id"]: r["score"] for r in found} == {i: pytest.approx(tree_score(training, t), rel=1e-5) for i, t in rows}
    untrained = language_model.score(texts(spark, [(0, "abc")]), texts(spark, [])).first()
    assert untrained["score"] == pytest.approx(4 * math.log10(1 / 256))


def test_context_tree_probabilities_sum_to_one(spark):
    import numpy as np

    tree = language_model.train_tree(texts(spark, [(0, ENGLISH), (1, GERMAN)]))
    # After a context that was seen, one seen in part, and one never seen.
    for context in (b"ehtaew", b"ehtxyz", b"\x01\x02\x03\x04\x05\x06"):
        keys = spark.range(256).select((F.col("id") + (int.from_bytes(context, "big") << 8)).alias("key"))
        logs = [r["log"] for r in language_model.predict_rare(tree, keys).collect()]
        assert len(logs) == 256
        assert np.isclose((10.0 ** np.array(logs)).sum(), 1, atol=1e-4)
