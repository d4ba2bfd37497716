"""Spelling variants and personal data, against plain versions on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import pii, spelling


def edits(word, alphabet):
    out = {word[:i] + word[i + 1:] for i in range(len(word))}
    out |= {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in alphabet}
    return (out | {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}) - {word}


def plain_forms(texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    alphabet, form, near = set("".join(counts)), {}, {}
    for word, n in counts.items():
        near[word] = edits(word, alphabet) & set(counts)
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 10 * n else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def test_spelling_forms_equal_a_plain_search(spark, monkeypatch):
    draw = random.Random(2)
    words = ["Received", "letters", "lettter", "Straßen", "ÉCOLIERS", "aaaaaaaa", "received"]
    texts = [None, "", "Short words", "x" * 70 + " " + "x" * 70, "x" * 71 + " " + "x" * 71, *["received letters " * 60] * 20, "lettors " * 40, "lettorz " * 2]
    for _ in range(300):
        word = draw.choice(words)
        at = draw.randrange(len(word))
        texts.append(" ".join([word[:at] + draw.choice(["", "e", "ß", word[at] * 2]) + word[at + 1:]] * draw.choice([1, 2, 25]) + [word]))
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    expected = plain_forms(texts)
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(docs).collect()}
    assert found == expected and any(r[0] and r[0] != r[1] for r in expected.values())
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", 9)  # several passes
    assert {r["word"]: tuple(r)[1:] for r in spelling.spelling_forms(docs).collect()} == expected
    assert spelling.spelling_forms(docs.limit(0)).count() == 0


def test_neighbour_keys_are_word_keys():
    alphabet = np.array([ord(c) for c in "abn"], np.uint64)
    _, codes = next(spelling.by_length(["banana"]))
    found = {int(k) for _, keys, real in spelling.neighbours(codes, alphabet) for k in keys[real]}
    assert {int(k) for k in spelling.word_keys(["anana", "bnana", "nanana", "aanana"])} & found == {int(k) for k in spelling.word_keys(["anana", "bnana", "nanana"])}


# Made-up addresses and numbers, right and wrong ones.
PERSONAL = [None, "", "é a@b.c_d@e.f.g and x.y+z@mail-1.example.org.", "300.1.1.1 10.0.0.255 1.2.3.4.5.6.7.8", "4111 1111 1111 1111, 4111111111111112",
            "\U0001f600 +1 (961) 555-6946 or +12", "1" * 5000, "@" * 3000, "+49-30-1234567 " * 700]


def plain_spans(text):
    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def count(found):
        return re.sub("[^0-9]", "", found)

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(count(m)) <= 19 and luhn(count(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(count(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (rule, valid) in enumerate(rules) for m in re.finditer(rule, text or "") if valid(m.group()))


def test_personal_data_in_usual_and_other_forms(spark):
    draw = random.Random(4)
    number = lambda n: "".join(str(draw.randrange(10)) for _ in range(n))
    rows = [*PERSONAL]
    for _ in range(300):
        rows.append(f"mail {draw.choice('abc')}{number(2)}@host{number(1)}.example.com phone +1 ({number(3)}) 555-{number(4)} at 10.{int(number(2))}.7.1 with 4111 1111 1111 1111")
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, spans string")
    redactor = pii.train(docs)
    for row in pii.find_spans(docs, redactor).collect():
        assert [tuple(s) for s in row["usual_spans"]] == plain_spans(row["text"])
        assert {tuple(s) for s in row["usual_spans"]} <= {tuple(s) for s in row["pii_spans"]}
        assert row["spans"] == "clash"
    more = ["write to jo.smith (at) mail (dot) example (dot) org today", "phone (961) 555-6946 now", "it took 1.000.000 steps in 2024-01-02"]
    found = pii.find_spans(spark.createDataFrame(enumerate(more), "doc_id long, text string"), redactor)
    marked = found.orderBy("doc_id").select(pii.redact(F.col("text"), F.col("pii_spans"))).collect()
    assert [r[0] for r in marked] == ["write to <email> today", "phone <phone> now", more[2]]


def test_personal_data_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
    for some in (docs, docs.limit(0)):
        redactor = pii.train(some)
        assert redactor.score is None
        assert all(r["pii_spans"] == [] for r in pii.find_spans(some, redactor).collect())


def test_personal_data_is_learned_from_all_texts(spark):
    texts = [(i, f"write to person{i}@example.org") for i in range(12_000)]  # made-up addresses
    found = pii.examples(spark.createDataFrame(texts, "doc_id long, text string"), "text")
    good, bad = pii.rewritten(pii.EMAIL, F.lit(""))
    totals = {r["label"]: r["n"] for r in found.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    assert totals == {1.0: len(good) * len(texts), 0.0: len(bad) * len(texts)}
