"""How much the corpus operators hold in memory, and do again, while they read many texts."""

import os
import tracemalloc

import pyarrow as pa

from starmart.llm import bpe, language_model, similar_sets


def most_held(monkeypatch, docs, build):
    """The MB that numpy and Python take at most when the functions that ``build`` gives to Spark read 8 MB of text."""
    runs, usual = [], type(docs).mapInArrow

    def remember(df, run, schema):
        runs.append((df.columns, run))
        return usual(df, run, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", remember)
    build(docs)
    words = [f"w{i * i % 100_003}" for i in range(1_250_000)]  # made up for the test
    rows = [" ".join(words[i:i + 2500]) for i in range(0, len(words), 2500)]
    most = []
    for columns, run in runs:
        if "text" in columns:
            batch = pa.RecordBatch.from_arrays([pa.array(rows) if c == "text" else pa.array([*range(len(rows))]) for c in columns], names=columns)
            tracemalloc.start()
            assert sum(part.num_rows for part in run(iter([batch])))
            most.append(tracemalloc.get_traced_memory()[1] / 1e6)
            tracemalloc.stop()
    return max(most)


def test_few_texts_are_cut_into_shingles_at_once(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one text of a few words")], "doc_id long, text string")
    assert most_held(monkeypatch, docs, lambda d: similar_sets.prefixes(d, "doc_id", "text", 5, 80)) < 100


def test_few_texts_are_scored_at_once(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one text of a few words")], "doc_id long, text string")
    assert most_held(monkeypatch, docs, lambda d: language_model.score(d, d, keep=[])) < 180


def test_a_word_of_many_texts_is_cut_once(monkeypatch):
    encoder, cut = bpe.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    usual = encoder.cut
    monkeypatch.setattr(encoder, "cut", lambda word: cut.append(word) or usual(word))
    first = encoder.encode(["Hello,", "world."])
    again = encoder.encode(["world.", "Hello,", "again"])
    assert cut == ["Hello,", "world.", "again"]
    assert again[1][:again[0][2]].tolist() == [*first[1][first[0][1]:], *first[1][:first[0][1]]]
