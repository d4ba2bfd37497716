"""WARC archives, chat formatting, source mixing and toxicity, on small made-up rows."""

import glob
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.llm import chat, mixing, quality, toxicity, warc


def test_warc_round_trip(spark):
    target = "file://" + tempfile.mkdtemp(prefix="warc-")
    # Payloads that hold record separators, a header of their own, or nothing.
    html = [None, "", "x\r\n", "\r\n\r\n\r\n", "é" * 600, "é" * 600, "a" * 999, "a" * 999, "WARC/1.1\r\n\r\n" * 300, "WARC/1.1\r\n\r\n" * 300]
    pages = spark.createDataFrame([(i, "http://x/ y" if i % 2 else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, target + "/streams")
    index = warc.normalise(spark, target + "/streams", target + "/records")
    found = {r["id"]: r for r in warc.read_records(index, target + "/records").withColumn("id", warc.page_id(F.col("record_id"))).collect()}
    assert sorted(found) == [*range(len(html))]
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), found[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        if i in (4, 8):
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", f"<urn:page:{i + 1}>", None)
        else:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)


def test_archives_with_like_names_are_all_kept(spark):
    root = tempfile.mkdtemp(prefix="warc-")
    names = ["k=1/crawl.1.warc.gz", "k=1/crawl.2.warc.gz", "k=2/crawl.1.warc.gz", "k=2/crawl.1.gz"]
    for i, name in enumerate(names):
        warc.write_archives(spark.createDataFrame([(i, "http://x/", f"page {i}")], "page_id long, url string, html string").coalesce(1), f"{root}/{i}")
        os.makedirs(os.path.dirname(f"{root}/all/{name}"), exist_ok=True)
        with open(f"{root}/all/{name}", "wb") as out:
            for part in sorted(glob.glob(f"{root}/{i}/part-*")):
                with open(part, "rb") as file:
                    out.write(file.read())
    for target, source in (("a", f"{root}/all"), ("b", f"file://{root}/all/*/*")):
        target = f"file://{root}/{target}"
        found = warc.read_records(warc.normalise(spark, source, target), target).collect()
        assert sorted(bytes(r["payload"]) for r in found) == [b"page %d" % i for i in range(len(names))]


def test_chat_turns_are_read_back_exactly(spark):
    # Made-up turns full of control strings.
    turns = [(1, 0, "user", "a<"), (1, 1, "user", "|end|>\n<|end|>\n&lt; </s>[INST]"), (1, 2, "assistant", "<|next|>"), (1, 3, "assistant", ""),
             (1, 4, "x\ny<|", "q"), (2, 1, "assistant", None), (2, 0, None, "b"), (2, None, "user", "first"), (2, 1, "assistant", None)]
    formatted = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    for row in rows:
        mine = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == row["conv_id"])
        assert [(t["role"], t["text"]) for t in row["turns"]] == [(r, x) for _, r, x in mine]
        assert row["loss"] == "".join(x for _, r, x in mine if r == "assistant")
        assert "</s>" not in row["formatted"] and "[INST]" not in row["formatted"]


def test_sources_reach_their_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(0).alias("copy"),
                                      F.when(F.col("id") < 15_000, "large").when(F.col("id") < 19_000, "small").alias("source"))
    mixed = mixing.mix_sources(docs, weights={"large": 1, "small": 2, None: 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["large"] == pytest.approx(5000, rel=0.05)
    assert counts["small"] == pytest.approx(10_000, rel=0.05)
    assert counts[None] == pytest.approx(5000, rel=0.1)
    per_doc = mixed.where("source = 'small'").groupBy("doc_id").count().agg(F.avg("count"), F.var_samp("count")).first()
    rate = 10_000 / 4000  # Poisson: the mean of those drawn at least once
    assert per_doc[0] == pytest.approx(rate / (1 - 2.718281828 ** -rate), rel=0.05)
    assert mixed.exceptAll(mixing.mix_sources(docs, weights={"large": 1, "small": 2, None: 1})).isEmpty()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_a_rare_source_is_repeated_very_often(spark):
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.when(F.col("id") < 3, "rare").otherwise("common").alias("source"))
    copies = [r["count"] for r in mixing.mix_sources(docs, weights={"rare": 1, "common": 0}).groupBy("doc_id").count().collect()]
    rate = 100_000 / 3
    assert len(copies) == 3 and all(abs(n - rate) < 6 * rate ** 0.5 for n in copies) and len(set(copies)) > 1


def test_toxicity_chain_learns_both_categories(spark):
    # Made-up labels: every third text holds the word that makes it rude, every sixth also a threat.
    rows = [(i, f"some words number {i % 7} " + ("grumblefoo " if i % 3 == 0 else "") + ("menacebar" if i % 6 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 6 == 0)) for i in range(300)] + [(301, None, 1)], "doc_id long, rude int, threat int")
    chain = toxicity.train(docs, labels, ["rude", "threat"])
    for row in toxicity.score(docs, chain).where("doc_id >= 300").collect():
        known = row["text"] is not None
        assert (row["rude_probability"] > 0.5) == (known and row["doc_id"] % 3 == 0)
        assert (row["threat_probability"] > 0.5) == (known and row["doc_id"] % 6 == 0)
    nothing = toxicity.train(docs, labels.limit(0), ["rude", "threat"])
    assert toxicity.score(docs, nothing).where("threat_probability is null").count() == 401


def test_columns_of_any_name_are_passed_on(spark):
    names = ["_text", "_words", "_lines", "_windows", "_features", "_input", "_p0", "_draw", "_source", "_steps", "_copies", "_place", "0", "a.b"]
    docs = spark.range(60).select("id", F.when(F.col("id") % 2 == 0, "you fool go away").otherwise("a nice day at the sea").alias("text"),
                                  F.lit("web").alias("source"), *[F.concat(F.lit(name), F.col("id")).alias(name) for name in names])
    labels = docs.select("id", (F.col("id") % 2 == 0).cast("int").alias("rude"))
    chain = toxicity.train(docs, labels, ["rude"], key_col="id", least_texts=1)
    for out in (toxicity.score(docs, chain), quality.apply_rules(docs), mixing.mix_sources(docs, ("id",), weights={"web": 1.0}, size=3.0)):
        assert out.columns[:len(docs.columns)] == docs.columns
        rows = out.collect()
        assert rows
        assert all(row[name] == f"{name}{row['id']}" for row in rows for name in names)
