"""Chat formatting with Spark expressions only.

A formatted conversation is a sequence of blocks, one for each run of turns by the same role::

    <|turn|>user
    first text<|next|>second text<|end|>

Control strings inside a text are escaped with character references, so the exact turns can be
read back from the formatted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import column

TURN, NEXT, END = "<|turn|>", "<|next|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Break the control strings of this and other common chat templates."""
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    text = F.regexp_replace(text, r"<(?=\||/?s>|</?SYS>)", "&lt;")
    return F.regexp_replace(text, r"\[(?=/?INST\])", "&#91;")


def unescape(text: Column) -> Column:
    for reference, letter in (("&lt;", "<"), ("&#91;", "["), ("&#10;", "\n"), ("&amp;", "&")):
        text = F.replace(text, F.lit(reference), F.lit(letter))
    return text


def format_conversations(turns: DataFrame, trained_role: str = "assistant", conv_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    Turns are ordered by turn number, ties by role and text, NULL first; repeated rows stay
    repeated turns. NULL roles and texts count as empty, NULL ids as one conversation.
    ``loss_spans`` lists ``start`` (from 1) and ``length`` in characters of the escaped texts of
    ``trained_role``. Other input columns are ignored. A conversation becomes one value, so it must
    fit a row.
    """
    one = F.struct(column(turn_col).alias("turn"), F.coalesce(column(role_col), F.lit("")).alias("role"),
                   F.coalesce(column(text_col), F.lit("")).alias("text"))
    collected = turns.groupBy(column(conv_col).alias(conv_col)).agg(F.sort_array(F.collect_list(one)).alias("_turns"))
    changes = F.filter(F.sequence(F.lit(1), F.size("_turns")), lambda i: (i == 1) | (
        F.get("_turns", i - 1)["role"] != F.get("_turns", i - 2)["role"]))
    runs = collected.withColumn("_starts", changes)

    def merged(start: Column, i: Column) -> Column:
        stop = F.coalesce(F.get("_starts", i + 1), F.size("_turns") + 1)
        return F.struct(F.get("_turns", start - 1)["role"].alias("role"),
                        F.transform(F.slice("_turns", start, stop - start), lambda t: escape(t["text"])).alias("texts"))

    blocks = runs.withColumn("_blocks", F.transform("_starts", merged))

    def head(block: Column) -> Column:
        return F.concat(F.lit(TURN), F.replace(escape(block["role"]), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))

    def written(block: Column) -> Column:
        return F.concat(head(block), F.array_join(block["texts"], NEXT), F.lit(END))

    spans = F.array().cast("array<struct<start:int,length:int>>")

    def text_spans(acc: Column, text: Column) -> Column:
        span = F.struct(acc["at"].alias("start"), F.length(text).alias("length"))
        return F.struct((acc["at"] + F.length(text) + len(NEXT)).alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    def block_spans(acc: Column, block: Column) -> Column:
        texts = F.aggregate(block["texts"], F.struct((acc["at"] + F.length(head(block))).alias("at"), acc["spans"].alias("spans")), text_spans)
        return F.struct((acc["at"] + F.length(written(block))).alias("at"),
                        F.when(block["role"] == trained_role, texts["spans"]).otherwise(acc["spans"]).alias("spans"))

    start = F.struct(F.lit(1).alias("at"), spans.alias("spans"))
    return blocks.select(conv_col, F.array_join(F.transform("_blocks", written), "").alias("formatted"),
                         F.aggregate("_blocks", start, block_spans, lambda acc: acc["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.length(role) + 2), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(
            unescape(F.substr(role, F.lit(len(TURN) + 1))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"], s["length"]))), "")
