"""Find personal data in texts with fixed rules and boosted trees, as Spark expressions only.

Fixed rules find addresses and numbers in their usual form; these always count. Two looser generators
then propose further spans, a number as each kind that it may be, so proposals overlap. Boosted trees
score every proposal by its form and its context, and each kind has its own threshold, chosen on
texts that the trees did not learn from. Of overlapping proposals that pass, the best one stays.

No labelled texts are needed: the trees learn from what the fixed rules find, written in other ways
("name (at) host (dot) com", a phone number without its plus sign), and from look-alikes of it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import column

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
#: What each kind looks like. Runs are taken whole, so that no text takes more than a few steps a letter.
USUAL = {
    EMAIL: r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    CARD: r"[0-9](?:[\x20-]?[0-9])++",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
}
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ADDRESS_LIKE = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:\x20?[(\[{]\x20?(?:at|AT|@)\x20?[)\]}]\x20?|\x20(?:at|AT)\x20|\x20?@\x20?)"
                r"[A-Za-z0-9-]++(?:(?:\x20?[(\[{]\x20?(?:dot|DOT|\.)\x20?[)\]}]\x20?|\x20(?:dot|DOT)\x20|\.)[A-Za-z0-9-]++)++")
NUMBERS_LIKE = (r"[+(]*+[0-9](?:[\x20().\[\]/-]{0,3}+[0-9])++", r"[+(]*+[0-9](?:[().\[\]/-]{0,3}+[0-9])++")  # with and without blanks
CUES = {
    EMAIL: r"(?i)mail|contact|write|reach|schreib|écri|correo",
    IP: r"(?i)\bip\b|host|server|address|login|adresse",
    CARD: r"(?i)card|visa|credit|debit|payment|karte|carte|tarjeta",
    PHONE: r"(?i)phone|call|\btel|mobile|\bfax|dial|anruf|appel|llam",
}
LEAST_DIGITS, MOST_DIGITS = 7, 24
CONTEXT = 24  # letters before a span that the trees read
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def running_sums(numbers: Column) -> Column:
    """The sums of the first 1, 2, ... numbers, made in blocks so that long arrays are not copied for each."""
    def add_up(some: Column) -> Column:
        last = lambda out: F.coalesce(F.get(out, F.size(out) - 1), F.lit(0))
        return F.aggregate(some, F.array().cast("array<int>"), lambda out, x: F.array_append(out, x + last(out)))

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: add_up(F.slice(numbers, start, BLOCK)))
    return let(blocks, lambda sums: let(add_up(F.transform(sums, F.array_max)), lambda before: F.flatten(
        F.transform(sums, lambda block, i: F.transform(block, lambda x: x + F.coalesce(F.get(before, i - 1), F.lit(0)))))))


def matches(text: Column, pattern: str) -> Column:
    """All matches from the left: ``start`` and ``end`` in characters, ``found``, and the text ``before`` and ``after``."""
    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))

    def placed(both: Column) -> Column:
        lengths = F.transform(both["gaps"], lambda gap, i: F.length(gap) + F.coalesce(F.length(F.get(both["found"], i - 1)), F.lit(0)))
        return let(let(lengths, running_sums), lambda starts: F.transform(both["found"], lambda found, i: F.struct(
            F.get(starts, i).alias("start"), (F.get(starts, i) + F.length(found)).alias("end"), found.alias("found"),
            F.right(F.get(both["gaps"], i), F.lit(CONTEXT)).alias("before"), F.left(F.get(both["gaps"], i + 1), F.lit(1)).alias("after"))))

    return let(both, placed)


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a number fits; for strings of digits."""
    def value(digit: Column, i: Column) -> Column:
        twice = i % 2 == 1
        return digit.cast("int") * F.when(twice, 2).otherwise(1) - F.when(twice & (digit > "4"), 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(number), ""), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def fits(kind: int) -> Callable[[Column], Column]:
    """Whether a match of a kind's usual form is valid."""
    count = lambda m: F.length(digits(m["found"]))
    return {
        EMAIL: lambda m: F.lit(True),
        IP: lambda m: m["found"].rlike(rf"\A{PART}(?:\.{PART}){{3}}\z"),
        CARD: lambda m: F.when(count(m).between(14, 19), luhn(digits(m["found"]))).otherwise(False),
        PHONE: lambda m: count(m).between(10, 15),
    }[kind]


def usual_spans(text: Column) -> dict[int, Column]:
    """For each kind, the valid spans of its usual form. Texts without a digit or an @ are not searched."""
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")
    worth = {EMAIL: F.contains(text, F.lit("@")), PHONE: F.contains(text, F.lit("+"))}
    return {kind: F.when(worth.get(kind, text.rlike("[0-9]")), F.filter(matches(text, pattern), fits(kind))).otherwise(none)
            for kind, pattern in USUAL.items()}


def features(kind: Column, found: Column, before: Column, after: Column) -> Column:
    """What the trees know about a proposal: its form, whether it would be valid, and words before it."""
    def numbers(number: Column) -> Column:
        groups = F.filter(F.split(found, "[^0-9]+"), lambda g: g != "")
        count = lambda letters: F.length(found) - F.length(F.translate(found, letters, ""))
        quad = F.regexp_replace(found, r"[\[\]]", "").rlike(rf"\A{PART}(?:\.{PART}){{3}}\z")
        cues = reduce(lambda rest, k: F.when(kind == k, before.rlike(CUES[k])).otherwise(rest), CUES, F.lit(False))
        return let(groups, lambda g: F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in (
            kind, F.length(number), F.length(found), F.size(g), F.array_max(F.transform(g, F.length)), F.array_min(F.transform(g, F.length)),
            count("."), count("-"), count(" "), count("()"), found.rlike(r"\A(?:\+|00)"), F.when(F.length(number).between(13, 19), luhn(number)), quad, cues,
            before.rlike(r"[\p{L}\p{N}_]\z") | after.rlike(r"\A[\p{L}\p{N}_]"), found.rlike(r"(?i)@|[(\[{] ?at ?[)\]}]"), found.rlike(r"(?i)[(\[{.] ?dot|\.|\bdot\b"))]))

    return let(digits(found), numbers)


def proposals(text: Column) -> Column:
    """Spans that may be personal data: ``start``, ``end``, ``kind`` and ``features``, one for each kind that they may be."""
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")
    address = F.when(text.rlike(r"@|(?i:[(\[{]\x20?at\x20?[)\]}]|\x20dot\x20)"), matches(text, ADDRESS_LIKE)).otherwise(none)
    numbers = [F.when(text.rlike("[0-9]"), matches(text, pattern)).otherwise(none) for pattern in NUMBERS_LIKE]
    some = lambda m: m["found"].rlike("(?i)[@a]") & (F.length(m["found"]) < 255) | F.length(digits(m["found"])).between(LEAST_DIGITS, MOST_DIGITS)

    def kinds(m: Column) -> Column:
        may_be = F.when(m["found"].rlike("(?i)[@a]"), F.array(F.lit(EMAIL))).otherwise(F.array(F.lit(IP), F.lit(CARD), F.lit(PHONE)))
        return F.transform(may_be, lambda kind: F.struct(m["start"], m["end"], kind.alias("kind"), features(kind, m["found"], m["before"], m["after"]).alias("features")))

    return F.flatten(F.transform(F.filter(F.concat(address, *numbers), some), kinds))


def rewritten(kind: int, found: Column) -> tuple[list[Column], list[Column]]:
    """Other ways to write a valid span, and look-alikes that are none."""
    number = digits(found)
    replaced = lambda old, new: F.replace(found, F.lit(old), F.lit(new))
    grouped = lambda by: F.concat_ws(by, F.substring(number, 1, 4), F.substring(number, 5, 4), F.substring(number, 9, 4), F.substr(number, F.lit(13)))
    wrong = F.concat(F.substr(number, F.lit(1), F.length(number) - 1), ((F.right(number, F.lit(1)).cast("int") + 3) % 10).cast("string"))
    return {
        EMAIL: ([found, replaced("@", " (at) "), replaced("@", "[at]"), F.replace(replaced("@", " at "), F.lit("."), F.lit(" dot ")),
                 F.replace(replaced("@", " (at) "), F.lit("."), F.lit(" (dot) "))],
                [replaced("@", " at "), F.regexp_replace(found, "@.*", " at 12.30")]),
        IP: ([found, replaced(".", "[.]")], [F.concat(F.lit("4"), found), F.concat(found, F.lit(".17")), replaced(".", "-"), number]),
        CARD: ([found, grouped("."), grouped(" "), grouped("-")], [wrong, F.substr(number, F.lit(1), F.lit(12)), F.concat(number, F.lit("12345"))]),
        PHONE: ([found, replaced("+", ""), replaced("+", "00"), F.regexp_replace(found, r"^\+[0-9]+[ -]", ""), F.regexp_replace(found, "[ ().]+", "-")],
                [number, F.regexp_replace(number, "(?<=[0-9])(?=(?:[0-9]{3})+$)", "."), F.concat_ws("-", F.lit("2024"), F.substring(number, 5, 2), F.substring(number, 7, 2))]),
    }[kind]


@dataclass
class Redactor:
    """Fitted trees as an expression over the features, and for each kind the least score; None if there was nothing to learn from."""

    score: Callable[[Column], Column] | None
    thresholds: list[float]


def examples(docs: DataFrame, text_col: str) -> DataFrame:
    """Labelled proposals from all texts in which the fixed rules find something.

    Returns ``features``, ``label``, ``kind``, whether the text is ``held`` out, and the number ``n`` of such
    proposals. They differ in few ways, so there are far fewer rows than proposals.
    """
    text = column(text_col)
    likely = docs.select(text.alias("text")).where(text.rlike("[0-9]|@"))

    def example(kind: int, m: Column, found: Column, label: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), found.alias("found"), m["before"], m["after"], F.lit(float(label)).alias("label"))

    def all_of(kind: int) -> Callable[[Column], Column]:
        def made(m: Column) -> Column:
            good, bad = rewritten(kind, m["found"])
            others = [k for k in (IP, CARD, PHONE) if k != kind and kind != EMAIL]
            return F.array(*[example(kind, m, f, 1) for f in good], *[example(kind, m, f, 0) for f in bad], *[example(k, m, m["found"], 0) for k in others])
        return made

    found = F.concat(*[F.flatten(F.transform(spans, all_of(kind))) for kind, spans in usual_spans(F.col("text")).items()])
    return likely.select(F.explode(found).alias("example"), (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)) == 0).alias("held")) \
        .select("example.*", "held").select(features(*map(F.col, ("kind", "found", "before", "after"))).alias("features"), "kind", "label", "held") \
        .groupBy("features", "kind", "label", "held").agg(F.count(F.lit(1)).cast("double").alias("n"))


def as_column(model) -> Callable[[Column], Column]:
    """Boosted trees as an expression: the probability, given an array of features."""
    def branch(node, values: Column) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(F.get(values, F.lit(split.featureIndex())) <= float(split.threshold()), branch(node.leftChild(), values)).otherwise(branch(node.rightChild(), values))

    def score(values: Column) -> Column:
        margin = reduce(lambda a, b: a + b, (branch(tree._call_java("rootNode"), values) * float(w) for tree, w in zip(model.trees, model.treeWeights, strict=True)))
        return 1 / (1 + F.exp(-2 * margin))

    return score


def train(docs: DataFrame, text_col: str = "text", precision: float = 0.98, trees: int = 20) -> Redactor:
    """Fit the trees on what the fixed rules find in three quarters of all texts; the others are held out.

    A kind's threshold is the least score from which on at least ``precision`` of the held-out
    examples are right; a kind without such a score gets no further spans.
    """
    rows = examples(docs, text_col).sortWithinPartitions("features", "kind", "label").checkpoint()
    known = {(r["held"], r["label"]) for r in rows.select("held", "label").distinct().collect()}
    if len(known) < 4:
        return Redactor(None, [2.0] * len(KINDS))
    fitter = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxIter=trees, maxDepth=4, stepSize=0.3, seed=1)
    score = as_column(fitter.fit(rows.where("not held").select(array_to_vector("features").alias("vector"), "label", "n")))
    counted = rows.where("held").select("kind", F.floor(score(F.col("features")) * 50).alias("step"), "label", "n") \
        .groupBy("kind", "step").agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("right")).collect()
    thresholds = []
    for kind in range(len(KINDS)):
        best, n, right = 2.0, 0, 0.0
        for row in sorted((r for r in counted if r["kind"] == kind), key=lambda r: -r["step"]):
            n, right = n + row["n"], right + row["right"]
            if right >= precision * n:
                best = row["step"] / 50
        thresholds.append(max(best, 0.5))
    return Redactor(score, thresholds)


def without_overlaps(usual: Column, proposed: Column) -> Column:
    """The proposals that overlap no usual span, and of those that overlap each other the one with the best score."""
    kind = "struct<start:int,end:int,kind:int,score:double>"
    both = F.array_sort(F.concat(usual, proposed))
    start = F.struct(F.lit(0).alias("until"), F.lit(None).cast(kind).alias("last"), F.array().cast(f"array<{kind}>").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        last, out = acc["last"], acc["out"]
        fixed, apart = span["score"] > 1, last.isNull() | (last["end"] <= span["start"])
        kept = F.when(last.isNotNull() & apart, F.array_append(out, last)).otherwise(out)
        state = lambda until, last, out: F.struct(until.alias("until"), last.alias("last"), out.alias("out"))
        return F.when(fixed, state(F.greatest(acc["until"], span["end"]), F.lit(None).cast(kind), kept)) \
            .when(span["start"] < acc["until"], acc) \
            .when(apart, state(acc["until"], span, kept)) \
            .otherwise(state(acc["until"], F.when(span["score"] > last["score"], span).otherwise(last), out))

    return F.aggregate(both, start, step, lambda acc: F.when(acc["last"].isNull(), acc["out"]).otherwise(F.array_append(acc["out"], acc["last"])))


def find_spans(docs: DataFrame, redactor: Redactor, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``usual_spans``, found by the fixed rules, and ``pii_spans``, which has the trees' spans too.

    Both are arrays of ``start``, ``kind`` (a place in ``KINDS``) and ``end``, in order; positions
    count characters from 0. NULL and empty texts have none. Every row stands for itself, so repeated
    rows get equal spans and an empty table gives an empty one. Input columns in ``keep`` (default:
    all) are passed on; those with the names above are replaced.
    """
    passed = [c for c in docs.columns if c.lower() not in ("usual_spans", "pii_spans") and (keep is None or c in keep)]

    def spans(text: Column) -> Column:
        scored = lambda kind: lambda m: F.struct(m["start"], m["end"], F.lit(kind).alias("kind"), F.lit(2.0).alias("score"))
        usual = F.concat(*[F.transform(found, scored(kind)) for kind, found in usual_spans(text).items()])
        if redactor.score is None:
            proposed = F.slice(usual, 1, 0)
        else:
            least = F.array(*map(F.lit, redactor.thresholds))
            tried = F.transform(proposals(text), lambda p: F.struct(p["start"], p["end"], p["kind"], redactor.score(p["features"]).alias("score")))
            proposed = F.filter(tried, lambda p: p["score"] >= F.get(least, p["kind"]))
        return let(usual, lambda usual: F.struct(usual.alias("usual"), without_overlaps(usual, proposed).alias("more")))

    plain = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    found = docs.select(F.struct(*[column(c) for c in passed]).alias("row"), spans(F.coalesce(column(text_col), F.lit(""))).alias("spans"))
    return found.select(*[F.col("row")[c].alias(c) for c in passed], plain(F.col("spans.usual")).alias("usual_spans"),
                        plain(F.concat("spans.usual", "spans.more")).alias("pii_spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with a mark such as ``<email>`` in place of each span; overlapping spans share the first one's mark."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        piece = F.concat(F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.get(names, s["kind"]))
        return F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))) \
            .otherwise(F.struct(s["end"].alias("at"), F.array_append(acc["out"], piece).alias("out")))

    return F.aggregate(spans, start, step, lambda acc: F.concat(F.array_join(acc["out"], ""), F.substr(text, acc["at"] + 1)))
