"""N-gram Jaccard join with a token-group matrix.

Texts become sets of word n-grams. Two sets with a Jaccard similarity of at least ``t`` must share
one of their rarest tokens: the first ``n - ceil(t * n) + 1`` of a set of ``n`` in an order that
puts common tokens last. So:

1. texts with equal sets are one set;
2. sets that share such a token with another set are put into groups of similar sets, and each
   group stores the union of its members' tokens;
3. two groups meet only if they share such a token, each query set is bounded by its overlap with
   the other group's union, and only where the bound reaches the threshold are members compared.
   The group with fewer tokens visits the other, so that sets are sent once for each place where
   they are compared.

Links between groups leave a task as the edges of a forest, so a large group of near copies never
becomes a list of all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import add_columns, broadcast_up_to, column, hash_words, mix, slices, word_codes
from starmart.operators.graph import connected_components

WORD_BUCKETS, TOKEN_BUCKETS = 1 << 17, 1 << 19
GROUP_TOKENS = 100_000
GROUP_SETS = 4
VISITOR_TOKENS = 4 * GROUP_TOKENS  # about as many visit one copy of a group
KEPT_BITS = 40  # of a token's hash, when whole sets are sent to be compared
FILTER_BITS = 1 << 23
TEXT_BYTES = 2 << 20  # read at once; making their shingles takes some twenty times this memory


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of every text as sorted 64-bit hashes: ``(bounds, tokens, first words)``.

    A text with fewer words is one token; one without words has none. The third array has the
    hashes of the words that start, continue and end each token.
    """
    bounds, codes, words = word_codes(texts)
    hashed = hash_words(words)[codes]
    counts = np.diff(bounds)
    places = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), places)
    at = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places) + bounds[text]
    tokens = np.full(len(at), np.uint64(size))
    parts = []
    for i in range(size):
        inside = at + i < bounds[text + 1]
        word = np.where(inside, hashed[np.minimum(at + i, max(0, len(hashed) - 1))], np.uint64(0))
        tokens = mix(tokens + word)
        parts.append(word)
    order = np.lexsort((tokens, text))
    text, tokens = text[order], tokens[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    ends = np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(counts)))]).astype(np.int64)
    return ends, tokens[new], np.stack(parts, axis=1)[order][new] if len(tokens) else np.empty((0, size), np.uint64)


def commonness(docs: DataFrame, text_col: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How often words and tokens occur, counted in a fixed number of hash buckets over all texts."""

    def run(batches):
        words_, tokens_ = np.zeros(WORD_BUCKETS, np.int64), np.zeros(TOKEN_BUCKETS, np.int64)
        for part in slices(batches, "text", TEXT_BYTES):
            _, tokens, words = shingles(part["text"], size)
            tokens_ += np.bincount((tokens % np.uint64(TOKEN_BUCKETS)).astype(np.int64), minlength=TOKEN_BUCKETS)
            words_ += np.bincount((words[:, 0] % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
        both = np.concatenate([words_, tokens_])
        for start in range(0, len(both), 1 << 16):
            at = np.flatnonzero(both[start:start + (1 << 16)]) + start
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(both[at])], names=["bucket", "n"])

    counted = docs.select(column(text_col).alias("text")).mapInArrow(run, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    both = np.zeros(WORD_BUCKETS + TOKEN_BUCKETS, np.int64)
    both[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return both[:WORD_BUCKETS], both[WORD_BUCKETS:]


def rarity(tokens: np.ndarray, words: np.ndarray, word_counts: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """About how often each token occurs; a function of the token alone.

    The count of its bucket, less what a bucket holds on average, tells passages that many texts
    share. The frequencies of its words tell phrases of common words.
    """
    total = max(1, word_counts.sum())
    mean = token_counts.sum() / len(token_counts)
    shared = token_counts[(tokens % np.uint64(TOKEN_BUCKETS)).astype(np.int64)] - mean - 3 * np.sqrt(mean)
    share = np.ones(len(tokens))
    for i in range(words.shape[1]):
        share *= np.maximum(1, word_counts[(words[:, i] % np.uint64(WORD_BUCKETS)).astype(np.int64)]) / total
    return np.maximum(np.maximum(shared, 0), share * total).astype(np.float32)


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest common tokens with which sets of ``a`` and ``b`` tokens reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def prefixes(docs: DataFrame, key_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Per text: ``_key``, ``n_shingles``, a ``digest`` of the set and its rarest tokens ``prefix``."""
    shared = docs.sparkSession.sparkContext.broadcast(commonness(docs, text_col, size))

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        bounds, tokens, words = shingles(part["text"], size)
        counts = np.diff(bounds)
        text = np.repeat(np.arange(len(counts)), counts)
        keep = np.where(counts * (100 - percent) >= 100 - percent, counts + (-percent * counts // 100) + 1, counts)
        order = np.lexsort((tokens, rarity(tokens, words, *shared.value), text))
        first = np.arange(len(tokens)) - bounds[text] < keep[text]
        ends = np.concatenate([[0], np.cumsum(keep)]).astype(np.int32)
        sums = [np.add.reduceat(np.append(mix(tokens ^ np.uint64(seed)), np.uint64(0)), bounds[:-1]) for seed in (1, 2)] \
            if len(counts) else [np.empty(0, np.uint64)] * 2
        digest = np.stack([np.where(counts > 0, s, np.uint64(0)) for s in sums], axis=1)
        digests = pa.Array.from_buffers(pa.binary(16), len(counts), [None, pa.py_buffer(np.ascontiguousarray(digest))]).cast(pa.binary())
        return [pa.array(counts), digests, pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens[order][first].view(np.int64)))]

    plain = docs.select(column(key_col).cast("long").alias("_key"), column(text_col).alias("text"))
    return add_columns(plain, "text", "n_shingles long, digest binary, prefix array<long>", work, ["_key"], TEXT_BYTES)


def pack_tokens(tokens: np.ndarray) -> bytes:
    """The first 40 bits of sorted tokens in little more than four bytes each.

    The lower 32 bits are stored as they are. The upper eight never fall, so a row of bits holds
    them: a one for each token, after as many zeros as its upper bits count.
    """
    short = tokens >> np.uint64(64 - KEPT_BITS)
    steps = np.zeros(len(short) + 256, bool)
    steps[(short >> np.uint64(32)).astype(np.int64) + np.arange(len(short))] = True
    return short.astype(np.uint32).tobytes() + np.packbits(steps).tobytes()


def unpack_tokens(data: bytes) -> np.ndarray:
    """Tokens as numbers from their packed form."""
    # n tokens take 4 n bytes and (n + 256) bits, the last byte filled up.
    n = (len(data) - 32) * 8 // 33
    steps = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, offset=4 * n)))
    upper = (steps - np.arange(n)).astype(np.uint64)
    return (upper << np.uint64(32)) | np.frombuffer(data, np.uint32, n)


def sets_of(docs: DataFrame, wanted: DataFrame, key_col: str, text_col: str, size: int) -> DataFrame:
    """``wanted`` with the whole sets of its keys: ``tokens`` holds 40 bits of each token's hash, packed.

    Two different tokens of a pair of sets agree in 40 bits once in about ten million pairs. A
    repeated key is read once in each task, so that it can't fill the tasks that compare sets.

    A bitmap of the wanted keys, of a fixed size, goes to the scan, so that few other texts are
    read further; the join then keeps exactly the wanted ones.
    """
    wanted = broadcast_up_to(500_000, wanted)
    spot = F.pmod(F.xxhash64("_key"), F.lit(FILTER_BITS))
    parts = wanted.select((spot + 1).alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect()
    bitmap = np.zeros(FILTER_BITS, bool)
    for row in parts:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        start = (row["part"] - 1) * len(bits)
        width = min(len(bits), FILTER_BITS - start)
        bitmap[start:start + width] = bits[:width]
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bitmap))

    def run(batches):
        bitmap, seen = np.unpackbits(shared.value).astype(bool), set()
        for batch in batches:
            batch = batch.filter(pa.array(bitmap[batch["spot"].to_numpy()]))
            places = {key: i for i, key in enumerate(batch["_key"].to_pylist()) if key not in seen}
            seen.update(places)
            yield from (work(part) for part in slices([batch.take(pa.array(list(places.values()), pa.int64()))], "text", TEXT_BYTES))

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        bounds, tokens, _ = shingles(part["text"], size)
        sets = pa.array([pack_tokens(tokens[start:end]) for start, end in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        return pa.RecordBatch.from_arrays([part["_key"], sets], names=["_key", "tokens"])

    plain = docs.select(column(key_col).cast("long").alias("_key"), column(text_col).alias("text")).where("_key is not null")
    return plain.withColumn("spot", spot).mapInArrow(run, "_key long, tokens binary").join(wanted, "_key")


class Forest:
    """Union-find over positions; remembers the edges that joined two trees."""

    def __init__(self, size: int):
        self.parent = list(range(size))
        self.edges: list[tuple[int, int]] = []

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def link(self, a: int, b: int) -> None:
        x, y = self.root(a), self.root(b)
        if x != y:
            self.parent[x] = y
            self.edges.append((a, b))


def open_groups(left: tuple[np.ndarray, np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray, np.ndarray] | None,
                percent: int) -> list[tuple[int, int]]:
    """Compare the sets of one group with those of another, or with each other if that is None.

    A group is ``(keys, bounds, tokens)``. Returns edges that connect what is linked.
    """
    own = right is None
    keys, counts = left[0], np.diff(left[1])
    tokens, sets = left[2], np.repeat(np.arange(len(keys)), counts)
    if not own:
        keys, counts = np.concatenate([keys, right[0]]), np.concatenate([counts, np.diff(right[1])])
        sets = np.concatenate([sets, np.repeat(np.arange(len(left[0]), len(keys)), np.diff(right[1]))])
        tokens = np.concatenate([tokens, right[2]])
    _, which, times = np.unique(tokens, return_inverse=True, return_counts=True)
    queries, members = np.arange(len(left[0])), np.arange(0 if own else len(left[0]), len(keys))
    # The bound: tokens of a set that the other group's union holds (its own group: that another member has).
    if own:
        elsewhere = times[which] > 1
    else:
        side = sets >= len(left[0])
        elsewhere = np.bincount(which, side, len(times))[which] > 0
        elsewhere[side] = (np.bincount(which, ~side, len(times))[which] > 0)[side]
    bound = np.bincount(sets, elsewhere, len(keys))
    least = least_overlap(counts, -(-percent * counts // 100), percent)
    fit = bound >= least
    queries, members = queries[fit[queries]], members[fit[members]]
    if not len(queries) or not len(members):
        return []
    # Members as rows of a matrix over the tokens that occur on both sides.
    use = elsewhere & fit[sets]
    _, place = np.unique(which[use], return_inverse=True)
    matrix = np.zeros((len(keys), int(place.max(initial=-1)) + 1), np.float32)
    matrix[sets[use], place] = 1
    forest = Forest(len(keys))
    common = matrix[queries] @ matrix[members].T
    close = 100 * common >= percent * (counts[queries][:, None] + counts[members] - common)
    for a, b in zip(*np.nonzero(close), strict=True):
        if queries[a] != members[b]:
            forest.link(int(queries[a]), int(members[b]))
    return [(int(keys[a]), int(keys[b])) for a, b in forest.edges]


def compare_groups(percent: int):
    """A function that compares all sets of one place: members of its home group, and visitors with them.

    Returns the edges found: ``src`` and ``dst``.
    """
    def packed(members: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sets = [unpack_tokens(tokens) for tokens in members.values()]
        return np.array(list(members), np.int64), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64), np.concatenate(sets)

    def run(table: pa.Table) -> pa.Table:
        groups: dict[tuple, dict[int, bytes]] = {}
        for group, home, own, key, tokens in zip(*(table[c].to_pylist() for c in ("group", "home", "own", "_key", "tokens")), strict=True):
            groups.setdefault((group, home, own), {})[key] = tokens
        sets = {kind: packed(members) for kind, members in groups.items()}
        edges = []
        for (_, home, own), members in sets.items():
            if own and len(members[0]) > 1:
                edges += open_groups(members, None, percent)
            if home:
                for (_, other_home, _), visitors in sets.items():
                    if not other_home:
                        edges += open_groups(visitors, members, percent)
        return pa.table([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], names=["src", "dst"])

    return run


def mark(key: str) -> Column:
    """One of 64 bits for a set, so that a number can tell which members of a group are meant, and a few others."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key), F.lit(64)).cast("int"))


def meeting_places(grouped: DataFrame, pairs: DataFrame) -> DataFrame:
    """Where each group is compared: ``group``, ``place``, whether it is at ``home`` there, and its ``own`` members are compared.

    Of a pair, the group with fewer tokens visits the other. A group with very many visitors has
    several places, each for a part of them. ``who`` marks the visitor's members that have to come.
    """
    tokens = grouped.groupBy("group").agg(F.sum("n").alias("tokens"))
    a, b = (tokens.select(F.col("group").alias(x), F.struct("tokens", F.col("group").alias("id")).alias("of_" + x)) for x in "ab")
    visits = pairs.join(a, "a").join(b, "b").select(F.least("of_a", "of_b").alias("visitor"), F.greatest("of_a", "of_b")["id"].alias("home"),
                                                    F.when(F.col("of_a") < F.col("of_b"), F.col("awho")).otherwise(F.col("bwho")).alias("who"))
    parts = visits.groupBy("home").agg(F.ceil(F.sum("visitor.tokens") / VISITOR_TOKENS).alias("parts"))
    visits = visits.join(parts, "home").select(
        "home", F.col("visitor.id").alias("visitor"), "who", F.pmod(F.xxhash64("visitor.id"), F.col("parts")).alias("part")).checkpoint()

    def stay(df: DataFrame, group: str, home: str, part: Column, at_home: bool) -> DataFrame:
        return df.select(F.col(group).alias("group"), F.xxhash64(home, part).alias("place"), F.lit(at_home).alias("home"),
                         (part == 0 if at_home else F.lit(False)).alias("own"), (F.lit(-1).cast("long") if at_home else F.col("who")).alias("who"))

    at_home = stay(visits, "home", "home", F.col("part"), True) \
        .unionAll(stay(grouped.where("many"), "group", "group", F.lit(0).cast("long"), True)).distinct()
    return at_home.unionAll(stay(visits, "visitor", "home", F.col("part"), False))


def similar_components(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """Per text: ``key``, ``n_shingles`` and ``component_id``, the smallest key it is linked with over any number of links.

    Two texts are linked if their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, tested in whole numbers. Words are runs of anything but ASCII white
    space, A-Z in lower case. A text with fewer words has its whole word sequence as only shingle;
    a NULL text or one without words has none and is linked with nothing. Rows with a NULL key are
    left out; repeated keys give repeated rows.
    """
    found = prefixes(docs, key_col, text_col, size, percent).where("_key is not null").checkpoint()
    alike = found.where("n_shingles > 0").groupBy("digest", "n_shingles") \
        .agg(F.min("_key").alias("_key"), F.min("prefix").alias("prefix"), F.count(F.lit(1)).alias("copies")).checkpoint()

    # Matrix rows: rare tokens that at least two different sets have. ``room`` is how many tokens of
    # the set do not come before this one.
    tokens = alike.select("_key", "n_shingles", F.posexplode("prefix").alias("place", "token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    rows = tokens.join(shared, "token").select("_key", "n_shingles", (F.col("n_shingles") - F.col("place")).alias("room"), "token").checkpoint()

    # Groups: many sets with the same least shared token, split by hash so that each fits a task. Other sets stay alone.
    placed = rows.groupBy("_key").agg(F.min("token").alias("near"), F.first("n_shingles").alias("n"))
    loads = placed.groupBy("near").agg(F.count(F.lit(1)).alias("sets"), F.ceil(F.sum("n") / GROUP_TOKENS).alias("parts"))
    many = F.col("sets") >= GROUP_SETS
    grouped = placed.join(loads, "near").select("_key", "n", many.alias("many"), F.when(
        many, F.xxhash64("near", F.pmod(F.xxhash64("_key"), F.col("parts")))).otherwise(F.xxhash64("_key")).alias("group")).checkpoint()

    # Two groups meet if enough tokens are left in both, from their first common rare token on, for
    # the least overlap. Two lone sets have ``shared`` tokens in common up to the last rare one, and
    # after it no more than are left in either. Only members with a common token have to visit.
    columns = rows.join(grouped, "_key").groupBy("token", "group") \
        .agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"), F.max("room").alias("room"), F.first("many").alias("many"), F.bit_or(mark("_key")).alias("who"))
    a, b = (columns.select("token", *[F.col(c).alias(x + c) for c in ("group", "least", "most", "room", "many", "who")]) for x in "ab")
    room = F.least("aroom", "broom")
    pairs = a.join(b, "token").where("agroup < bgroup") \
        .where((F.col("amost") * 100 >= F.col("bleast") * percent) & (F.col("bmost") * 100 >= F.col("aleast") * percent)) \
        .groupBy(F.col("agroup").alias("a"), F.col("bgroup").alias("b")) \
        .agg(F.count(F.lit(1)).alias("shared"), F.max(room).alias("first"), F.min(room).alias("last"),
             F.min(F.col("aleast") + F.col("bleast")).alias("sizes"), F.max(F.col("amany") | F.col("bmany")).alias("many"),
             F.bit_or("awho").alias("awho"), F.bit_or("bwho").alias("bwho")) \
        .where(F.col("first") * (100 + percent) >= F.col("sizes") * percent) \
        .where(F.col("many") | ((F.col("shared") + F.col("last") - 1) * (100 + percent) >= F.col("sizes") * percent)) \
        .select("a", "b", "awho", "bwho").checkpoint()

    wanted = grouped.select("_key", "group").join(meeting_places(grouped, pairs), "group").where(F.col("who").bitwiseAND(mark("_key")) != 0).drop("who")
    edges = sets_of(docs, wanted, key_col, text_col, size).groupBy("place") \
        .applyInArrow(compare_groups(percent), "src long, dst long").checkpoint()

    linked = connected_components(edges, edges.select(F.col("src").alias("id")).unionAll(edges.select(F.col("dst").alias("id"))))
    classes = alike.where("copies > 1").select("digest", "n_shingles", F.col("_key").alias("id")) \
        .unionByName(alike.join(linked.select(F.col("id").alias("_key")), "_key").select("digest", "n_shingles", F.col("_key").alias("id"))) \
        .distinct().join(linked, "id", "left").select("digest", "n_shingles", F.coalesce("component", "id").alias("component"))
    return found.join(classes, ["digest", "n_shingles"], "left") \
        .select(F.col("_key").alias("key"), "n_shingles", F.coalesce("component", "_key").alias("component_id"))
