"""Byte-pair encoding of whole texts, by proposing tokens and verifying them.

A word's longest-match tokens are nearly always cheap to find and often already the right ones.
So each distinct word is first cut greedily, then every pair of neighbouring tokens is tested at
once, with array operations, for whether merging could have left that boundary. A sequence whose
pairs all pass is the encoding; only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import gc
import heapq
import json
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starmart.llm.text import add_columns, gather, word_codes

NO_MERGE = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(0x100, 0x200))
    return {b: chr(b) if b in plain else chr(next(shifted)) for b in range(256)}


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Make many small lists that hold no reference cycles without Python searching them for some."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class WordEncoder:
    """Encodes words with a merge table that marks the ends of words.

    ``path`` names a tokenizer file of the JSON kind whose model is BPE over byte letters with an
    end-of-word suffix, lower-casing and dropping white space.
    """

    REMEMBERED = 300_000  # pieces whose ids are kept, as bytes
    REMEMBERED_WORDS = 400_000  # the same for whole words
    AT_ONCE = 50_000  # words
    SHORT = 40

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.control = {i: np.int32(i).tobytes() for i in special.values()}
        self.letters = {b: c for b, c in byte_letters().items() if chr(b) != c}

        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split.replace(r"\s", r"\p{White_Space}")).findall
        self.controls = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")

        size = max(vocab.values()) + 1
        self.merges, self.made = {}, np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            x, y, made = vocab[a], vocab[b], vocab[a + b]
            self.merges[x, y] = rank, made
            if self.made[made] < 0:
                self.made[made], self.left[made], self.right[made] = rank, x, y
        keys = sorted((x << 32 | y, rank) for (x, y), (rank, _) in self.merges.items())
        self.pair_keys, self.pair_ranks = (np.array(k, np.int64) for k in zip(*keys, strict=True))

        self.results = np.array([made for _, made in self.merges.values()], np.int64)  # by rank

        self.first = {name: i for name, i in vocab.items() if len(name) == 1}
        self.last = {name.removesuffix(suffix): i for name, i in vocab.items()
                     if name.endswith(suffix) and len(name) == len(suffix) + 1}
        self.inner, self.ends = dict(self.first), dict(self.last)
        # A token that merging never yields from its own letters must not be proposed.
        for name, i in vocab.items():
            end = name.endswith(suffix) and len(name) > len(suffix)
            letters = name.removesuffix(suffix) if end else name
            if len(letters) > 1 and self.merge(letters, end) == [i]:
                (self.ends if end else self.inner)[letters] = i
        self.reach: dict[str, int] = {}  # by their first three letters, how long inner tokens get
        for letters in self.inner:
            self.reach[letters[:3]] = max(len(letters), self.reach.get(letters[:3], 0))
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, letters: str, end: bool = True) -> list[int]:
        """Exact encoding: always merge the pair of the lowest rank, the leftmost first."""
        ids = [self.first[c] for c in letters]
        if end:
            ids[-1] = self.last[letters[-1]]
        n = len(ids)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        merges = self.merges
        heap = [(found[0], i, found[1], ids[i], ids[i + 1])
                for i in range(n - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, made, x, y = heapq.heappop(heap)
            j = after[i]
            if ids[i] != x or j >= n or ids[j] != y:
                continue
            ids[i], ids[j], k = made, -1, after[j]
            after[i] = k
            if k < n:
                before[k] = i
                if found := merges.get((made, ids[k])):
                    heapq.heappush(heap, (found[0], i, found[1], made, ids[k]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], made))):
                heapq.heappush(heap, (found[0], h, found[1], ids[h], made))
        return [i for i in ids if i >= 0]

    def merge_alike(self, ids: np.ndarray) -> list[list[int]]:
        """The same for many words of equally many letters at once: ``ids`` has a row for each.

        Every round merges one pair in each row, so the rows stay equally long; those without a
        pair left are done.
        """
        out: list[list[int]] = [[]] * len(ids)
        live, ranks = np.arange(len(ids)), self.rank(ids[:, :-1], ids[:, 1:])
        while len(live):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(live), np.int64)
            best = ranks[np.arange(len(live)), at] if ranks.shape[1] else np.full(len(live), NO_MERGE)
            done = best == NO_MERGE
            for i, row in zip(live[done].tolist(), ids[done].tolist(), strict=True):
                out[i] = row
            live, ids, ranks, at, best = live[~done], ids[~done], ranks[~done], at[~done], best[~done]
            if not len(live):
                break
            rows, places = np.arange(len(live)), np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, places + (places > at[:, None]), 1)
            ids[rows, at] = self.results[best]
            ranks = np.take_along_axis(ranks, places[:-1] + (places[:-1] >= at[:, None]), 1)
            left, right = at > 0, at < ids.shape[1] - 1
            ranks[rows[left], at[left] - 1] = self.rank(ids[rows[left], at[left] - 1], ids[rows[left], at[left]])
            ranks[rows[right], at[right]] = self.rank(ids[rows[right], at[right]], ids[rows[right], at[right] + 1])
        return out

    def merge_all(self, words: list[str]) -> list[list[int]]:
        """Exact encodings of many words."""
        alike: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            alike.setdefault(len(word), []).append(i)
        out: list[list[int]] = [[]] * len(words)
        for n, which in alike.items():
            if n > self.SHORT:
                merged = [self.merge(words[i]) for i in which]
            else:
                letters = "".join([words[i] for i in which])
                ids = np.fromiter(map(self.first.__getitem__, letters), np.int64, len(letters)).reshape(-1, n)
                ids[:, -1] = [self.last[words[i][-1]] for i in which]
                merged = self.merge_alike(ids)
            for i, row in zip(which, merged, strict=True):
                out[i] = row
        return out

    def propose(self, letters: str) -> list[int]:
        """Longest match from the left."""
        out, at, n = [], 0, len(letters)
        inner, ends, reach = self.inner, self.ends, self.reach
        while True:
            if (whole := ends.get(letters[at:] if at else letters)) is not None:
                out.append(whole)
                return out
            stop = min(n - 1, at + reach.get(letters[at:at + 3], 2))
            while (found := inner.get(letters[at:stop])) is None:
                stop -= 1
            out.append(found)
            at = stop

    def rank(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges; NO_MERGE if it never does."""
        keys = x << 32 | y
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def compatible(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether merging can leave token ``x`` right before token ``y``.

        Takes back the merges that built both tokens, the latest first. Each step shows two
        neighbours that stood at the boundary until the merge just taken back; had they a merge of
        a lower rank, it would have crossed the boundary. A tie counts as failing, which costs an
        exact merge but is never wrong.
        """
        fits, live = np.ones(len(x), bool), np.arange(len(x))
        until = np.full(len(x), NO_MERGE - 1)
        while len(live):
            crossed = self.rank(x, y) <= until
            fits[live[crossed]] = False
            built_x, built_y = self.made[x], self.made[y]
            more = ~crossed & (np.maximum(built_x, built_y) >= 0)
            live, x, y, built_x, built_y = live[more], x[more], y[more], built_x[more], built_y[more]
            undo_x = built_x > built_y
            until = np.maximum(built_x, built_y)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
        return fits

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not remembered yet."""
        if not pieces:
            return
        proposed = [self.propose(p) for p in pieces]
        lengths = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter(chain.from_iterable(proposed), np.int64, lengths.sum())
        owner = np.repeat(np.arange(len(pieces)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        fits = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[which]
        failing = np.unique(owner[inside[~fits]]).tolist()
        for i, ids in zip(failing, self.merge_all([pieces[i] for i in failing]), strict=True):
            proposed[i] = ids
        ends = np.cumsum([0, *map(len, proposed)]) * 4
        flat = np.fromiter(chain.from_iterable(proposed), np.int32, ends[-1] // 4).tobytes()
        self.known.update(zip(pieces, map(flat.__getitem__, map(slice, ends[:-1].tolist(), ends[1:].tolist())), strict=True))

    def cut(self, word: str) -> list[str | int]:
        """The pieces of a word that are encoded on their own; ids for control tokens."""
        if "<" in word and len(parts := self.controls.split(word)) > 1:
            return [p for part in parts if part for p in ([self.special[part]] if part in self.special else self.cut(part))]
        if word.isascii():
            pieces = self.pieces(word.lower())
            return pieces if word.isprintable() else [p.translate(self.letters) for p in pieces]
        # Lower-casing goes letter by letter, so a capital sigma never takes its final form.
        word = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        return [p.encode().decode("latin-1").translate(self.letters) for p in self.pieces(word)]

    @no_cycle_search()
    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of distinct words: ``(bounds, ids)``."""
        found, known = [], self.known
        for start in range(0, len(words), self.AT_ONCE):
            some = words[start:start + self.AT_ONCE]
            if len(self.words) > self.REMEMBERED_WORDS:
                self.words.clear()
            if len(known) > self.REMEMBERED:
                known.clear()
            new = [w for w in some if w not in self.words]
            cut = [self.cut(w) for w in new]
            self.learn([*dict.fromkeys(p for pieces in cut for p in pieces if type(p) is str and p not in known)])
            self.words.update(zip(new, [b"".join([known[p] if type(p) is str else self.control[p] for p in pieces]) for pieces in cut], strict=True))
            found += map(self.words.__getitem__, some)
        bounds = np.cumsum([0, *map(len, found)]) // 4
        return bounds, np.frombuffer(b"".join(found), np.int32)

    def forget(self) -> None:
        self.known.clear()
        self.words.clear()


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(path)


@lru_cache(maxsize=1)
def token_names(path: str) -> pa.Array:
    """The names of all tokens by id."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = [""] * (max(ids.values()) + 1)
    for name, i in ids.items():
        names[i] = name
    return pa.array(names, pa.string())


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "token_ids",
           keep: list[str] | None = None) -> DataFrame:
    """Add each text's token ids as an array column.

    Whole texts are encoded, special strings in them as their control tokens. NULL and empty texts
    get an empty array. Rows are independent: repeats and ties do not matter, and an empty table
    gives an empty table. A column already named ``ids_col`` is replaced. ``tokenizer`` is a path
    that every executor can open.
    """

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        bounds, codes, words = word_codes(part[text_col], fold_case=False)
        ends, ids = gather(*encoder(tokenizer).encode(words.to_pylist()), codes)
        return [pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(ids))]

    def free() -> None:
        """Leave the worker process to other tasks without the memory of this one."""
        encoder(tokenizer).forget()
        pa.default_memory_pool().release_unused()

    return add_columns(docs, text_col, f"`{ids_col}` array<int>", work, keep, limit=2 << 20, after=free)


def decode(tokens: DataFrame, tokenizer: str, ids_col: str = "token_ids", text_col: str = "decoded",
           keep: list[str] | None = None) -> DataFrame:
    """Add the text that each id array stands for: token names joined by blanks, control tokens too.

    NULL arrays decode to NULL, empty ones to an empty text.
    """

    def work(part: pa.RecordBatch) -> list[pa.Array]:
        ids = part[ids_col]
        texts = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), token_names(tokenizer).take(ids.flatten()))
        joined = pc.binary_join(texts, " ")
        return [pc.if_else(pc.is_null(ids), pa.scalar(None, pa.string()), joined) if ids.null_count else joined]

    return add_columns(tokens, ids_col, f"`{text_col}` string", work, keep)
