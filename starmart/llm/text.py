"""Arrow and numpy helpers for operators that read whole texts in batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` (text, bytes or an array) holds ``limit`` bytes or items at most, or a single row."""
    for batch in batches:
        measure = pc.list_value_length if pa.types.is_list(batch[column].type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(measure(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_codes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space: ``(bounds, codes, words)``.

    Text ``i`` is ``words[codes[bounds[i]:bounds[i + 1]]]``; ``words`` are distinct. A NULL text
    has no words. ``fold_case`` lower-cases A-Z only.
    """
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if fold_case else texts)
    encoded = parts.flatten().dictionary_encode()
    codes, words = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
    bounds = parts.offsets.to_numpy().astype(np.int64)
    empty = pc.index(words, "").as_py()
    if empty >= 0:  # white space at the start or end of a text leaves an empty piece
        kept = codes != empty
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        codes = codes[kept]
    return bounds, codes, words


def gather(bounds: np.ndarray, values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate runs ``values[bounds[c]:bounds[c + 1]]`` for each code: ``(new bounds, values)``."""
    lengths = np.diff(bounds)[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(bounds[codes] - ends[:-1], lengths) + np.arange(ends[-1])
    return ends, values[at]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word, alike in every process."""
    import pandas as pd

    if not len(words):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(np.asarray(words.to_pylist(), dtype=object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def column(name: str):
    """The column of exactly this name, also when the name holds dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def numbered(names: list[str]) -> list[Column]:
    """Columns renamed to 0, 1, ..., so that they clash with no name that an operator makes on the way."""
    return [column(name).alias(str(i)) for i, name in enumerate(names)]


def named(names: list[str]) -> list[Column]:
    """The columns of :func:`numbered` under their own names again."""
    return [F.col(str(i)).alias(name) for i, name in enumerate(names)]


def add_columns(df: DataFrame, text_col: str, added: str, work: Callable[[pa.RecordBatch], list[pa.Array]],
                keep: list[str] | None = None, limit: int = SLICE_BYTES, after: Callable[[], None] | None = None) -> DataFrame:
    """Add the columns of the DDL string ``added``, computed by ``work`` from slices of the rows.

    Input columns in ``keep`` (default: all) are passed on; one that has the name of an added
    column is replaced by it. ``after`` is called in each task once its rows are done.
    """
    new = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken and (keep is None or f.name in keep)]
    names = [f.name for f in [*kept, *new]]
    passed = [f.name for f in kept]
    wanted = df.select(*[column(c) for c in dict.fromkeys([*passed, text_col])])

    def run(batches):
        for part in slices(batches, text_col, limit):
            yield pa.RecordBatch.from_arrays([*(part[c] for c in passed), *work(part)], names=names)
        if after:
            after()

    return wanted.mapInArrow(run, T.StructType([*kept, *new]))


def broadcast_up_to(rows: int, df: DataFrame) -> DataFrame:
    """A stored copy of ``df`` for use as a join side: broadcast if it has ``rows`` rows at most."""
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored
