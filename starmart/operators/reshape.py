"""Schema-agnostic reshaping operators: merge, explode, distinct, regrain.

Each operator takes a DataFrame and column names and returns a DataFrame; none
of them knows anything about movies.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import LIST_SEPARATOR, distinct_tokens


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def merge_duplicates(df: DataFrame, keys, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key; every other column is its greatest non-NULL value.

    Each column is maximised on its own, so a result row may mix values from
    different duplicates. Rows with a NULL key form one group. The aggregate is
    computed partially before the shuffle, so a key holding a large share of
    the rows sends one partial row per task, not all of its rows.
    """
    keys = _names(keys)
    cols = [c for c in (cols or df.columns) if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def unnest(df: DataFrame, array_col: str, out: str, outer: bool = False, keep: bool = True) -> DataFrame:
    """One row per array element (none for a NULL or empty array unless ``outer``)."""
    gen = F.explode_outer(array_col) if outer else F.explode(array_col)
    cols = [c for c in df.columns if keep or c != array_col]
    return df.select(*cols, gen.alias(out))


def fan_out(df: DataFrame, key: str, lists: Mapping[str, str], sep: str = LIST_SEPARATOR) -> DataFrame:
    """Per-entity product of the distinct tokens of several delimited lists.

    Equivalent to left-joining each list's distinct (key, token) pairs back to
    a unique key: a NULL list gives one NULL token, and rows whose key is NULL
    match nothing, so all of their tokens are NULL. An entity with list sizes
    C, P and G yields C*P*G rows. The explodes are narrow (no shuffle).
    """
    out = df
    for list_col, token_col in lists.items():
        tokens = F.when(F.col(key).isNotNull(), distinct_tokens(list_col, sep))
        out = out.withColumn(token_col, F.explode_outer(tokens))
    return out


def distinct_pairs(df: DataFrame, key: str, list_col: str, out: str,
                   sep: str = LIST_SEPARATOR, key_unique: bool = True) -> DataFrame:
    """Distinct (key, token) pairs of a delimited list; NULL lists give no pair."""
    pairs = df.select(key, F.explode(distinct_tokens(list_col, sep)).alias(out))
    return pairs if key_unique else pairs.distinct()


def token_bridge(df: DataFrame, key: str, list_col: str, out: str, position: str = "position",
                 sep: str = LIST_SEPARATOR) -> DataFrame:
    """Distinct (key, token) pairs with the 1-based place of the token's first occurrence.

    Rows with a NULL key or list give nothing. Narrow: no shuffle, as the key is
    expected to be unique already.
    """
    from starmart.functions import split_list

    tokens = split_list(list_col, sep)
    return (df.where(F.col(key).isNotNull() & F.col(list_col).isNotNull())
              .select(key, tokens.alias("_tokens"))
              .select(key, "_tokens", F.explode(F.array_distinct("_tokens")).alias(out))
              .select(key, out, F.array_position("_tokens", F.col(out)).alias(position)))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, NULL included."""
    return df.select(col).distinct()


def regrain(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Multi-column DISTINCT that reduces a fanned-out table to a coarser grain."""
    return df.select(*_names(cols)).distinct()


def grouped_max(df: DataFrame, keys, cols, order: Sequence[str] | None = None) -> DataFrame:
    """Group by ``keys`` and take the MAX of each of ``cols``; optionally reorder columns."""
    keys = _names(keys)
    res = df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in _names(cols)])
    return res.select(*order) if order else res


def project(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Pick and order columns."""
    return df.select(*cols)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; unknown names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def star_extend(df: DataFrame, *extra: Column) -> DataFrame:
    """All columns of ``df`` followed by ``extra`` expressions."""
    return df.select("*", *extra)


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is NULL (pushed down to a Parquet scan when possible)."""
    return df.where(F.col(col).isNotNull())
