"""Star-schema joins: lookups, key resolution and dimension joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup sides at or below this many rows are broadcast; larger ones are
# shuffled with a sort-merge join instead.
DEFAULT_BROADCAST_ROWS = 1_000_000


class DuplicateKeyError(ValueError):
    """A lookup or dimension holds the same key on more than one row."""


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    Counting reads the small side once; a side over the bound is returned as
    it is, so the planner falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def assert_unique(df: DataFrame, cols, what: str = "table") -> None:
    """Raise :class:`DuplicateKeyError` when some value of ``cols`` occurs twice."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    dup = df.groupBy(*cols).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {cols} repeats, e.g. {dup[0].asDict()}")


def lookup_join(df: DataFrame, lookup: DataFrame, code: str, key: str, label: str,
                out: str | None = None, drop_code: bool = False,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join a code to its label by exact equality; an unknown code gives NULL.

    The lookup's key must be unique (checked by the caller with
    :func:`assert_unique`), so the join never adds rows. The label column is
    placed where the code column was.
    """
    out = out or label
    side = lookup.select(F.col(key).alias("_lk_key"), F.col(label).alias("_lk_label"))
    side = broadcast_if_small(side, max_broadcast_rows)
    joined = df.join(side, df[code] == side["_lk_key"], "left")
    cols = []
    for c in df.columns:
        if c == code:
            cols.append(F.col("_lk_label").alias(out))
            if not drop_code:
                cols.append(df[c])
        else:
            cols.append(df[c])
    return joined.select(*cols)


def resolve_keys(df: DataFrame, dims: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Swap natural values for surrogate keys through left joins on plain equality.

    ``dims`` holds (dimension, natural column in df, natural column in dim, key
    column in dim). NULL natural values match nothing and give a NULL key.
    """
    out = df
    for i, (dim, natural, dim_natural, dim_key) in enumerate(dims):
        side = dim.select(F.col(dim_natural).alias(f"_rk{i}"), F.col(dim_key))
        out = out.join(side, out[natural] == side[f"_rk{i}"], "left").drop(f"_rk{i}")
    return out


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner-join a fact to dimensions on shared key columns; NULL keys drop out."""
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, "inner")
    return out


def join_residual(left: DataFrame, right: DataFrame, key: str, pred: Column) -> DataFrame:
    """Inner equi-join on ``key`` with an extra predicate in the join condition."""
    return left.join(right, (left[key] == right[key]) & pred, "inner")
