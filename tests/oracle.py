"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def rows(pdf: pd.DataFrame) -> Counter:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return Counter(tuple(_canon(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def assert_same(spark_df, base: str, sql: str) -> int:
    got_pdf = spark_df.toPandas()
    want_pdf = duck(base, sql)
    assert list(got_pdf.columns) == list(want_pdf.columns), (list(got_pdf.columns), list(want_pdf.columns))
    got, want = rows(got_pdf), rows(want_pdf)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())}; "
                             f"unexpected {extra}; missing {missing}")
    return sum(got.values())
