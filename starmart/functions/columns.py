"""Column expressions shared by every model.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text values that mean "missing" in a raw export (the default missing-value
# markers of a pandas CSV read). Compared exactly: case-sensitive, untrimmed.
MISSING_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Stand-in text for a NULL field inside a surrogate key.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"

# Separator between fields of a composite key and between list tokens.
KEY_SEPARATOR = "-"
LIST_SEPARATOR = "-"

# A date is four year digits, then one or two month and day digits.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker(c, markers=MISSING_MARKERS) -> Column:
    """NULL when the string equals one of ``markers`` exactly, else the value."""
    c = _col(c)
    return F.when(~c.isin(*markers), c)


def nan_to_null(c) -> Column:
    """NULL for a NaN double, else the value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clean_value(c, dtype: T.DataType, markers=MISSING_MARKERS) -> Column:
    """Null markers in strings and NaN in floating point columns."""
    if isinstance(dtype, T.StringType):
        return null_marker(c, markers)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(c)
    return _col(c)


def parse_date(c) -> Column:
    """Date from year-month-day text; NULL when it is not a real calendar date.

    Surrounding blanks are ignored and month and day may be unpadded. The shape
    check keeps out forms the lenient parser would accept (a three-digit month,
    a five-digit year).
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_SHAPE), F.try_to_date(t, "yyyy-M-d"))


def split_list(c, sep: str = LIST_SEPARATOR) -> Column:
    """Array of tokens split at every literal ``sep``; empty tokens are kept."""
    import re

    return F.split(_col(c), re.escape(sep), -1)


def distinct_tokens(c, sep: str = LIST_SEPARATOR) -> Column:
    """Tokens of a list with repeats removed, in order of first occurrence."""
    return F.array_distinct(split_list(c, sep))


def key_text(c) -> Column:
    """A key field as text, with NULL replaced by :data:`NULL_TOKEN`."""
    return F.coalesce(_col(c).cast("string"), F.lit(NULL_TOKEN))


def surrogate_key(*cols) -> Column:
    """Lowercase hex MD5 of the fields as text, joined with ``-``.

    NULL fields are written as :data:`NULL_TOKEN` first, because ``concat_ws``
    would otherwise skip them.
    """
    if len(cols) == 1:
        return F.md5(key_text(cols[0]))
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[key_text(c) for c in cols]))


composite_key = surrogate_key


def nonzero_guard(*cols) -> Column:
    """True when every column is non-NULL and non-zero."""
    cond = None
    for c in cols:
        c = _col(c)
        part = c.isNotNull() & (c != 0)
        cond = part if cond is None else cond & part
    return cond


def percent_return(revenue, budget) -> Column:
    """``(revenue / budget - 1) * 100``; NULL unless both are non-NULL and non-zero."""
    revenue, budget = _col(revenue), _col(budget)
    return F.when(nonzero_guard(revenue, budget),
                  (revenue.cast("double") / budget.cast("double") - F.lit(1.0)) * F.lit(100.0))


def epoch_day_start_micros(day) -> Column:
    """Microseconds since the epoch of midnight UTC starting ``day``.

    Independent of the session time zone.
    """
    return F.unix_date(_col(day)).cast("long") * F.lit(86_400_000_000)


def hours_after_day_start(ts, day) -> Column:
    """Hours from midnight UTC starting ``day`` to timestamp ``ts``, as a double."""
    return (F.unix_micros(_col(ts)) - epoch_day_start_micros(day)).cast("double") / F.lit(3_600_000_000.0)


def week_start(day) -> Column:
    """The Monday on or before ``day``."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def release_year(c="release_date") -> Column:
    return F.year(_col(c)).cast("int")
