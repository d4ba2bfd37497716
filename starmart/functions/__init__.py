"""Column expressions: cleaning, dates, lists, surrogate keys and money."""

from starmart.functions.columns import (
    DATE_SHAPE,
    KEY_SEPARATOR,
    LIST_SEPARATOR,
    MISSING_MARKERS,
    NULL_TOKEN,
    clean_value,
    composite_key,
    distinct_tokens,
    epoch_day_start_micros,
    hours_after_day_start,
    key_text,
    nan_to_null,
    nonzero_guard,
    null_marker,
    parse_date,
    percent_return,
    release_year,
    split_list,
    surrogate_key,
    week_start,
)

__all__ = [
    "DATE_SHAPE", "KEY_SEPARATOR", "LIST_SEPARATOR", "MISSING_MARKERS", "NULL_TOKEN",
    "clean_value", "composite_key", "distinct_tokens", "epoch_day_start_micros",
    "hours_after_day_start", "key_text", "nan_to_null", "nonzero_guard", "null_marker",
    "parse_date", "percent_return", "release_year", "split_list", "surrogate_key",
    "week_start",
]
