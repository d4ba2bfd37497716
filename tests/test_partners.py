"""Partner links, movie snapshots and actor distances against plain versions, on made-up movies."""

import datetime as dt
import random
import tempfile

import pytest

from starmart.plans import  snapshots
from starmart.plans.models import MERGED_COLUMNS, RAW_TYPES
from starmart.sources.tables import TableStore

DAY = dt.date(2001, 2, 3)


def movies(spark, rows):
    """Merged movies with the given columns; others are NULL."""
    schema = ", ".join(f"{c} {'date' if c == 'release_date' else RAW_TYPES[c].simpleString()}" for c in MERGED_COLUMNS)
    return spark.createDataFrame([tuple({"release_date": DAY, **r}.get(c) for c in MERGED_COLUMNS) for r in rows], schema)


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a and b else 0.0


def test_snapshots_keep_every_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    days = [{1: "a", 2: "b", 3: None}, {1: "a", 3: None}, {1: "A", 2: "b", 3: "c"}, {2: "b", 3: "c", 4: "d"}]

    def load(number, state=None):
        rows = [{"id": i, "title": t} for i, t in (state or days[number]).items()] + [{"id": None, "title": "x"}]
        snapshots.record_snapshot(store, movies(spark, rows), dt.date(2024, 1, 1 + number))

    def history():
        return sorted((r["id"], r["valid_from"].day, r["title"], r["valid_to"] and r["valid_to"].day, r["is_current"]) for r in snapshots.movie_snapshots(store).collect())

    for number in range(len(days)):
        load(number)
        if number == 2:
            load(2, {1: "wrong", 9: "wrong"})
            load(2)
    expected = [(1, 1, "a", 3, False), (1, 3, "A", 4, False), (2, 1, "b", 2, False), (2, 3, "b", None, True), (3, 1, None, 3, False), (3, 3, "c", None, True), (4, 4, "d", None, True)]
    assert history() == expected
    load(3)
    assert history() == expected
    with pytest.raises(ValueError, match="comes after"):
        load(1)
