"""A history of the merged movies over daily full loads.

Open versions form one table, replaced with each load. The versions that a load closes form a table
of their own, written once, so old versions stay as they are. One release publishes both.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.models import MERGED_COLUMNS
from starmart.sources.tables import TableStore

OPEN, CLOSED = "open_versions", "closed_versions_"


def _same(columns: list[str]):
    return reduce(lambda a, b: a & b, (F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in columns))


def record_snapshot(store: TableStore, merged: DataFrame, day: dt.date) -> None:
    """Carry the history forward by the state of one day: the merged movies of that day's full load.

    A version ends on the first day whose state lacks the movie or differs in any column. Loads come
    in the order of their days; loading the last day again replaces what it changed.
    """
    released = store.released()
    days = sorted(t.removeprefix(CLOSED) for t in released if t.startswith(CLOSED))
    own = f"{CLOSED}{day.isoformat()}"
    if days and day.isoformat() < days[-1]:
        raise ValueError(f"the load of {day} comes after that of {days[-1]}")
    state = merged.where(F.col("id").isNotNull()).select(*MERGED_COLUMNS)
    if not days or days == [day.isoformat()]:
        still, ended = state.withColumn("valid_from", F.lit(day)), None
    else:
        before = store.read(OPEN)
        if own in released:  # undo what the first load of this day did
            before = before.where(F.col("valid_from") < F.lit(day)).unionByName(store.read(own).drop("valid_to"))
        pairs = before.alias("o").join(state.alias("n"), "id", "full_outer").withColumn("same", F.coalesce(_same(MERGED_COLUMNS[1:]), F.lit(False)) & F.col("o.valid_from").isNotNull() & F.col("n.release_date").isNotNull())
        columns = lambda side: [F.col("id"), *[F.col(f"{side}.{c}").alias(c) for c in MERGED_COLUMNS[1:]]]
        still = pairs.where("n.release_date is not null").select(*columns("n"), F.when(F.col("same"), F.col("o.valid_from")).otherwise(F.lit(day)).alias("valid_from"))
        ended = pairs.where("o.valid_from is not null and not same").select(*columns("o"), F.col("o.valid_from").alias("valid_from"), F.lit(day).alias("valid_to"))
    if ended is None:
        ended = still.limit(0).withColumn("valid_to", F.lit(day))
    store.publish({own: store.stage(own, ended), OPEN: store.stage(OPEN, still)})


def movie_snapshots(store: TableStore) -> DataFrame:
    """All versions: the merged movies' columns, ``valid_from``, ``valid_to`` (NULL while open) and ``is_current``."""
    closed = [f"{store.table_dir(t)}/{v}" for t, v in store.released().items() if t.startswith(CLOSED)]
    versions = store.read(OPEN).withColumn("valid_to", F.lit(None).cast("date")).unionByName(store.spark.read.parquet(*closed))
    return versions.withColumn("is_current", F.col("valid_to").isNull())
