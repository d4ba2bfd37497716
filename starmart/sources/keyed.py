"""Keyed tables that are kept current by small batches.

Rows are dealt into buckets by a hash of their key. A batch rewrites only the buckets that it
touches, all of them in one write, and one release switches them together. Its cost follows the
batch, not the table, as long as the batch has fewer keys than there are buckets or the buckets
are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.tables import TableStore

BUCKET = "_bucket"


class KeyedTables:
    """Tables of one store that share a key and are updated together. ``schemas`` has each table's columns."""

    def __init__(self, store: TableStore, key: str, schemas: dict[str, str | StructType], buckets: int = 64):
        self.store, self.key, self.schemas, self.buckets = store, key, schemas, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def touched(self, batch: DataFrame) -> list[int]:
        """The buckets that hold the keys of a batch."""
        return sorted(r[0] for r in batch.select(self._bucket()).distinct().collect())

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """A table as last updated, or only some of its buckets; empty before the first update."""
        versions = self.store.released()
        wanted = range(self.buckets) if buckets is None else buckets
        paths = [f"{self.store.table_dir(name)}/{versions[f'{name}/{b}']}/{BUCKET}={b}" for b in wanted if f"{name}/{b}" in versions]
        if not paths:
            return self.store.spark.createDataFrame([], self.schemas[name])
        return self.store.spark.read.schema(self.schemas[name]).parquet(*paths)

    def update(self, tables: dict[str, DataFrame], buckets: list[int]) -> None:
        """Replace the given buckets of the given tables by new rows, all at once. Each bucket must keep a row."""
        versions = {}
        for name, df in tables.items():
            rows = df.withColumn(BUCKET, self._bucket())
            version = self.store.stage(name, rows.repartition(BUCKET, F.pmod(F.xxhash64(self.key, F.lit(1)), F.lit(4))), partition_by=[BUCKET])
            versions |= {f"{name}/{b}": version for b in buckets}
        self.store.publish(versions)
