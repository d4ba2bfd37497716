"""Reading input tables and publishing output tables.

Published tables are versioned folders: every write goes to a fresh
``<root>/<name>/v<time>-<id>`` folder, and a reader takes the newest folder
that Spark has committed (the one holding a ``_SUCCESS`` marker). A write
that fails part-way therefore leaves the previous version readable, and a
reader sees either the old or the new table, never a partial one. Old
versions stay in place for the owner of the storage to expire.

Tables that belong together are published together. They are written as staged
versions, which no reader sees, and a release then names the version of every
table. Writing that one small file switches all of them, and another release
can take them back.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
RELEASES = "_releases"


class NoEarlierRelease(RuntimeError):
    """There is no earlier state to which the published tables could go back."""


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def source_scan(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a raw table from a namespace folder: a published table, else a Parquet file."""
    store = TableStore(spark, namespace)
    if store.exists(name):
        return store.read(name)
    return read_table(spark, namespace, name)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


class _Fs:
    """Thin access to the Hadoop file system that Spark itself writes through."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p):
        return p.getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        jp = self._path(p)
        return bool(self._fs(jp).exists(jp))

    def list_names(self, p: str, folders: bool = True) -> list[str]:
        """Names of the folders, or else of the files, in a folder; none if it does not exist."""
        jp = self._path(p)
        fs = self._fs(jp)
        if not fs.exists(jp):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(jp) if s.isDirectory() == folders)

    def write_at_once(self, p: str, text: str) -> None:
        """Write a new file that readers see whole or not at all."""
        folder, _, name = p.rpartition("/")
        draft = f"{folder}/.{name}.draft"
        self.write_text(draft, text)
        source, target = self._path(draft), self._path(p)
        if not self._fs(source).rename(source, target):
            raise OSError(f"could not rename {draft} to {p}")

    def file_stamps(self, paths: list[str]) -> list[str]:
        """'path|length|modification time' of every file under ``paths`` (recursively)."""
        out = []
        for p in paths:
            jp = self._path(p)
            fs = self._fs(jp)
            it = fs.listFiles(jp, True)
            while it.hasNext():
                s = it.next()
                out.append(f"{s.getPath().toString()}|{s.getLen()}|{s.getModificationTime()}")
        return out

    def write_text(self, p: str, text: str) -> None:
        jp = self._path(p)
        out = self._fs(jp).create(jp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        jp = self._path(p)
        stream = self._fs(jp).open(jp)
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            while True:
                line = reader.readLine()
                if line is None:
                    break
                lines.append(line)
            return "\n".join(lines)
        finally:
            reader.close()


class TableStore:
    """A folder of versioned tables that are always replaced whole."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        base = self.table_dir(name)
        return [v for v in self._fs.list_names(base) if v.startswith("v") and self.is_complete(name, v)]

    def is_complete(self, name: str, version: str) -> bool:
        return self._fs.exists(f"{self.table_dir(name)}/{version}/{SUCCESS_MARKER}")

    def releases(self) -> list[str]:
        """Names of all releases, oldest first."""
        return [n for n in self._fs.list_names(f"{self.root}/{RELEASES}", folders=False) if n.startswith("r")]

    def release(self, name: str) -> dict:
        """A release: ``tables`` has the version of each table, ``before`` names the release that it replaced."""
        return json.loads(self._fs.read_text(f"{self.root}/{RELEASES}/{name}"))

    def current_version(self, name: str) -> str | None:
        """The version that readers see: the newest one written by itself, or the released one if that is newer."""
        own = self.versions(name)[-1:]
        newest = self.releases()[-1:]
        if newest and (not own or newest[0][1:21] > own[0][1:21]):
            return self.release(newest[0])["tables"].get(name) or next(iter(own), None)
        return next(iter(own), None)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def current_path(self, name: str) -> str:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no committed version of table {name!r} under {self.root}")
        return f"{self.table_dir(name)}/{version}"

    def stage(self, name: str, df: DataFrame, **options) -> str:
        """Write a version that only a release makes visible; returns its name."""
        path = self.new_version_path(name, "s")
        self._save(df, path, **options)
        return path.rsplit("/", 1)[-1]

    def read_version(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.table_dir(name)}/{version}")

    def publish(self, versions: dict[str, str]) -> None:
        """Switch all named tables to the given versions at once; tables released earlier stay in the release."""
        newest = next(iter(self.releases()[-1:]), None)
        known = self.release(newest)["tables"] if newest else {}
        own = {t: v for t in known if "/" not in t for v in self.versions(t)[-1:] if v[1:21] > newest[1:21]}
        self._write_release(known | own | versions, newest)

    def released(self) -> dict[str, str]:
        """The versions that the current release names."""
        return next((self.release(r)["tables"] for r in self.releases()[-1:]), {})

    def roll_back(self) -> list[str]:
        """Return all released tables to the release before the current one; returns their names.

        The current release is passed over from then on, so a second call goes back one further.
        Fails and changes nothing if there is no earlier release, or if one of its tables is gone.
        """
        newest = next(iter(self.releases()[-1:]), None)
        before = self.release(newest)["before"] if newest else None
        if before is None:
            raise NoEarlierRelease(f"no earlier release under {self.root}")
        earlier = self.release(before)
        if gone := [t for t, v in earlier["tables"].items() if not self.is_complete(t, v)]:
            raise NoEarlierRelease(f"tables of the earlier release no longer exist: {gone}")
        self._write_release(earlier["tables"], earlier["before"])
        return list(earlier["tables"])

    def history(self) -> list[str]:
        """The current release and those to which ``roll_back`` can return, newest first."""
        found = self.releases()[-1:]
        while found and (before := self.release(found[-1])["before"]):
            found.append(before)
        return found

    def replace_history(self, tables: dict[str, str], earlier: dict[str, dict[str, str]]) -> None:
        """Publish ``tables`` and make ``earlier`` all that ``roll_back`` can return to.

        ``earlier`` has new table versions by the release that they replace, newest first. They take
        that release's place in time, so readers never see them before a return.
        """
        before = None
        for replaced, versions in reversed(earlier.items()):
            before = self._write_release(versions, before, replaced[1:21])
        self._write_release(tables, before)

    def unused_paths(self) -> list[str]:
        """Folders of old table versions that neither readers nor ``roll_back`` can reach, for the storage's owner to delete."""
        kept = [self.release(r)["tables"] for r in self.history()]
        unused = []
        for name in (n for n in self._fs.list_names(self.root) if n[0] not in "._"):
            used = {self.current_version(name)} | {v for tables in kept for t, v in tables.items() if t.split("/")[0] == name}
            unused += [f"{self.table_dir(name)}/{v}" for v in self._fs.list_names(self.table_dir(name)) if v not in used]
        return unused

    def _write_release(self, tables: dict[str, str], before: str | None, at: str | None = None) -> str:
        name = f"r{at or f'{time.time_ns():020d}'}-{uuid.uuid4().hex[:8]}"
        self._fs.write_at_once(f"{self.root}/{RELEASES}/{name}", json.dumps({"tables": tables, "before": before}))
        return name

    def read(self, name: str, fmt: str = "parquet", **options) -> DataFrame:
        reader = self.spark.read.format(fmt).options(**options)
        return reader.load(self.current_path(name))

    def new_version_path(self, name: str, kind: str = "v") -> str:
        return f"{self.table_dir(name)}/{kind}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", max_records_per_file: int | None = None,
              partition_by: list[str] | None = None, **options) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return the table read back.

        The new version only becomes visible once Spark has committed every file.
        """
        path = self.new_version_path(name)
        self._save(df, path, fmt, max_records_per_file, partition_by, **options)
        return self.spark.read.format(fmt).options(**options).load(path) if fmt != "parquet" \
            else self.spark.read.parquet(path)

    def _save(self, df: DataFrame, path: str, fmt: str = "parquet", max_records_per_file: int | None = None,
              partition_by: list[str] | None = None, **options) -> None:
        if fmt == "parquet":  # lists spread over rows repeat long texts, which zstd stores in a fifth of snappy's space
            options = {"compression": "zstd"} | options
        w = df.write.format(fmt).mode("errorifexists").options(**options)
        if max_records_per_file:
            w = w.option("maxRecordsPerFile", int(max_records_per_file))
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
        if not self._fs.exists(f"{path}/{SUCCESS_MARKER}"):
            self._fs.write_text(f"{path}/{SUCCESS_MARKER}", "")


def replace_table(df: DataFrame, store: TableStore, name: str, chunk_rows: int = 500_000) -> DataFrame:
    """Bulk-load ``df`` as table ``name``, replacing the old table and its schema.

    Files hold at most ``chunk_rows`` rows each.
    """
    return store.write(name, df, max_records_per_file=chunk_rows)


def materialize_table(df: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Store a query result as table ``name`` (replacing the old one) and read it back."""
    return store.write(name, df)


def model_scan(store: TableStore, name: str) -> DataFrame:
    """Read an already built table."""
    return store.read(name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query without storing rows: a session view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
