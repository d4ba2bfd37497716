"""Refresh jobs: ingest, lookup load, the ten model tables, incremental and resumable runs.

A refresh writes all its tables beside the published ones, checks the star, and
then publishes them together (see :class:`Refresh`), so readers see either the
old tables or the new ones, and a failed check changes nothing. The merged
movie table is kept as an internal table (``merged_movies``): it feeds every
model, cuts the lineage back to the raw files, and lets an incremental run
rebuild only the movies whose records changed.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import MISSING_MARKERS
from starmart.operators.star import assert_unique, broadcast_if_small
from starmart.plans import models
from starmart.sources.files import SEED_SCHEMAS, null_markers, seed_load, zip_csv_scan
from starmart.sources.tables import TableStore

RAW_TABLE = "movies"
MERGED_TABLE = "merged_movies"
SEED_TABLES = ["languages", "countries", "lang_to_countries"]
MODEL_TABLES = [
    "stg_movies", "dim_movies", "dim_credits", "dim_genres", "dim_production_companies", "fct_movies_data",
    "mart_movies", "mart_genres", "mart_productions", "mart_actors",
]
PUBLISHED_TABLES = [RAW_TABLE, *SEED_TABLES, *MODEL_TABLES]
WHOLE_NUMBER = r"\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"
REPORT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


class IntegrityError(RuntimeError):
    """The published star schema has duplicate keys or unresolved fact keys."""


def type_raw_movies(text: DataFrame, markers=MISSING_MARKERS) -> DataFrame:
    """Raw text columns to the raw movie types: markers become NULL, id long, measures double.

    An id that is not a whole number raises an error, since a NULL or shortened id would merge its
    record with others. ``release_date`` stays text; raw columns missing from the input are NULL,
    and columns the models do not know are kept as text after them.
    """
    clean = null_markers(text, markers)
    cols = []
    for c in clean.columns:
        t = models.RAW_TYPES.get(c)
        value = F.col(c)
        if isinstance(t, T.LongType):  # whole numbers may be written as 12.0
            number = F.when(value.rlike(WHOLE_NUMBER), F.regexp_extract(value, WHOLE_NUMBER, 1).try_cast(t))
            unreadable = F.concat(F.lit(f"{c} is not a whole number: "), F.left(value, F.lit(100)))
            value = F.when(value.isNotNull() & number.isNull(), F.raise_error(unreadable).cast(t)).otherwise(number)
        elif t is not None and not isinstance(t, T.StringType):
            value = value.try_cast(t)
        cols.append(value.alias(c))
    typed = clean.select(*cols)
    known = [F.col(c) if c in clean.columns else F.lit(None).cast(models.RAW_TYPES[c]).alias(c)
             for c in models.RAW_COLUMNS]
    extra = [c for c in clean.columns if c not in models.RAW_TYPES]
    return typed.select(*known, *extra)


class Refresh:
    """The tables of one refresh: staged one by one, then published together.

    With ``key``, a digest of the inputs, finished tables are remembered: a refresh that was stopped
    and starts again on the same inputs reuses them and builds the rest.
    """

    def __init__(self, store: TableStore, key: str | None = None):
        self.store, self.key = store, key
        self.versions: dict[str, str] = {}

    def _marker(self, table: str) -> str:
        return f"{self.store.root}/_runs/{self.key}/{table}"

    def finished(self, table: str) -> bool:
        """Whether the table is staged already, by this run or an earlier one on the same inputs."""
        if table not in self.versions and self.key and self.store._fs.exists(self._marker(table)):
            version = self.store._fs.read_text(self._marker(table)).strip()
            if self.store.is_complete(table, version):
                self.versions[table] = version
        return table in self.versions

    def write(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Stage a table and return it read back."""
        self.versions[name] = self.store.stage(name, df, **options)
        if self.key:
            self.store._fs.write_text(self._marker(name), self.versions[name])
        return self.read(name)

    def table(self, name: str, build) -> DataFrame:
        """The staged table, built only if it is not finished."""
        return self.read(name) if self.finished(name) else self.write(name, build())

    def read(self, name: str) -> DataFrame:
        """A table as this refresh leaves it: the staged one, else the published one."""
        return self.store.read_version(name, self.versions[name]) if name in self.versions else self.store.read(name)

    def publish(self) -> None:
        self.store.publish(self.versions)


def ingest_movies_archive(spark: SparkSession, archives, into: TableStore | Refresh, member: str = "movies.csv",
                          chunk_rows: int = 500_000) -> DataFrame:
    """Read the movie CSV member of every archive and write it as the raw ``movies`` table."""
    return into.write(RAW_TABLE, type_raw_movies(zip_csv_scan(spark, archives, member)), max_records_per_file=chunk_rows)


def load_lookup_seeds(spark: SparkSession, seed_dir: str, into: TableStore | Refresh) -> dict[str, DataFrame]:
    """Load the three lookup CSVs, check that language codes are unique, write them."""
    seeds = seed_load(spark, seed_dir, SEED_SCHEMAS)
    assert_unique(seeds["languages"], "alpha2", "languages")
    return {name: into.write(name, seeds[name]) for name in SEED_TABLES}


def star_integrity_check(dim_movie: DataFrame, dim_credit: DataFrame, dim_genre: DataFrame,
                         dim_company: DataFrame, fact: DataFrame) -> DataFrame:
    """Eight checks: duplicate keys per dimension, unresolved non-NULL keys per fact column."""
    dims = {"movie_id": ("dim_movies", dim_movie), "credits_id": ("dim_credits", dim_credit), "genre_id": ("dim_genres", dim_genre),
            "production_company_id": ("dim_production_companies", dim_company)}

    # One pass over the fact: its keys are counted per distinct value before they are shuffled.
    pairs = F.array(*[F.struct(F.lit(key).alias("column"), F.col(key).alias("key")) for key in dims])
    used = fact.select(F.explode(pairs).alias("_p")).select("_p.*").where(F.col("key").isNotNull()) \
        .groupBy("column", "key").agg(F.count(F.lit(1)).alias("used"), F.lit(0).cast("long").alias("defined"))
    defined = [dim.select(F.lit(column).alias("column"), F.col(column).alias("key")).groupBy("column", "key")
               .agg(F.lit(0).cast("long").alias("used"), F.count(F.lit(1)).alias("defined")) for column, (_, dim) in dims.items()]
    keys = reduce(DataFrame.unionAll, defined, used).groupBy("column", "key").agg(F.sum("used").alias("used"), F.sum("defined").alias("defined"))
    found = keys.groupBy("column").agg(F.sum((F.col("defined") > 1).cast("long")).alias("repeated"),
                                       F.sum(F.when(F.col("defined") == 0, F.col("used")).otherwise(0)).alias("orphans"))
    checks = fact.sparkSession.createDataFrame(
        [(column, name if check == "duplicate_keys" else column, check) for check in ("duplicate_keys", "orphan_keys") for column, (name, _) in dims.items()],
        "column string, object string, check_name string")
    violations = F.when(F.col("check_name") == "duplicate_keys", F.col("repeated")).otherwise(F.col("orphans"))
    return checks.join(found, "column", "left").select("object", "check_name", F.coalesce(violations, F.lit(0)).cast("long").alias("violations"))


def _assert_integrity(report: DataFrame) -> None:
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        raise IntegrityError("star schema check failed: " + ", ".join(
            f"{r['object']} {r['check_name']}={r['violations']}" for r in bad))


def build_models(spark: SparkSession, store: TableStore, run: Refresh | None = None) -> list[str]:
    """Rebuild the ten model tables from the raw table and the language lookup, check them and publish them.

    Everything else that ``run`` has staged is published with them. If the check fails, nothing is.
    """
    run = run or Refresh(store)
    stage_models(run)
    run.publish()
    return list(MODEL_TABLES)


def stage_models(run: Refresh) -> None:
    """Build and check the ten model tables of a refresh without publishing them."""
    raw, langs = run.read(RAW_TABLE), run.read("languages")
    merged = run.table(MERGED_TABLE, lambda: models.merge_movie_records(raw))
    spread = models.fanout_partitions(merged)
    spread = spread if spread > merged.rdd.getNumPartitions() else None
    run.table("stg_movies", lambda: models.stg_movies(merged, spread))
    dim_movie = run.table("dim_movies", lambda: models.dim_movies(merged, langs))
    run.table("dim_credits", lambda: models.dim_credits(merged))
    run.table("dim_genres", lambda: models.dim_genres(merged))
    run.table("dim_production_companies", lambda: models.dim_production_companies(merged))
    run.table("fct_movies_data", lambda: models.fct_movies_data(merged, spread))
    run.table("mart_movies", lambda: models.mart_movies(dim_movie))
    run.table("mart_genres", lambda: models.mart_genres(merged, langs))
    run.table("mart_productions", lambda: models.mart_productions(merged, langs))
    run.table("mart_actors", lambda: models.mart_actors(merged, langs))
    _check(run)


def _check(run: Refresh) -> None:
    _assert_integrity(star_integrity_check(*(run.read(t) for t in ("dim_movies", "dim_credits", "dim_genres", "dim_production_companies", "fct_movies_data"))))


def table_report(spark: SparkSession, store: TableStore, tables: list[str]) -> DataFrame:
    """One row per published table with its row count."""
    counts = [(t, store.read(t).count()) for t in tables]
    return spark.createDataFrame(counts, REPORT_SCHEMA)


def input_fingerprint(store: TableStore, paths) -> str:
    """Digest of the input files' names, sizes and modification times."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    h = hashlib.sha256()
    for line in sorted(store._fs.file_stamps(paths)):
        h.update(line.encode("utf-8"))
    return h.hexdigest()[:32]


def full_refresh(spark: SparkSession, archives, seed_dir: str, target: str, resume: bool = True) -> DataFrame:
    """Daily refresh: ingest archives, load lookups, rebuild the ten models, report fourteen tables.

    Any failure raises and stops the run, and all published tables stay as they were. With
    ``resume``, a run restarted on the same input files reuses the tables a stopped run had
    finished and rebuilds the rest, ending with the same tables as an uninterrupted run.
    """
    store = TableStore(spark, target)
    key = input_fingerprint(store, [archives, seed_dir] if isinstance(archives, str) else [*archives, seed_dir]) \
        if resume else None
    run = Refresh(store, key)
    if not run.finished(RAW_TABLE):
        ingest_movies_archive(spark, archives, run)
    if not all([run.finished(t) for t in SEED_TABLES]):
        load_lookup_seeds(spark, seed_dir, run)
    build_models(spark, store, run)
    return table_report(spark, store, PUBLISHED_TABLES)


def roll_back_refresh(spark: SparkSession, target: str) -> DataFrame:
    """Take back the last refresh: all fourteen tables become those of the refresh before it.

    Returns each table's row count after the return. Without an earlier refresh it raises
    :class:`NoEarlierRelease` and changes nothing. A later refresh publishes its own load again.
    """
    store = TableStore(spark, target)
    store.roll_back()
    return table_report(spark, store, PUBLISHED_TABLES)


def transform_models_refresh(spark: SparkSession, seed_dir: str, target: str) -> DataFrame:
    """From an already published raw table: load the lookups and rebuild the ten models.

    The raw table is read, never changed. Reports the thirteen written tables.
    """
    store = TableStore(spark, target)
    if not store.exists(RAW_TABLE):
        raise FileNotFoundError(f"no raw table {RAW_TABLE!r} under {target}")
    run = Refresh(store)
    load_lookup_seeds(spark, seed_dir, run)
    build_models(spark, store, run)
    return table_report(spark, store, [*SEED_TABLES, *MODEL_TABLES])


def _record_fingerprints(raw: DataFrame) -> DataFrame:
    """Per id: record count and an order-independent digest of its records (a multiset hash)."""
    cols = [c for c in models.RAW_COLUMNS if c in raw.columns]
    h1 = F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(7), *[F.col(c) for c in cols]).cast("decimal(38,0)")
    return raw.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))


def changed_ids(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Ids (NULL included) whose multiset of raw records differs between two loads."""
    o = _record_fingerprints(old_raw).alias("o")
    n = _record_fingerprints(new_raw).alias("n")
    j = o.join(n, F.col("o.id").eqNullSafe(F.col("n.id")), "full_outer")
    same = (F.col("o.n").eqNullSafe(F.col("n.n")) & F.col("o.h1").eqNullSafe(F.col("n.h1"))
            & F.col("o.h2").eqNullSafe(F.col("n.h2")))
    return j.where(~same).select(F.coalesce(F.col("o.id"), F.col("n.id")).alias("id"))


def _drop_ids(df: DataFrame, ids: DataFrame, col: str = "id") -> DataFrame:
    return df.join(ids.select(F.col("id").alias("_aff")), F.col(col).eqNullSafe(F.col("_aff")), "left_anti")


def _keep_ids(df: DataFrame, ids: DataFrame, col: str = "id") -> DataFrame:
    return df.join(ids.select(F.col("id").alias("_aff")), F.col(col).eqNullSafe(F.col("_aff")), "left_semi")


def relabelled_ids(merged: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids (NULL included) of the movies whose language label differs between two lookups."""
    codes = old.select("alpha2", F.col("English").alias("_old")).join(new.select("alpha2", F.col("English").alias("_new")), "alpha2", "full_outer") \
        .where(~F.col("_old").eqNullSafe(F.col("_new"))).select(F.col("alpha2").alias("original_language"))
    return merged.join(broadcast_if_small(codes), "original_language", "left_semi").select("id")


def _swap_labelled(run: Refresh, affected: DataFrame, fresh: DataFrame, langs: DataFrame) -> dict[str, DataFrame]:
    """Stage the tables that hold language labels with new rows for the affected movies; returns those rows."""
    dim_movie = models.dim_movies(fresh, langs)
    new = {"dim_movies": dim_movie, "mart_movies": models.mart_movies(dim_movie), "mart_genres": models.mart_genres(fresh, langs),
           "mart_productions": models.mart_productions(fresh, langs), "mart_actors": models.mart_actors(fresh, langs)}
    for name, rows in new.items():
        run.write(name, _drop_ids(run.store.read(name), affected).unionByName(rows))
    return new


def incremental_refresh(spark: SparkSession, store: TableStore, new_raw: DataFrame, languages: DataFrame | None = None) -> DataFrame:
    """Bring the ten model tables from the previous load to ``new_raw``, touching only changed movies.

    Ids whose records changed (added, removed or edited) are found by comparing per-id record digests
    of the two loads; with a new lookup ``languages``, movies whose label changed are added. Only they
    are merged again, and id-keyed tables swap just their rows. Token dimensions are recomputed from
    the updated merged table, so tokens no movie uses any more disappear. The result equals a full
    rebuild. All tables are checked and published together; a refresh that stopped can be run again.
    """
    run = Refresh(store)
    affected, langs = changed_ids(store.read(RAW_TABLE), new_raw), store.read("languages")
    if languages is not None:
        assert_unique(languages, "alpha2", "languages")
        affected = affected.unionAll(relabelled_ids(store.read(MERGED_TABLE), langs, languages)).distinct()
        langs = run.write("languages", languages)
    affected = affected.checkpoint()
    merged = run.write(MERGED_TABLE, _drop_ids(store.read(MERGED_TABLE), affected).unionByName(
        models.merge_movie_records(_keep_ids(new_raw, affected))))
    fresh = _keep_ids(merged, affected)

    kept_keys = _drop_ids(store.read("dim_movies"), affected).select("movie_id").distinct()
    old_fact = store.read("fct_movies_data")
    kept_fact = old_fact.join(kept_keys, "movie_id", "left_semi").select(*old_fact.columns)
    if affected.where(F.col("id").isNull()).isEmpty():
        kept_fact = kept_fact.unionByName(old_fact.where(F.col("movie_id").isNull()))
    run.write("fct_movies_data", kept_fact.unionByName(models.fct_movies_data(fresh)))
    run.write("stg_movies", _drop_ids(store.read("stg_movies"), affected).unionByName(models.stg_movies(fresh)))
    run.write("dim_credits", models.dim_credits(merged))
    run.write("dim_genres", models.dim_genres(merged))
    run.write("dim_production_companies", models.dim_production_companies(merged))
    _swap_labelled(run, affected, fresh, langs)
    run.write(RAW_TABLE, new_raw, max_records_per_file=500_000)
    _check(run)
    run.publish()
    return table_report(spark, store, MODEL_TABLES)


def apply_lookup_changes(spark: SparkSession, store: TableStore, languages: DataFrame) -> DataFrame:
    """Bring a corrected language lookup into the published star without a new movie load.

    Only the rows of movies whose label changed are rebuilt, in the tables that hold labels. Reports
    ``row_count`` and ``changed_rows`` (rows that the table did not hold before) of the ten model
    tables. A repeated code raises an error before any table changes; the same lookup changes nothing.
    """
    assert_unique(languages, "alpha2", "languages")
    merged = store.read(MERGED_TABLE)
    affected = relabelled_ids(merged, store.read("languages"), languages).checkpoint()
    before = {name: store.read(name) for name in MODEL_TABLES}
    run, changed = Refresh(store), {}
    langs = run.write("languages", languages)
    if not affected.isEmpty():
        for name, rows in _swap_labelled(run, affected, _keep_ids(merged, affected), langs).items():
            changed[name] = rows.exceptAll(_keep_ids(before[name], affected)).count()
    run.publish()
    return spark.createDataFrame([(t, store.read(t).count(), changed.get(t, 0)) for t in MODEL_TABLES], "table_name string, row_count long, changed_rows long")


# Reporting extracts.

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
MARTS = ["mart_movies", "mart_genres", "mart_productions", "mart_actors"]


def export_reporting_extracts(spark: SparkSession, marts: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write each mart as a headed CSV folder (a new version replacing the old) and report rows written."""
    counts = []
    for name, df in marts.items():
        written = store.write(name, df, fmt="csv", **CSV_OPTIONS)
        del written
        counts.append((name, read_extract(spark, store, name, df.schema).count()))
    return spark.createDataFrame(counts, T.StructType([T.StructField("mart", T.StringType()),
                                                       T.StructField("rows", T.LongType())]))


def read_extract(spark: SparkSession, store: TableStore, name: str, schema: T.StructType) -> DataFrame:
    """Read a CSV extract back with the rules it was written with.

    An empty unquoted field is NULL and a quoted empty field is the empty string.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').option("nullValue", None).option("emptyValue", "").option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").csv(store.current_path(name)))
