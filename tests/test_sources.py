"""File sources and table publishing: CSV fidelity, ZIP members, seeds, inference, atomic replace."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from starmart.plans import models, refresh
from starmart.sources.tables import NoEarlierRelease, TableStore

# Made-up raw export rows exercising quoting, markers and date shapes.
CSV_TEXT = (
    'id,title,overview,release_date,budget,extra\n'
    '1,"Alpha, the ""first""","line one\nline two",2020-1-5,100,x\n'
    '2,NA,"ends with backslash\\",  2020-01-05  ,,y\n'
    '3,"NA",None,2020-02-30,0.5,z\n'
    '4," ",,"",1e3,\n'
)


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return path


def test_lookup_load_rejects_repeated_codes(spark):
    folder = tempfile.mkdtemp(prefix="seeds-")
    _write(os.path.join(folder, "languages.csv"), '"alpha2","English"\n"es","Spanish"\n"es","Other"\n')
    _write(os.path.join(folder, "countries.csv"), '"name","alpha_2"\n"X","XX"\n')
    _write(os.path.join(folder, "lang_to_countries.csv"), '"ID","country_name"\n"1","X"\n')
    with pytest.raises(Exception, match="repeats"):
        refresh.load_lookup_seeds(spark, folder, TableStore(spark, tempfile.mkdtemp(prefix="wh-")))


def test_extracts_keep_outer_blanks(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    mart = spark.createDataFrame([(1, " Released"), (2, "x  "), (3, " "), (4, ""), (5, None)], "id long, status string")
    refresh.export_reporting_extracts(spark, {"mart_movies": mart}, store)
    assert sorted(refresh.read_extract(spark, store, "mart_movies", mart.schema).collect()) == sorted(mart.collect())


def test_refresh_reuses_tables_of_the_same_inputs(spark):
    store, built = TableStore(spark, tempfile.mkdtemp(prefix="wh-")), []
    for inputs, rows in (("a", 3), ("b", 5), ("a", 3)):  # back to the first inputs
        run = refresh.Refresh(store, inputs)
        run.table("t", lambda rows=rows: built.append(rows) or spark.range(rows))
        run.publish()
        assert store.read("t").count() == rows
    assert built == [3, 5]


def test_releases_switch_all_tables_and_go_back(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    counts = lambda: [store.read(t).count() for t in ("a", "b")]

    def stage(*sizes):
        return {t: store.stage(t, spark.range(n)) for t, n in zip("ab", sizes, strict=True)}

    first = stage(1, 2)
    assert not store.exists("a")
    store.publish(first)
    with pytest.raises(NoEarlierRelease):
        store.roll_back()
    second, third = stage(3, 4), stage(5, 6)
    assert counts() == [1, 2]
    store.publish(second)
    store.publish(third)
    assert counts() == [5, 6]
    assert sorted(store.roll_back()) == ["a", "b"] and counts() == [3, 4]
    store.roll_back()
    assert counts() == [1, 2]
    with pytest.raises(NoEarlierRelease):
        store.roll_back()
    store.publish(third)
    store.write("a", spark.range(9))  # a table written by itself is newer than the release
    assert counts() == [9, 6]
    store.publish({"b": second["b"]})
    assert counts() == [9, 4]
    store.roll_back()
    assert counts()[1] == 6


@pytest.mark.parametrize("value", ["12d", "x", "1e3", "12.5", "0x1F", "99999999999999999999"])
def test_unreadable_ids_stop_the_load(spark, value):
    rows = spark.createDataFrame([("1", "a"), (value, "b")], "id string, title string")
    with pytest.raises(Exception, match="not a whole number"):
        refresh.type_raw_movies(rows).collect()


def test_replace_is_whole_and_failed_write_keeps_old_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    store.write("t", spark.range(5).withColumn("a", F.lit("x")))
    store.write("t", spark.range(3).withColumn("b", F.lit(1.0)))
    t = store.read("t")
    assert t.columns == ["id", "b"] and t.count() == 3
    bad = spark.range(10).withColumn("c", F.expr("assert_true(id < 5)"))
    with pytest.raises(Exception):
        store.write("t", bad)
    t = store.read("t")
    assert t.columns == ["id", "b"] and t.count() == 3


def test_extracts_round_trip(spark):
    schema = "id long, title string, day date, v double"
    # Made-up rows with commas, quotes, newlines, empty text and NULLs.
    df = spark.createDataFrame(
        [(1, 'a, "b"', None, 1.5), (2, "line\nbreak", None, None), (3, "", None, 1e20), (None, None, None, -0.25)],
        schema).withColumn("day", F.to_date(F.lit("2020-02-03")))
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    report = refresh.export_reporting_extracts(spark, {"m": df}, store)
    assert report.first()["rows"] == 4
    back = refresh.read_extract(spark, store, "m", df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_replace_table_writes_bounded_files(spark):
    import glob

    import pyarrow.parquet as pq

    from starmart.sources.tables import replace_table

    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    df = spark.range(1000).repartition(2)
    out = replace_table(df, store, "t", chunk_rows=120)
    assert out.count() == 1000
    path = store.current_path("t")
    if path.startswith("file:"):
        path = path[len("file:"):]
    counts = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{path}/*.parquet")]
    assert sum(counts) == 1000 and max(counts) <= 120 and len(counts) >= 9


def test_stored_tables_take_little_space_for_repeated_texts(spark, scratch):
    # Made-up texts, each on many rows in a row, as where a movie's lists are spread over rows.
    texts = spark.range(0, 2000, 1, 2).select(F.concat_ws(" ", *[F.sha2((F.col("id") * 40 + i).cast("string"), 512) for i in range(20)]).alias("text"))
    rows = texts.withColumn("part", F.explode(F.sequence(F.lit(1), F.lit(20))))
    stored = TableStore(spark, scratch).write("texts", rows)
    assert stored.count() == 40_000
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in stored.inputFiles())
    assert size < 2000 * 2600  # each text about once
