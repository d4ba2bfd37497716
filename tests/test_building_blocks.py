"""Single operators: their values on small made-up rows, and the jobs that apply them to the movie tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starmart.operators import reshape
from starmart.plans import feed, jobs, operator_jobs
from starmart.sources import tables
from tests.test_plans import plan


@pytest.fixture(scope="module")
def small(spark):
    rows = [(1, "a", ["x", "y", "x"]), (2, None, []), (None, "c", None), (1, "a", ["x", "y", "x"])]
    return spark.createDataFrame(rows, "id long, name string, tokens array<string>")


def values(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_project_picks_and_orders(small):
    out = reshape.project(small, ["name", (F.col("id") * 2).alias("twice")])
    assert out.columns == ["name", "twice"]
    assert values(out) == sorted([("a", 2), (None, 4), ("c", None), ("a", 2)], key=repr)


def test_rename_keeps_order_and_values(small):
    out = reshape.rename(small.select("id", "name"), {"name": "title", "absent": "other"})
    assert out.columns == ["id", "title"]
    assert values(out) == values(small.select("id", "name"))


def test_star_extend_adds_after_all_columns(small):
    out = reshape.star_extend(small.select("id", "name"), F.length("name").alias("n"))
    assert out.columns == ["id", "name", "n"]
    assert values(out) == sorted([(1, "a", 1), (2, None, None), (None, "c", 1), (1, "a", 1)], key=repr)


def test_filter_not_null_keeps_repeats(small):
    assert values(reshape.filter_not_null(small, "name").select("id", "name")) == sorted([(1, "a"), (None, "c"), (1, "a")], key=repr)


def test_unnest_gives_a_row_for_each_element(small):
    tokens = small.select("id", "tokens").distinct()
    assert values(reshape.unnest(tokens, "tokens", "token", keep=False)) == [(1, "x"), (1, "x"), (1, "y")]
    assert values(reshape.unnest(tokens, "tokens", "token", outer=True, keep=False)) == \
        sorted([(1, "x"), (1, "x"), (1, "y"), (2, None), (None, None)], key=repr)


def test_source_scan_prefers_a_published_table(spark, small, scratch):
    small.write.parquet(f"{scratch}/things.parquet")
    assert values(tables.source_scan(spark, scratch, "things")) == values(small)
    tables.TableStore(spark, scratch).write("things", small.where("id = 2"))
    assert values(tables.source_scan(spark, scratch, "things")) == [(2, None, [])]


def test_a_view_stores_no_rows(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/numbers")
    view = tables.materialize_view(spark.read.parquet(f"{scratch}/numbers").where("id > 0"), "numbers_view")
    assert values(view) == values(spark.table("numbers_view")) == [(1,), (2,)]
    assert f"{scratch}/numbers" in plan(view)


def test_known_revenue(spark, sf0001):
    rows = operator_jobs.case_when(spark, sf0001).collect()
    known = [r for r in rows if r["revenue"] is not None and r["revenue"] != 0]
    assert 0 < len(known) < len(rows)
    for row in rows:
        assert row["known_revenue"] == (row["revenue"] if row in known else None)
        assert row["revenue"] is None or not math.isnan(row["revenue"])


def test_tokens_and_movies_come_back_from_the_spread_out_table(spark, sf0001):
    staged = jobs.stg_movies(spark, sf0001)
    assert values(operator_jobs.distinct_values(spark, sf0001)) == values(staged.select("credits_row").distinct())
    assert values(operator_jobs.surrogate_key(spark, sf0001).select("genres_row")) == values(staged.select("genres_row").distinct())
    assert values(operator_jobs.regrain(spark, sf0001)) == values(jobs.merged(spark, sf0001))


def test_two_branches_read_one_stored_merge(spark, sf0001):
    out = operator_jobs.shared_subquery(spark, sf0001)
    assert "Scan parquet" not in plan(out)
    sizes = {r["id"]: len(set(r["credits"].split("-"))) for r in jobs.merged(spark, sf0001).collect() if r["credits"]}
    found = {r["id"]: r["n_credits"] for r in out.collect()}
    assert len(found) == jobs.merged(spark, sf0001).count()
    assert {i: n for i, n in found.items() if i in sizes} == sizes


def test_chart_carries_popularity_over_days_without_an_export(spark):
    day, at = (lambda d: dt.date(2024, 2, d)), dt.datetime(2024, 3, 1)
    rows = [(1, day(27), at, 5.0), (2, day(27), at, 9.0), (3, day(27), at, 1.0), (1, day(29), at, 9.5), (3, day(28), at, float("nan")), (2, day(29), at, None)]
    chart = feed.daily_popularity_chart(spark.createDataFrame(rows, "id long, export_day date, loaded_at timestamp, popularity double"), places=2)
    assert values(chart) == sorted([
        (day(27), 1, 2, 9.0, None, 1), (day(27), 2, 1, 5.0, None, 1), (day(28), 1, 2, 9.0, 1, 2), (day(28), 2, 1, 5.0, 2, 2),
        (day(29), 1, 1, 9.5, 2, 3), (day(29), 2, 2, 9.0, 1, 3)], key=repr)
    assert feed.daily_popularity_chart(chart.limit(0).selectExpr("id", "day as export_day", "now() as loaded_at", "popularity")).count() == 0


def test_chart_ranks_only_rows_that_can_reach_it(spark):
    # Made-up feed: 40 movies exported once on the first day, and ten of them with high figures each day after.
    start, seen = dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(i, start, seen, float(i % 7)) for i in range(40)] \
        + [(i, start + dt.timedelta(d), seen, float(20 + (i * d) % 5)) for d in range(1, 20) for i in range(10)]
    chart = feed.daily_popularity_chart(spark.createDataFrame(rows, "id long, export_day date, loaded_at timestamp, popularity double"), places=3)
    for d in range(20):
        now = {i: p for i, day, _, p in rows if day <= start + dt.timedelta(d)}
        best = sorted(now.items(), key=lambda x: (-x[1], x[0]))[:3]
        assert [(r["id"], r["popularity"]) for r in chart.where(F.col("day") == start + dt.timedelta(d)).orderBy("rank").collect()] == best
    plan = chart._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("WindowGroupLimit") < plan.index("_least") < plan.index("Generate explode(sequence")
