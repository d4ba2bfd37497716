"""Physical plans of the models: shuffles, joins, Python evaluation and pruned scans."""

import contextlib
import io
import os
import re

import pytest

from starmart.plans import jobs, models
from tests.conftest import data_root


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def shuffles(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange\n", text, flags=re.M))


@pytest.fixture(scope="module")
def inputs(spark):
    spark.catalog.clearCache()
    base = os.path.join(data_root(), "sf0.01")
    return jobs.merged(spark, base), jobs.languages(spark, base)


def test_staging_and_fact_need_only_the_merge_shuffle(inputs):
    merged, _ = inputs
    for df in (models.stg_movies(merged), models.fct_movies_data(merged)):
        text = plan(df)
        assert "Join" not in text
        assert shuffles(text) == 1


@pytest.mark.parametrize("name", ["mart_genres", "mart_productions", "mart_actors"])
def test_list_marts_shuffle_once(inputs, name):
    merged, langs = inputs
    text = plan(getattr(models, name)(merged, langs))
    assert shuffles(text) == 1
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_models_stay_in_the_jvm(inputs):
    merged, langs = inputs
    for df in (models.dim_movies(merged, langs), models.mart_actors(merged, langs), models.stg_movies(merged),
               models.dim_credits(merged), models.fct_movies_data(merged)):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text


def test_scans_read_only_needed_columns(inputs):
    merged, langs = inputs
    text = plan(models.mart_actors(merged, langs))
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "poster_path" not in read and "overview" not in read and "keywords" not in read
    text = plan(models.dim_genres(merged))
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(c.split(":")[0] for c in read.split(",")) == {"id", "genres", "release_date"}


def test_fanout_partitions_spread_the_product(inputs):
    merged, _ = inputs
    n = models.stg_movies(merged).count()
    parts = models.fanout_partitions(merged, rows_per_partition=max(1, n // 10))
    assert 10 <= parts <= 11
    spread = models.stg_movies(merged, parts)
    assert spread.rdd.getNumPartitions() == parts
    assert spread.count() == n
