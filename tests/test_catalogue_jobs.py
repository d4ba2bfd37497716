"""Website documents, load comparison, erasure and films of the second supplier against plain versions, on made-up movies."""

import datetime as dt
import glob
import json
import random

import pytest

from starmart.plans import catalogue, drift
from starmart.plans.models import RAW_SCHEMA
from starmart.sources.tables import TableStore
from tests.test_partners import movies

PARTNER = "partner_id long, title string, release_year long, overview string, budget double, revenue double, runtime double"
LINK = "partner_id long, id long"


def test_documents_keep_listed_order_and_survive_writing(spark, scratch):
    merged = movies(spark, [
        {"id": 1, "title": 'A "quoted"\nname', "genres": "b-a--b", "original_language": "en", "recommendations": "3-2-03-1-x-9-2"},
        {"id": 2, "title": None, "credits": " Zoë -zoë", "keywords": ""},
        {"id": 3, "title": "", "original_language": "xx", "production_companies": "-", "recommendations": "99999999999999999999-1"},
        {"id": None, "title": "lost", "recommendations": "1"}])
    languages = spark.createDataFrame([("en", "English")], "alpha2 string, English string")
    store = TableStore(spark, scratch)
    found = {r["id"]: r.asDict(recursive=True) for r in catalogue.write_documents(catalogue.movie_documents(merged, languages), store).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1] == {"id": 1, "title": 'A "quoted"\nname', "language": "English", "release_date": dt.date(2001, 2, 3), "genres": ["b", "a"],
                        "companies": [], "credits": [], "keywords": [], "recommended": [{"id": 3, "title": ""}, {"id": 2, "title": None}]}
    assert found[2]["credits"] == [" Zoë ", "zoë"] and found[2]["recommended"] == [] and found[2]["title"] is None
    assert found[3]["companies"] == [] and [o["id"] for o in found[3]["recommended"]] == [1]
    lines = [line for p in glob.glob(f"{store.current_path('movie_documents')}/*.json") for line in open(p, encoding="utf-8")]
    assert sorted(json.loads(line)["id"] for line in lines) == [1, 2, 3]


def test_load_comparison_equals_a_plain_count(spark):
    draw = random.Random(5)

    def load(n, top):
        return [(draw.choice([None, 2**60 + draw.randrange(top)]), draw.choice([None, "", "a", "A", str(draw.randrange(top))]), draw.choice([None, -0.0, 0.0, draw.gauss(0, top)]), None) for _ in range(n)]

    def share(part, whole):
        return pytest.approx(part / whole) if whole else None

    schema = "id long, name string, size double, nothing double"
    for before, after in ((load(300, 9), load(200, 30)), ([], load(20, 3)), (load(20, 3), []), ([], [])):
        frames = [spark.createDataFrame(x, schema).repartition(5) for x in (before, after)]
        found = {r["column_name"]: tuple(r)[1:] for r in drift.load_drift_report(*frames).collect()}
        assert set(found) == {"id", "name", "size", "nothing"}
        for place, column in enumerate(("id", "name", "size", "nothing")):
            old, new = [[r[place] for r in x if r[place] is not None] for x in (before, after)]
            gap = None
            if old and new and column != "name":
                gap = pytest.approx(max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in {*old, *new}))
            assert found[column] == (share(len(before) - len(old), len(before)), share(len(after) - len(new), len(after)), share(sum(v not in set(old) for v in new), len(new)), gap)
