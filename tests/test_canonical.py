"""Every feed's postings in the canonical shape: one row per item, nothing lost."""

import pytest
from pyspark.sql import functions as F

from jobsieve.operators.canonical import CANONICAL
from jobsieve.plans import jobs_feeds as JF
from jobsieve.sources import feeds as FD
from jobsieve.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_one_row_per_item_of_every_feed(spark, folder):
    from conftest import data_root
    root = str(data_root() / folder)
    out = JF.canonical_postings_job(spark, root)
    assert out.columns == CANONICAL
    r = read_table(spark, root, "feed_responses")
    want = {
        "structured": FD.normalize_structured(r, columns=["title"]).count(),
        "board": FD.read_board(r, columns=["title"]).count(),
        "multiboard": FD.read_multiboard(r, columns=["title"]).count(),
        "jobs_serp": FD.read_jobs_serp(r, columns=["title"]).count(),
        "web_serp": FD.read_web_serp(r).count(),
    }
    got = {x.feed: x["count"] for x in out.groupBy("feed").count().collect()}
    assert {k: v for k, v in want.items() if v} == got
    assert out.select("seq").distinct().count() == out.count()
    bad = out.where(F.col("title").isNull() | F.col("apply_link").isNull()
                    | (F.col("feed") != "web_serp") & F.col("company").isNull())
    assert bad.count() == 0
    board = out.where(F.col("feed") == "board").select("schedule", "state").collect()
    assert all(x.schedule for x in board)
