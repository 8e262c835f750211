"""Exclusions as of a posting's arrival, whatever the list's length and the machine's time zone."""

import os
import time
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from jobsieve.sources.tables import read_table
from jobsieve.streaming.screening import active_spans, run_screen_stream, screen_as_of

from landing import Landing

NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)


@pytest.fixture
def los_angeles():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/Los_Angeles"
    time.tzset()
    yield
    os.environ.pop("TZ")
    if before is not None:
        os.environ["TZ"] = before
    time.tzset()


@pytest.mark.parametrize("others", [0, 2000])
def test_list_as_it_stood(spark, los_angeles, others):
    hour = timedelta(hours=1)
    exclusions = spark.createDataFrame(
        [("1", " Blue Door ", None, True, NOON), ("2", "Inn", "Group", None, NOON), ("3", "Door", None, True, NOON + 5 * hour),
         ("4", "", None, True, NOON), *((f"x{i}", f"Employer {i:05d}", None, True, NOON) for i in range(others))],
        "id string, company_name string, parent_company string, is_active boolean, created_at timestamp")
    changes = spark.createDataFrame(
        [("c2", "blue door", None, False, NOON + 2 * hour), ("c1", "BLUE DOOR", "", True, NOON + 2 * hour),
         ("c3", "blue door", None, True, NOON + 4 * hour), ("c4", "inn", "group", True, NOON - hour),
         ("c5", "blue door", None, None, NOON + 5 * hour), ("c6", "inn", None, False, NOON + hour)],
        "change_id string, company_name string, parent_company string, is_active boolean, changed_at timestamp")
    cases = [("The Blue Door", -hour, None), ("The Blue Door", 0 * hour, "blue door"), ("the blue door", 2 * hour, None),
             ("Blue Door Inn", 3 * hour, "inn"), ("Blue Door", 4 * hour, "blue door"), ("Blue Door", 5 * hour, "door"),
             ("Blue", 5 * hour, None), (None, hour, None), ("Inn", -hour, None)]
    postings = spark.createDataFrame([(i, company, NOON + at) for i, (company, at, _) in enumerate(cases)],
                                     "seq long, company string, fetched_at timestamp")
    found = screen_as_of(postings, active_spans(exclusions, changes)).orderBy("seq").collect()
    assert [(row.matched, row.excluded) for row in found] == [(name, name is not None) for *_, name in cases]


def test_each_batch_writes_its_own_rows(spark, sf001):
    responses = read_table(spark, sf001, "feed_responses").where("feed = 'structured'")
    landing = Landing()
    landing.land(responses.where("response_seq % 2 = 0"))
    first = run_screen_stream(spark, landing.folder, sf001, landing.work).count()
    landing.land(responses.where("response_seq % 2 = 1 or response_seq % 5 = 0"))
    both = run_screen_stream(spark, landing.folder, sf001, landing.work)
    written = spark.read.parquet(f"{landing.work}/result").groupBy("batch").count().orderBy("batch").collect()
    again = responses.where("response_seq % 2 = 0 and response_seq % 5 = 0").select("response_seq").distinct()
    copies = both.join(again, F.floor(F.col("seq") / 100_000) == F.col("response_seq")).count()
    assert written[0]["count"] == first
    assert written[1]["count"] == both.count() - first + copies
