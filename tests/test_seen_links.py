"""The live memory of links equals a batch calculation after every run."""

import json
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from jobsieve.sources.tables import SCHEMAS
from jobsieve.streaming.links import decide_links, posting_links
from jobsieve.streaming.seen_links import remembered_postings, run_link_memory, seen_before

from landing import Landing

HORIZON = timedelta(days=15)


def _expected(postings):
    """Recent links by a plain loop over (seq, link, fetched_at) rows."""
    now = max(row.fetched_at for row in postings)
    recent = {}
    for row in postings:
        if row.link and row.fetched_at >= now - HORIZON:
            recent.setdefault(row.link, []).append((row.fetched_at, row.seq))
    return sorted((link, *max(seen), len(seen)) for link, seen in recent.items())


@pytest.fixture(scope="module")
def responses(spark):
    """Made-up responses over 90 days with often repeated, missing and untrimmed links."""
    rng = random.Random(2)
    start = datetime(2024, 2, 1, tzinfo=UTC)
    rows = []
    for seq in range(120):
        links = [rng.choice(["", None, " https://a.example/1 ", f"https://a.example/{rng.randrange(20)}"]) for _ in range(rng.randrange(6))]
        body = json.dumps({"data": [{"apply_url": link} for link in links]})
        at = start + timedelta(seconds=rng.randrange(90 * 86_400), microseconds=seq)
        rows.append(("run", seq, "structured", "chef", "x", 1, 100, 200, at, body))
    # Two sightings exactly one horizon before the latest posting, and just outside of it.
    last = start + timedelta(days=91)
    for seq, (at, link) in enumerate([(last, ""), (last - HORIZON, "edge"), (last - HORIZON - timedelta(microseconds=1), "out")], 200):
        rows.append(("run", seq, "structured", "chef", "x", 1, 100, 200, at, json.dumps({"data": [{"apply_url": link}]})))
    names = ["run_id", "response_seq", "feed", "search_term", "search_location", "page", "page_size", "status", "fetched_at", "body"]
    frame = spark.createDataFrame(rows + rows[::7], ", ".join(f"{name} {SCHEMAS['feed_responses'][name].dataType.simpleString()}" for name in names))
    return frame.select(SCHEMAS["feed_responses"].names).cache()


def _day(number):
    return F.lit(datetime(2024, 2, 1, tzinfo=UTC) + timedelta(days=number))


def test_memory_after_late_rows_and_restarts(spark, responses):
    at = F.col("fetched_at")
    # The middle lands first, then the oldest with a copy of some of it, then the rest.
    parts = [at.between(_day(30), _day(60)), at < _day(40), at > _day(60)]
    landing, read = Landing(), F.lit(False)
    for part in parts:
        landing.land(responses.where(part))
        read = read | part
        got = run_link_memory(spark, landing.folder, landing.work, max_files_per_trigger=1)
        postings = posting_links(responses.where(read)).collect()
        assert sorted(map(tuple, got.collect())) == _expected(postings)

        remembered = remembered_postings(spark, f"{landing.work}/checkpoint")
        now = max(row.fetched_at for row in postings)
        assert remembered.agg(F.min("fetched_at")).first()[0] > now - 2 * HORIZON - timedelta(days=1, seconds=2)


def test_late_postings_are_decided_from_memory(spark, responses):
    late = F.col("fetched_at").between(_day(77), _day(88)) & (F.col("response_seq") % 2 == 0)
    landing = Landing()
    landing.land(responses.where(~late))
    landing.land(responses.where(late))
    run_link_memory(spark, landing.folder, landing.work, max_files_per_trigger=1)
    remembered = remembered_postings(spark, f"{landing.work}/checkpoint")
    found = seen_before(posting_links(responses.where(late)).where("link <> ''"), remembered).select("seq", "seen").collect()
    expected = decide_links(posting_links(responses).where("link <> ''")).select("seq", (~F.col("kept")).alias("seen"))
    expected = dict(map(tuple, expected.collect()))
    assert {row.seen for row in found} == {True, False}
    assert all(row.seen == expected[row.seq] for row in found)
