"""Search reports on made-up postings."""

import random
from datetime import datetime

from jobsieve.plans.searches import search_plan, search_precision

POSTING = ("run_id string, search_term string, search_location string, fetched_at timestamp, title string, "
           "location string, posted_at string")


def test_precision_counts_each_miss(spark):
    now = datetime(2024, 3, 10, 12)
    rows = [
        ("r2", "Chef", "Bend, OR", now, "Sous CHEF", "bend, or, US", "2024-03-09T12:00:00Z"),
        ("r2", "Chef", "Bend, OR", now, "Cook", "Salem, OR", "2024-03-09T11:59:59Z"),
        ("r2", "Chef", "Bend, OR", now, "Chef", "Bend, OR", "yesterday"),
        ("lost", None, None, now, "Cook", "Salem, OR", "2024-03-07"),
        ("lost", None, "united states", now, "Cook", "Salem, OR", "2024-03-08"),
    ]
    log = spark.createDataFrame(
        [("r1", datetime(2024, 3, 9, 13), True), ("r2", datetime(2024, 3, 10, 12), False)],
        "run_id string, started_at timestamp, succeeded boolean")
    out = search_precision(spark.createDataFrame(rows, POSTING), log)
    assert sorted(map(tuple, out.collect())) == [
        ("", "United States", 1, 0, 0, 1, 0), ("", "united states", 1, 0, 0, 0, 1),
        ("Chef", "Bend, OR", 3, 1, 1, 1, 2)]
    assert search_precision(spark.createDataFrame([], POSTING), log).count() == 0


def greedy(found: dict[str, set]) -> list[tuple]:
    """The plan by repeated choice over plain sets."""
    seen, left, out = set(), dict(found), []
    everything = set().union(*found.values())
    while left:
        term = min(left, key=lambda t: (-len(left[t] - seen), t))
        added = len(left.pop(term) - seen)
        seen |= found[term]
        out.append((len(out) + 1, term, len(found[term]), added, len(seen), len(seen) / len(everything)))
    return out


def test_plan_equals_repeated_choice(spark):
    rng = random.Random(4)
    found = {f"t{i}": {rng.randrange(40) for _ in range(rng.randrange(1, 25))} for i in range(9)} | {"": {1}, "copy": {1, 2}}
    rows = [(term or None, rng.choice(["Chef %d", " CHEF %d\t"]) % job, "Inn") for term, jobs in found.items()
            for job in jobs for _ in range(rng.randrange(1, 3))]
    fields = "search_term string, title string, company string"
    assert [tuple(r) for r in search_plan(spark.createDataFrame(rows, fields)).orderBy("pos").collect()] == greedy(found)
    assert search_plan(spark.createDataFrame([], fields)).count() == 0
