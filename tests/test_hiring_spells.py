"""Spells of postings against a plain loop over made-up sightings."""

import random
from datetime import UTC, datetime, timedelta

from jobsieve.plans.history import hiring_spells


def test_spells_equal_a_plain_loop(spark):
    rng = random.Random(6)
    start, day = datetime(2024, 1, 1, tzinfo=UTC), timedelta(days=1)
    rows = [(rng.choice([" Cook", "cook", "Chef"]), rng.choice(["Inn ", "INN", "Grill"]), rng.choice("abc"), start + day * rng.randrange(150)) for _ in range(70)]
    rows += [("Host", "Inn", "a", start), ("host", "inn", "b", start + 15 * day), ("Host", "Inn", "a", start + 30 * day + timedelta(microseconds=1))]
    left_out = [("No title", "Inn", "a", start), (None, "Inn", "a", start), ("Cook", " ", "a", start), ("Cook", "unknown company", "a", start)]
    now = start + 160 * day
    expected = []
    for key in sorted({(company.strip().lower(), title.strip().lower()) for title, company, *_ in rows}):
        spells = []
        for at, feed in sorted((at, feed) for title, company, feed, at in rows if (company.strip().lower(), title.strip().lower()) == key):
            if not spells or at - spells[-1][-1][0] > 15 * day:
                spells.append([])
            spells[-1].append((at, feed))
        for place, spell in enumerate(spells):
            gap = (spell[0][0] - spells[place - 1][-1][0]).days if place else None
            expected.append((*key, place + 1, spell[0][0], spell[-1][0], len(spell), len({feed for _, feed in spell}), gap, spell[-1][0] >= now - 15 * day))
    frame = spark.createDataFrame(rows + left_out, "title string, company string, feed string, fetched_at timestamp")
    found = hiring_spells(frame, spark.createDataFrame([(now,)], "at timestamp"))
    aware = lambda value: value.astimezone(UTC) if isinstance(value, datetime) else value
    assert sorted(tuple(map(aware, row)) for row in found.collect()) == expected
    assert [row[2] for row in expected if row[1] == "host"] == [1, 2]
