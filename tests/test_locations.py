"""Known-city matching against a brute-force scan of every city name."""

import re

from pyspark.sql import functions as F

from jobsieve.plans.curate import city_table, first_words, leftmost_city, with_location

CITIES = ["new york", "york", "st. louis", "san jose", "san", "winston-salem", "coeur d'alene",
          "austin", "cañon city", "montréal"]

# A letter, then letters, dots, apostrophes or hyphens.
CITY_WORD = r"[^\W\d_](?:[^\W\d_]|[.'’-])*"


def brute_force(text, cities):
    """Leftmost city made of whole words, the longest at that word."""
    words = [m.group(0) for m in re.finditer(CITY_WORD, text)]
    for i in range(len(words)):
        for n in range(len(words) - i, 0, -1):
            gram = " ".join(words[i:i + n])
            for cand in (gram, gram[:-1] if gram.endswith(".") else gram):
                if cand in cities:
                    return cand
    return None


def test_leftmost_city_matches_brute_force(spark):
    stored = spark.createDataFrame([(f"{c.title()}, XX",) for c in CITIES] + [(None,), ("",)],
                                   "location string")
    texts = [
        "chef wanted in new york city",
        "york and new york both appear",
        "move to st. louis, mo or san jose",
        "san francisco is not listed, san is",
        "",
        None,
        "no place here",
        "winston-salem and coeur d'alene",
        "newyork is one word; austin.",
        "work in austin. apply in san jose.",
        "  AUSTIN  upper case text is lowered first",
        "cook for CAÑON CITY, then austin",
        "a montréal-style bagel shop; montréal.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "seq long, text string")
    cities = city_table(stored)
    got = {r.seq: r.city for r in leftmost_city(rows, "seq", F.lower("text"), cities).collect()}
    names = {r.city for r in cities.collect()}
    for seq, text in enumerate(texts):
        assert got.get(seq) == brute_force((text or "").lower(), names), text


def test_accented_places_are_inferred(spark):
    cities = city_table(spark.createDataFrame([("Cañon City, CO",), ("Austin, TX",)], "location string"))
    # Made-up search results.
    snippets = {"Cook wanted, Cañon City": "cañon city", "A job in Cañon City, CO.": "cañon city, co",
                "Work at Española, NM": "española, nm", "No place": "Denver, CO"}
    rows = spark.createDataFrame([(i, "Chef", text, "Denver, CO") for i, text in enumerate(snippets)],
                                 "seq long, title string, snippet string, search_location string")
    found = {row.seq: row.location for row in with_location(rows, "seq", cities).collect()}
    assert [found[i] for i in range(len(snippets))] == list(snippets.values())


def test_only_first_words_of_cities_make_candidates(spark):
    cities = city_table(spark.createDataFrame([(f"{city}, XX",) for city in CITIES], "location string"))
    words = ["new", "york", "St.", "austin.", "san", "louis", "cook", "city"]
    marked = spark.createDataFrame([(word.lower(),) for word in words], "word string").select(
        "word", F.getbit(F.get(first_words(cities), F.floor(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) / 64).cast("int")),
                         (F.pmod(F.xxhash64("word"), F.lit(1 << 20)) % 64).cast("int")).alias("bit"))
    assert [row.bit for row in marked.collect()] == [1, 1, 1, 1, 1, 0, 0, 0]
