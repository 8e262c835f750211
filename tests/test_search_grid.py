"""The search grid: every term in every location on every page."""

from jobsieve.plans.jobs_feeds import search_grid


def test_grid_is_the_full_product_with_query_text(spark):
    terms = spark.createDataFrame([("Executive Chef",), ("Sous Chef",), (None,)], "t string")
    locs = spark.createDataFrame([("Austin, TX",), ("Denver, CO",)], "l string")
    rows = sorted((r.search_term or "", r.search_location, r.page, r.query)
                  for r in search_grid(terms, locs, pages=2).collect())
    assert len(rows) == 3 * 2 * 2
    assert ("Executive Chef", "Austin, TX", 2, "Executive Chef in Austin, TX") in rows
    assert ("", "Denver, CO", 1, "Denver, CO") in rows
    empty = spark.createDataFrame([], "l string")
    assert search_grid(terms, empty).count() == 0
