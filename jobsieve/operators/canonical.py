"""Every feed's postings in one canonical shape.

Each feed names its fields differently; these functions map one feed's items
onto the same columns, with that feed's defaults, so postings of all feeds
can be screened, de-duplicated, reported on and stored alike. Every function
is a projection over one feed reader (one parse of that feed's bodies, no
shuffle beyond the reader's copy removal); web results also join the known
city table for their location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions import derive as DV
from jobsieve.functions import salary as SAL
from jobsieve.functions.text import domain_of, first_filled, strip_ws
from jobsieve.sources import feeds as FD

CANONICAL = ["feed", "run_id", "seq", "search_term", "search_location", "fetched_at", "title",
             "company", "location", "state", "apply_link", "company_website", "company_domain",
             "salary", "salary_min", "salary_max", "salary_period", "description", "job_id",
             "posted_at", "schedule", "source"]

_PAGE = ["feed", "run_id", "seq", "search_term", "search_location", "fetched_at"]

# Pay period words of the board feed's salaryType, as the canonical period.
BOARD_PERIODS = {"yearly": "year", "hourly": "hour", "monthly": "month", "weekly": "week",
                 "daily": "day"}


def _nulls(cols: dict[str, Column]) -> list[Column]:
    types = {"salary_min": "double", "salary_max": "double", "fetched_at": "timestamp",
             "seq": "bigint"}
    return [(cols[c] if c in cols else F.lit(None)).cast(types.get(c, "string")).alias(c)
            for c in CANONICAL]


def normalize_structured(responses: DataFrame) -> DataFrame:
    p = FD.normalize_structured(responses)
    return p.select(*_nulls({
        **{c: F.col(c) for c in _PAGE},
        "title": F.col("title"), "company": F.col("company"), "location": F.col("location"),
        "apply_link": strip_ws("apply_link"), "company_website": F.col("company_website"),
        "company_domain": F.coalesce(domain_of("company_website"), F.lit("")),
        "salary": F.col("salary"), "salary_min": F.col("salary_min"),
        "salary_max": F.col("salary_max"), "salary_period": F.col("salary_period"),
        "description": F.col("description"), "job_id": F.col("job_id"),
        "posted_at": F.col("posted_at"), "schedule": F.col("schedule"),
        "source": F.lit("structured")}))


def normalize_board(responses: DataFrame) -> DataFrame:
    """Board postings: location and pay flattened, the state taken from the
    short address, job types joined (default 'Full-time')."""
    b = FD.read_board(responses)
    website = first_filled(F.col("company_url"),
                           F.try_variant_get(F.col("links_doc"), "$.corporateWebsite", "string"))
    kind = F.lower(F.col("salary_type"))
    period = F.lit(None).cast("string")
    for word, p in BOARD_PERIODS.items():
        period = F.when(kind == word, F.lit(p)).otherwise(period)
    types = F.array_join(F.coalesce(F.col("job_types"), F.array().cast("array<string>")), ", ")
    return b.select(*_nulls({
        **{c: F.col(c) for c in _PAGE},
        "title": first_filled("title", default="No title"),
        "company": first_filled("company", default="Company not specified"),
        "location": first_filled("address_short", "full_address", "city",
                                 default="Location not specified"),
        "state": F.nullif(strip_ws(F.split_part(F.col("address_short"), F.lit(","), F.lit(2))),
                          F.lit("")),
        "apply_link": F.coalesce(strip_ws(first_filled("job_url", "apply_url")), F.lit("")),
        "company_website": F.coalesce(website, F.lit("")),
        "company_domain": F.coalesce(domain_of(website), F.lit("")),
        "salary": SAL.salary_label("salary_text", "salary_min", "salary_max", "salary_type",
                                   "salary_currency"),
        "salary_min": F.col("salary_min"), "salary_max": F.col("salary_max"),
        "salary_period": period, "description": F.col("description"),
        "job_id": F.col("job_key"), "posted_at": F.col("date_published"),
        "schedule": F.when(types != "", types).otherwise(F.lit("Full-time")),
        "source": F.lit("board")}))


def normalize_multiboard(responses: DataFrame) -> DataFrame:
    """Multiboard postings: the site is the source, the company URL the
    employer's website, pay read as a leading minimum and a hyphen maximum."""
    m = FD.read_multiboard(responses)
    pay = SAL.leading_salary("salary")
    return m.select(*_nulls({
        **{c: F.col(c) for c in _PAGE},
        "title": first_filled("title", default="No title"),
        "company": first_filled("company", default="No company"),
        "location": first_filled("location", default="Location not specified"),
        "apply_link": F.coalesce(strip_ws("link"), F.lit("")),
        "company_website": F.coalesce(F.col("parent_url"), F.lit("")),
        "company_domain": F.coalesce(domain_of("parent_url"), F.lit("")),
        "salary": F.col("salary"), "salary_min": pay["salary_min"],
        "salary_max": pay["salary_max"],
        "salary_period": F.when(pay["salary_min"].isNotNull(), F.lit("year")),
        "description": F.col("description"), "job_id": F.col("job_id"),
        "posted_at": F.col("posted"), "source": F.col("source")}))


def normalize_jobs_serp(responses: DataFrame, pay_words: list[str]) -> DataFrame:
    """Job-search postings: 'Unknown ...' defaults, a missing employer inferred
    from the title or description, and the source without its 'via '."""
    j = FD.read_jobs_serp(responses)
    pay = SAL.mined_salary("highlights", "description")
    return j.select(*_nulls({
        **{c: F.col(c) for c in _PAGE},
        "title": first_filled("title", default="Unknown Title"),
        "company": DV.inferred_employer("company", "title", "description", pay_words),
        "location": first_filled("location", default="Unknown Location"),
        "apply_link": F.coalesce(strip_ws("apply_link"), F.lit("")),
        "salary_min": pay["salary_min"], "salary_max": pay["salary_max"],
        "salary_period": F.when(pay["salary_min"].isNotNull(), pay["salary_period"]),
        "description": F.col("description"), "posted_at": F.col("posted_at"),
        "schedule": F.coalesce(F.col("schedule"), F.lit("Unknown")),
        "source": F.regexp_replace(F.coalesce(F.col("via"), F.lit("")), "^via ", "")}))


def normalize_web_serp(responses: DataFrame, cities: DataFrame, pay_words: list[str]) -> DataFrame:
    """Web results as postings: title from the headline, employer from the
    site, location from the text or known cities, pay phrase from the snippet."""
    from jobsieve.plans.curate import with_location
    w = with_location(FD.read_web_serp(responses), "seq", cities)
    return w.select(*_nulls({
        **{c: F.col(c) for c in _PAGE},
        "title": DV.headline_title("title"),
        "company": DV.site_employer("source", "domain", "link", pay_words),
        "location": F.col("location"),
        "apply_link": F.coalesce(strip_ws("link"), F.lit("")),
        "company_website": F.col("link"),
        "company_domain": F.coalesce(domain_of("link"), F.lit("")),
        "salary": SAL.salary_phrase("snippet"), "description": F.col("snippet"),
        "source": F.col("source")}))


def canonical_postings(responses: DataFrame, cities: DataFrame,
                       pay_words: list[str]) -> DataFrame:
    """Postings of every job feed in the canonical columns, one row per item."""
    parts = [normalize_structured(responses), normalize_board(responses),
             normalize_multiboard(responses), normalize_jobs_serp(responses, pay_words),
             normalize_web_serp(responses, cities, pay_words)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
