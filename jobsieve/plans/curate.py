"""Curation pipelines of the other feeds: board, multiboard, job search and web results.

Each pipeline gives every item one ``outcome`` (the first screen that holds)
and a ``reason`` (the matched rule term where there is one), so a single pass
yields both the kept postings and the audit trail.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions import derive as DV
from jobsieve.functions import salary as SAL
from jobsieve.functions.text import blank_to_null, domain_of, first_filled
from jobsieve.operators import rules as R
from jobsieve.operators.dedupe import flag_later_copies, mark_known_jobs, posting_key
from jobsieve.operators.screens import pay_word_flag
from jobsieve.sources import feeds as FD
from jobsieve.session import cut_lineage
from jobsieve.sources.tables import Tables

log = logging.getLogger(__name__)

BOARD_PAY_FLOOR = 55000
MULTIBOARD_PAY_FLOOR = 55000


def _first(idx, rules):
    return R.pick(idx, R.terms(rules))


# ---------------------------------------------------------------- board

def curate_board(responses: DataFrame, rules: DataFrame,
                 pay_floor: float = BOARD_PAY_FLOOR) -> DataFrame:
    """Screen board postings (titles, employers, senior-living sites, hourly pay)
    and merge postings repeated across city searches. The pay floor is only
    logged, never applied."""
    log.info("board collection pay floor %s is reported, not applied", pay_floor)
    titles = R.load_rules(rules, "blocked_titles")
    employers = R.load_rules(rules, "blocked_employers")
    b = FD.read_board(responses, columns=["title", "company", "job_url", "apply_url", "salary_text",
                                          "company_url", "company_links"])
    b = b.select("seq", "search_term", "search_location",
                 first_filled("title", default="No title").alias("title"),
                 first_filled("company", default="Company not specified").alias("company"),
                 first_filled("job_url", "apply_url").alias("link"), "salary_text",
                 "company_url", "company_links")
    b = R.with_match_index(b, "_title", F.lower("title"), titles, mode="substring")
    b = R.with_match_index(b, "_employer", F.lower("company"), employers, mode="substring")
    t_idx, e_idx = F.col("_title"), F.col("_employer")
    site = (F.coalesce(F.lower("company_url").contains("seniorliving"), F.lit(False))
            | F.coalesce(F.exists(F.map_values("company_links"),
                                  lambda v: F.coalesce(F.lower(v).contains("seniorliving"),
                                                       F.lit(False))), F.lit(False)))
    early = (F.when(t_idx.isNotNull(), "excluded_title").when(e_idx.isNotNull(), "excluded_employer")
             .when(site, "excluded_site").when(DV.hourly_pay_text("salary_text"), "hourly"))
    reason = (F.when(t_idx.isNotNull(), _first(t_idx, titles))
              .when(e_idx.isNotNull(), _first(e_idx, employers)))
    # Both the screened rows and the duplicate check read these items: take
    # them from a checkpoint instead of parsing the bodies twice.
    b = cut_lineage(b.withColumn("outcome", early).withColumn("reason", reason))
    passing = flag_later_copies(b.where(F.col("outcome").isNull()), posting_key(), "_dup")
    passing = passing.withColumn("outcome", F.when(F.col("_dup"), "duplicate")
                                 .otherwise("kept")).drop("_dup")
    out = b.where(F.col("outcome").isNotNull()).unionByName(passing)
    return out.select("seq", "search_term", "search_location", "title", "company", "link",
                      "outcome", "reason")


def board_job_records(responses: DataFrame, rules: DataFrame) -> DataFrame:
    """Full job records of the postings that the board collection keeps.

    The screens run on narrow rows; only kept postings are then joined, by the
    ``seq`` that the reader has already shuffled on, with their long texts.
    """
    kept = curate_board(responses, rules).where(F.col("outcome") == "kept").select("seq", "title", "company")
    b = FD.read_board(responses, columns=[
        "address_short", "full_address", "apply_url", "job_url", "full_description", "posted_date", "job_type",
        "company_links", "links_doc", "custom_links", "salary_text", "salary_min", "salary_max", "salary_type",
        "salary_currency", "company_revenue", "company_employees"])
    website = blank_to_null(F.try_element_at("company_links", F.lit("corporateWebsite")))
    state = F.try_element_at(F.split("address_short", ", "), F.lit(2))
    return b.join(kept, "seq").select(
        "seq", "title", "company",
        first_filled("address_short", "full_address", default="Location not specified").alias("location"),
        F.coalesce(state, F.lit("")).alias("state"), first_filled("apply_url", "job_url").alias("url"),
        F.col("full_description").alias("description"), "posted_date", "job_type",
        website.alias("website"), domain_of(website).alias("domain"),
        SAL.salary_label("salary_text", "salary_min", "salary_max", "salary_type", "salary_currency").alias("salary"),
        DV.company_size("company_revenue", "company_employees").alias("company_size"),
        DV.linkedin("custom_links", "links_doc").alias("linkedin"),
        DV.emails_in("full_description").alias("emails"))


# ---------------------------------------------------------------- multiboard

def curate_multiboard(responses: DataFrame, rules: DataFrame,
                      pay_floor: float = MULTIBOARD_PAY_FLOOR) -> DataFrame:
    """Screen multiboard postings per term: titles, employer industries, hourly
    pay and the pay floor; repeated postings are kept."""
    titles = R.load_rules(rules, "blocked_titles")
    industries = R.load_rules(rules, "industry_tiers")
    m = FD.read_multiboard(responses, columns=["title", "company", "salary"])
    m = m.select("seq", "search_term", first_filled("title", default="No title").alias("title"),
                 first_filled("company", default="No company").alias("company"), "salary",
                 SAL.leading_salary("salary")["salary_min"].alias("salary_min"))
    m = R.with_match_index(m, "_title", F.lower("title"), titles, mode="substring")
    m = R.with_match_index(m, "_industry", F.lower("company"), industries, mode="substring")
    t_idx, i_idx = F.col("_title"), F.when(F.col("company") != "No company", F.col("_industry"))
    outcome = (F.when(t_idx.isNotNull(), "excluded_title")
               .when(i_idx.isNotNull(), "excluded_industry")
               .when(DV.hourly_pay_text("salary"), "hourly")
               .when(F.coalesce(F.col("salary_min") < pay_floor, F.lit(False)), "under_floor")
               .otherwise("kept"))
    reason = (F.when(t_idx.isNotNull(), _first(t_idx, titles))
              .when(i_idx.isNotNull(), _first(i_idx, industries)))
    return m.select("seq", "search_term", "title", "company", "salary_min",
                    outcome.alias("outcome"), reason.alias("reason"))


# ---------------------------------------------------------------- job search

def curate_jobs_serp(responses: DataFrame, stored_jobs: DataFrame, rules: DataFrame,
                     details: bool = False) -> DataFrame:
    """Mark stored postings, classify the employers of the others and derive
    seniority (and, with ``details``, pay, skills and schedule)."""
    tiers = R.load_rules(rules, "employer_tiers")
    cols = ["title", "company"] + (["highlights", "description", "schedule"] if details else [])
    j = FD.read_jobs_serp(responses, columns=cols)
    j = (j.withColumn("title", first_filled("title", default="Unknown Title"))
         .withColumn("company", first_filled("company", default="Unknown Company")))
    j = mark_known_jobs(j, stored_jobs)
    reason, _ = R.employer_class(F.col("company"), tiers)
    fresh = ~F.col("known")
    j = j.withColumn("reason", F.when(fresh, reason)) \
        .withColumn("seniority", F.when(fresh, DV.seniority("title")))
    if details:
        vocab = R.terms(R.load_rules(rules, "skills"))
        pay = SAL.mined_salary("highlights", "description")
        j = (j.withColumn("salary_min", F.when(fresh, pay["salary_min"]))
             .withColumn("salary_max", F.when(fresh, pay["salary_max"]))
             .withColumn("salary_period", F.when(fresh, pay["salary_period"]))
             .withColumn("skills", F.when(fresh, DV.skills("description", "highlights", vocab)))
             .withColumn("schedule", F.when(fresh, F.coalesce("schedule", F.lit("Unknown")))))
    return j


def exclusions_by_reason(curated: DataFrame) -> DataFrame:
    """Excluded postings per (term, reason), per reason and overall."""
    c = curated.where(F.col("reason").isNotNull()).select(
        F.coalesce(F.col("search_term"), F.lit("")).alias("search_term"), "reason")
    c = cut_lineage(c)
    g = (c.rollup("reason", "search_term").agg(F.count(F.lit(1)).alias("count"))
         .where(F.col("reason").isNotNull()))
    # The grand total is a global aggregate, so it has a row (0) even when
    # nothing was excluded.
    total = c.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("search_term"),
        "count")
    return g.unionByName(total).select("search_term", "reason", "count")


# ---------------------------------------------------------------- web results

# Letters of any script, with the accents that may follow them as characters of their own.
LETTERS = r"\p{L}\p{M}"


def city_table(stored_jobs: DataFrame) -> DataFrame:
    """Distinct known city names, lower-cased, from stored locations ("City, ST"),
    with their word count. Grows with the data, so it is joined, never collected."""
    city = F.lower(F.trim(F.substring_index("location", ",", 1)))
    return (stored_jobs.select(city.alias("city"))
            .where(F.col("city").rlike(rf"^\p{{L}}[{LETTERS} .'’-]{{2,}}$")).dropDuplicates()
            .select("city", F.size(F.split("city", " ")).alias("words")))


# "in" / "at" / "located in" as whole words, then a short "place, st" phrase.
PLACE_AFTER_WORD = (rf"(?i)(?<![{LETTERS}\w])(?:located in|in|at)\s+"
                    rf"(\p{{L}}[{LETTERS} .'’-]{{1,40}}?,\s*[a-z]{{2}})(?![{LETTERS}\w])")

# Words as city names spell them: a letter, then letters, dots, apostrophes or hyphens.
CITY_WORD = rf"\p{{L}}[{LETTERS}.'’-]*"


def result_text(title, snippet) -> Column:
    return F.lower(F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(snippet, F.lit(""))))


# Bits that mark the first words of known cities, 64 to a number.
_WORD_BITS = 1 << 20


def _word_slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_WORD_BITS))


def first_words(cities: DataFrame) -> Column:
    """The first words of all cities as bits of one constant, which has the same
    size however many cities there are. A word's final dot may be missing."""
    first = F.substring_index("city", " ", 1)
    slots = cities.select(F.explode(F.array(first, F.concat(first, F.lit(".")))).alias("word")).select(_word_slot(F.col("word")).alias("slot"))
    marks = dict(slots.groupBy(F.floor(F.col("slot") / 64)).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))"))).collect())
    return F.from_json(F.lit(json.dumps([marks.get(place, 0) for place in range(_WORD_BITS // 64)])), "array<bigint>")


def leftmost_city(results: DataFrame, key: str, text: Column, cities: DataFrame) -> DataFrame:
    """(key, city): the known city that starts at the leftmost word of the text,
    the longest one when several start there.

    Only where a city's first word stands do the runs of up to the longest name's
    word count become candidates. These join the city table on equality (a
    shuffle join, broadcast by adaptive execution while the city table is small),
    and a grouped minimum keeps the leftmost, longest match per row.
    """
    longest = cities.agg(F.max("words")).first()[0] or 0
    words = results.select(F.col(key).alias("_key"),
                           F.regexp_extract_all(text, F.lit(CITY_WORD), 0).alias("_w"))
    known = first_words(cities)

    def starts_a_city(word: Column) -> Column:
        slot = _word_slot(word)
        return F.getbit(F.get(known, F.floor(slot / 64).cast("int")), (slot % 64).cast("int")) == 1

    places = F.filter(F.transform("_w", lambda word, at: F.struct((at + 1).alias("i"), word.alias("word"))),
                      lambda place: starts_a_city(place["word"]))
    places = words.withColumn("_p", F.explode(places)).select("_key", "_w", F.col("_p.i").alias("i"))
    runs = F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), F.size("_w") - F.col("i") + 1)),
                       lambda n: F.struct(n.alias("n"), F.array_join(F.slice("_w", F.col("i"), n), " ").alias("g")))
    grams = places.select("_key", "i", F.explode(runs).alias("_g"))
    # A sentence-final dot is not part of the name: try each run with one removed too.
    grams = grams.select("_key", "i", "_g.n", F.explode(F.array_distinct(F.array(
        F.col("_g.g"), F.regexp_replace(F.col("_g.g"), "[.]$", "")))).alias("_t"))
    hits = grams.join(cities, F.col("_t") == F.col("city"))
    best = hits.groupBy("_key").agg(F.min(F.struct("i", (-F.col("n")).alias("m"), "city")).alias("_b"))
    return best.select(F.col("_key").alias(key), F.col("_b.city").alias("city"))


def with_location(results: DataFrame, key: str, cities: DataFrame) -> DataFrame:
    """Add ``location``: the place after in/at, else the leftmost known city,
    else the search location, else 'Unknown Location'."""
    text = result_text(F.col("title"), F.col("snippet"))
    found = leftmost_city(results, key, text, cities).withColumnRenamed(key, "_lk")
    after = F.regexp_extract(text, PLACE_AFTER_WORD, 1)
    j = results.join(found, results[key] == found["_lk"], "left")
    loc = F.coalesce(F.when(after != "", F.trim(after)), F.col("city"),
                     F.col("search_location"), F.lit("Unknown Location"))
    return j.withColumn("location", loc).drop("_lk", "city")


def curate_web_serp(responses: DataFrame, stored_jobs: DataFrame, rules: DataFrame) -> DataFrame:
    """Turn web results into direct-employer postings: drop job-board links and
    hourly work, infer title, employer, location and pay, screen employers and
    pay words, drop incomplete rows and mark stored postings."""
    blocked_domains = R.load_rules(rules, "blocked_domains")
    employers = R.load_rules(rules, "blocked_employers")
    pay = R.terms(R.load_rules(rules, "pay_words"))
    w = with_location(FD.read_web_serp(responses), "seq", city_table(stored_jobs))
    d_idx = R.match_index(F.lower("link"), blocked_domains, mode="substring")
    w = w.select(
        "seq", "search_term", "rank", "link",
        DV.headline_title("title").alias("title"),
        DV.site_employer("source", "domain", "link", pay).alias("company"),
        "location",
        SAL.salary_phrase("snippet").alias("salary"),
        F.col("snippet").alias("description"),
        d_idx.alias("_d"), DV.hourly_text("title", "snippet").alias("_hourly"))
    e_idx = R.match_index(F.lower("company"), employers, mode="substring")
    incomplete = (F.col("title") == "Unknown Position") & F.col("company").isNull()
    outcome = (F.when(F.col("_d").isNotNull(), "blocked_site").when(F.col("_hourly"), "hourly")
               .when(e_idx.isNotNull(), "excluded_employer")
               .when(pay_word_flag(F.col("company"), rules), "pay_word_employer")
               .when(incomplete, "incomplete"))
    reason = (F.when(F.col("_d").isNotNull(), R.pick(F.col("_d"), R.terms(blocked_domains)))
              .when(e_idx.isNotNull(), _first(e_idx, employers)))
    w = w.withColumn("outcome", outcome).withColumn("reason", reason).drop("_d", "_hourly")
    w = mark_known_jobs(w.withColumn("_c", F.coalesce("company", F.lit(""))), stored_jobs,
                        company="_c").drop("_c")
    w = w.withColumn("outcome", F.coalesce(F.col("outcome"),
                                           F.when(F.col("known"), "known").otherwise("kept")))
    return w.select("seq", "search_term", "rank", "title", "company", "location", "salary",
                    "link", "outcome", "reason", "known")


# ---------------------------------------------------------------- (spark, folder) jobs

def curate_board_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return curate_board(t.feed_responses, t.screen_rules).select(
        "seq", "search_term", "search_location", "title", "company", "outcome", "reason")


def board_job_records_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return board_job_records(t.feed_responses, t.screen_rules)


def curate_multiboard_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return curate_multiboard(t.feed_responses, t.screen_rules)


def curate_jobs_serp_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return curate_jobs_serp(t.feed_responses, t.stored_jobs, t.screen_rules).select(
        "seq", "title", "company", "known", "reason", "seniority")


def exclusions_by_reason_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exclusions_by_reason(curate_jobs_serp(t.feed_responses, t.stored_jobs, t.screen_rules))


def curate_web_serp_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return curate_web_serp(t.feed_responses, t.stored_jobs, t.screen_rules)


def infer_location_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    w = with_location(FD.read_web_serp(t.feed_responses), "seq", city_table(t.stored_jobs))
    return w.select("seq", "location")
