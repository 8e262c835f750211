"""Jobs over landed feed responses, each a function of (spark, folder).

Every job reads the folder's tables with declared schemas and returns a
DataFrame; nothing is collected except rule lists and single scalars such as
a default run or time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions import derive as DV
from jobsieve.functions import salary as SAL
from jobsieve.functions.text import domain_of, employer_key, filled, first_filled, lower_strip
from jobsieve.operators import dedupe as DD
from jobsieve.operators import rules as R
from jobsieve.operators import screens as SC
from jobsieve.operators.ordering import global_position
from jobsieve.plans import ingest as I
from jobsieve.plans.paging import valid_pages
from jobsieve.sources import feeds as FD
from jobsieve.sources.tables import Tables


def latest_fetch(t: Tables):
    return t.feed_responses.agg(F.max("fetched_at")).collect()[0][0]


# ---------------------------------------------------------------- sources

def read_structured_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per structured posting item with its JSON text and order."""
    return FD.read_structured(Tables(spark, root).feed_responses)


NORMALIZED = ["title", "company", "location", "apply_link", "company_website", "salary",
              "salary_min", "salary_max", "salary_period", "salary_currency"]


def normalize_structured_job(spark: SparkSession, root: str) -> DataFrame:
    """Canonical structured postings with first-filled aliases and rounded pay."""
    out = FD.normalize_structured(Tables(spark, root).feed_responses, columns=NORMALIZED)
    return out.select("seq", *NORMALIZED)


def read_board_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["job_key", "title", "company", "city", "salary_min", "remote"]
    out = FD.read_board(Tables(spark, root).feed_responses, columns=cols)
    return out.select("seq", "search_term", "search_location", *cols)


def read_multiboard_job(spark: SparkSession, root: str) -> DataFrame:
    cols = ["job_id", "title", "company", "link", "source", "parent_url", "posted"]
    out = FD.read_multiboard(Tables(spark, root).feed_responses, columns=cols)
    return out.select("seq", "search_term", *cols)


def read_jobs_serp_job(spark: SparkSession, root: str) -> DataFrame:
    out = FD.read_jobs_serp(Tables(spark, root).feed_responses,
                            columns=["title", "company", "via", "posted_at", "highlight_count"])
    return out.select("seq", "title", "company", "via", "posted_at", "next_token",
                      F.col("highlight_count").cast("int").alias("highlights"))


def read_web_serp_job(spark: SparkSession, root: str) -> DataFrame:
    out = FD.read_web_serp(Tables(spark, root).feed_responses)
    return out.select("seq", "search_term", F.col("rank").cast("int").alias("rank"), "title",
                      "link", "snippet", "source", "domain")


def read_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    return FD.read_contacts(Tables(spark, root).feed_responses)


def read_hits_job(spark: SparkSession, root: str) -> DataFrame:
    return FD.read_hits(Tables(spark, root).feed_responses)


def response_errors_job(spark: SparkSession, root: str) -> DataFrame:
    out = FD.response_errors(Tables(spark, root).feed_responses)
    return out.select("response_seq", "feed", "city", "search_term", "status", "message")


def valid_pages_job(spark: SparkSession, root: str, cap: int | None = 50) -> DataFrame:
    out = valid_pages(Tables(spark, root).feed_responses, cap=cap)
    return out.select("response_seq", "run_id", "feed", "page",
                      F.col("items").cast("int").alias("items"), "terminal")


def repeated_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose first posting equals their search's first page (paging stuck)."""
    from pyspark.sql import Window
    r = Tables(spark, root).feed_responses
    doc = FD.parsed(r)
    d = F.col("doc")
    arr_first = {f: F.try_element_at(FD.item_array(d, p), F.lit(1)) for f, p in FD.ITEM_PATHS.items()}
    first_key = (
        F.when(F.col("feed") == "structured",
               first_filled(FD.vstr(arr_first["structured"], "$.id"),
                            FD.vstr(arr_first["structured"], "$.job_id")))
        .when(F.col("feed") == "board", FD.vstr(arr_first["board"], "$.jobKey"))
        .when(F.col("feed") == "multiboard",
              first_filled(FD.vstr(arr_first["multiboard"], "$.job_id"),
                           FD.vstr(arr_first["multiboard"], "$.id")))
        .when(F.col("feed") == "jobs_serp",
              F.when(arr_first["jobs_serp"].isNotNull(), F.concat(
                  F.coalesce(FD.vstr(arr_first["jobs_serp"], "$.title"), F.lit("")), F.lit("|"),
                  F.coalesce(FD.vstr(arr_first["jobs_serp"], "$.company_name"), F.lit(""))))))
    pages = FD.distinct_responses(doc.select("response_seq", "run_id", "feed", "search_term",
                                             "search_location", "page",
                                             first_key.alias("first_key")))
    w = Window.partitionBy("run_id", "feed", "search_term", "search_location")
    base = F.min(F.when(F.col("page") == 1, F.struct("response_seq", "first_key"))).over(w)
    out = pages.withColumn("_base", base.getField("first_key")).where(F.col("page") > 1)
    return out.select("response_seq", "page", "first_key",
                      F.coalesce(F.col("first_key").isNotNull() & F.col("_base").isNotNull()
                                 & (F.col("first_key") == F.col("_base")),
                                 F.lit(False)).alias("repeated"))


def union_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """All structured items in arrival order with a global position."""
    it = FD.structured_items(Tables(spark, root).feed_responses)
    it = FD.distinct_items(it.select("seq", "search_term", "search_location"))
    out = global_position(it, "seq", bucket_width=FD.SEQ_STRIDE * 10000)
    return out.select("pos", "seq", "search_term", "search_location")


# ---------------------------------------------------------------- batch de-duplication

def dedupe_postings_job(spark: SparkSession, root: str) -> DataFrame:
    p = FD.normalize_structured(Tables(spark, root).feed_responses,
                                columns=["title", "company", "location"])
    return DD.dedupe_postings(p.select("seq", "title", "company", "location"))


def drop_seen_urls_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    as_of = as_of or latest_fetch(t)
    p = FD.normalize_structured(t.feed_responses, columns=["apply_link"]).select("seq", "apply_link")
    return DD.drop_seen_urls(p, DD.recent_urls(t.stored_jobs, as_of))


def drop_known_jobs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    p = FD.normalize_structured(t.feed_responses, columns=["title", "company"])
    return DD.drop_known_jobs(p.select("seq", "title", "company"), t.stored_jobs)


def jobs_serp_postings(t: Tables, columns: list[str]) -> DataFrame:
    p = FD.read_jobs_serp(t.feed_responses, columns=list(set(columns) | {"title", "company"}))
    return (p.withColumn("title", first_filled("title", default="Unknown Title"))
            .withColumn("company", first_filled("company", default="Unknown Company")))


def mark_known_jobs_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    p = jobs_serp_postings(t, ["title", "company"]).select("seq", "title", "company")
    return DD.mark_known_jobs(p, t.stored_jobs)


def search_postings_job(spark: SparkSession, root: str, countries=("US",),
                        direct_only: bool = True, floor: float = 0) -> DataFrame:
    t = Tables(spark, root)
    p = FD.normalize_structured(t.feed_responses, columns=[
        "title", "company", "country", "company_type", "salary_min"])
    out = SC.search_postings(p, t.screen_rules, countries, direct_only, floor)
    return out.select("seq", "title", "company", "country")


def to_output_records_job(spark: SparkSession, root: str) -> DataFrame:
    """The output record of every posting, carrying feed fields through."""
    p = FD.normalize_structured(Tables(spark, root).feed_responses)
    pay = SAL.numeric_or_text_pay("salary", "salary_min", "salary_max")
    return p.select(
        "seq", "title", "company",
        *[pay[c].alias(c) for c in ("salary_min", "salary_max", "salary_period")],
        F.coalesce(domain_of("company_website"), F.lit("")).alias("company_domain"),
        "skills",
        F.when(F.col("apply_link") != "", F.array(F.struct(
            F.col("apply_link").alias("link"), F.lit("structured").alias("source"))))
        .otherwise(F.array().cast("array<struct<link:string,source:string>>")).alias("apply_links"),
        "job_id", "experience_level")


# ---------------------------------------------------------------- board derivations

def _board(spark, root, cols):
    return FD.read_board(Tables(spark, root).feed_responses, columns=cols)


def company_size_job(spark: SparkSession, root: str) -> DataFrame:
    b = _board(spark, root, ["company_revenue", "company_employees"])
    return b.select("seq", DV.company_size("company_revenue", "company_employees").alias("size"))


def extract_emails_job(spark: SparkSession, root: str) -> DataFrame:
    b = _board(spark, root, ["description"])
    return b.select("seq", F.posexplode(DV.emails_in("description")).alias("pos", "email")) \
        .select("seq", (F.col("pos") + 1).cast("int").alias("pos"), "email")


def linkedin_link_job(spark: SparkSession, root: str) -> DataFrame:
    b = _board(spark, root, ["custom_links", "links_doc"])
    return b.select("seq", DV.linkedin("custom_links", "links_doc").alias("linkedin"))


def salary_label_job(spark: SparkSession, root: str) -> DataFrame:
    b = _board(spark, root, ["salary_text", "salary_min", "salary_max", "salary_type",
                             "salary_currency"])
    return b.select("seq", SAL.salary_label("salary_text", "salary_min", "salary_max",
                                            "salary_type", "salary_currency").alias("label"))


def stored_salary_job(spark: SparkSession, root: str) -> DataFrame:
    b = _board(spark, root, ["salary_min", "salary_max", "salary_type", "salary_currency"])
    return b.select("seq", SAL.stored_salary("salary_min", "salary_max", "salary_type",
                                             "salary_currency").alias("salary"))


def field_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    b = _board(spark, root, ["salary_text", "full_address", "description"])
    low = F.lower(F.coalesce("description", F.lit("")))
    return b.agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(filled("salary_text")).alias("with_salary"),
        F.count_if(~DV.hourly_pay_text(F.coalesce("salary_text", F.lit("")))).alias("not_hourly"),
        F.count_if(filled("full_address")).alias("with_address"),
        F.count_if(low.contains("@") | low.contains("contact")).alias("contact_hint"))


def geographic_spread_job(spark: SparkSession, root: str) -> DataFrame:
    b = _board(spark, root, ["city", "full_address"])
    place = first_filled("city", "full_address", default="Unknown location")
    return b.groupBy("search_term", "search_location", place.alias("place")) \
        .agg(F.count(F.lit(1)).alias("postings"))


# ---------------------------------------------------------------- multiboard / job-search

def leading_salary_job(spark: SparkSession, root: str) -> DataFrame:
    m = FD.read_multiboard(Tables(spark, root).feed_responses, columns=["salary"])
    pay = SAL.leading_salary("salary")
    return m.select("seq", pay["salary_min"].alias("salary_min"),
                    pay["salary_max"].alias("salary_max"))


def mined_salary_job(spark: SparkSession, root: str) -> DataFrame:
    j = FD.read_jobs_serp(Tables(spark, root).feed_responses, columns=["highlights", "description"])
    pay = SAL.mined_salary("highlights", "description")
    return j.select("seq", *[pay[c].alias(c) for c in
                             ["salary_min", "salary_max", "salary_period", "salary_currency"]])


def extract_skills_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    vocab = R.terms(R.load_rules(t.screen_rules, "skills"))
    j = FD.read_jobs_serp(t.feed_responses, columns=["highlights", "description"])
    return j.select("seq", DV.skills("description", "highlights", vocab).alias("skills"))


def inferred_employer_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pay = R.terms(R.load_rules(t.screen_rules, "pay_words"))
    j = FD.read_jobs_serp(t.feed_responses, columns=["title", "company", "description"])
    return j.select("seq", DV.inferred_employer("company", "title", "description", pay)
                    .alias("employer"))


# ---------------------------------------------------------------- web results

def _web(spark, root):
    return FD.read_web_serp(Tables(spark, root).feed_responses)


def headline_title_job(spark: SparkSession, root: str) -> DataFrame:
    return _web(spark, root).select("seq", DV.headline_title("title").alias("title"))


def split_title_job(spark: SparkSession, root: str) -> DataFrame:
    parts = DV.split_title("title")
    return _web(spark, root).select("seq", parts["title"].alias("title"),
                                    parts["employer"].alias("employer"))


def site_employer_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    pay = R.terms(R.load_rules(t.screen_rules, "pay_words"))
    w = FD.read_web_serp(t.feed_responses)
    return w.select("seq", DV.site_employer("source", "domain", "link", pay).alias("employer"))


def salary_phrase_job(spark: SparkSession, root: str) -> DataFrame:
    return _web(spark, root).select("seq", SAL.salary_phrase("snippet").alias("phrase"))


def screen_hourly_text_job(spark: SparkSession, root: str) -> DataFrame:
    return _web(spark, root).select("seq", DV.hourly_text("title", "snippet").alias("hourly"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Job boards among each search's web-result links (one link may hit several)."""
    t = Tables(spark, root)
    boards = [r.term for r in R.load_rules(t.screen_rules, "blocked_domains")
              if r.reason == "job_board"]
    w = FD.read_web_serp(t.feed_responses)
    low = F.lower(F.coalesce("link", F.lit("")))
    hits = F.filter(F.array(*[F.lit(b) for b in boards]) if boards else F.array().cast(
        "array<string>"), lambda b: F.instr(low, b) > 0)
    return (w.select("search_term", F.explode(hits).alias("board"))
            .groupBy("search_term", "board").agg(F.count(F.lit(1)).alias("links")))


# ---------------------------------------------------------------- structured reports

def result_overlap_job(spark: SparkSession, root: str, term_a: str | None = None,
                       term_b: str | None = None) -> DataFrame:
    """Shared and exclusive postings of two searches."""
    t = Tables(spark, root)
    if term_a is None or term_b is None:
        top = (FD.distinct_responses(t.feed_responses.where(F.col("feed") == "structured")
                                     .select("response_seq", "search_term"))
               .where(F.col("search_term").isNotNull())
               .groupBy("search_term").count()
               .orderBy(F.col("count").desc(), F.col("search_term")).limit(2).collect())
        terms = [r.search_term for r in top] + [None, None]
        term_a, term_b = term_a or terms[0], term_b or terms[1]
    p = FD.normalize_structured(t.feed_responses, columns=["job_id", "apply_link"])
    p = p.where(F.col("search_term").isin([x for x in (term_a, term_b) if x is not None]))
    p = p.select("search_term", first_filled("job_id", "apply_link").alias("k"))
    agg = p.groupBy("k").agg(F.count_if(F.col("search_term") == term_a).alias("a"),
                             F.count_if(F.col("search_term") == term_b).alias("b"))
    shared = F.count_if(F.col("k").isNotNull() & (F.col("a") > 0) & (F.col("b") > 0))
    only_a = F.sum(F.when(F.col("k").isNull() | (F.col("b") == 0), F.col("a")).otherwise(0))
    only_b = F.sum(F.when(F.col("k").isNull() | (F.col("a") == 0), F.col("b")).otherwise(0))
    out = agg.agg(shared.alias("shared"), F.coalesce(only_a, F.lit(0)).cast("long").alias("only_a"),
                  F.coalesce(only_b, F.lit(0)).cast("long").alias("only_b"))
    return out.select(F.lit(term_a).cast("string").alias("term_a"),
                      F.lit(term_b).cast("string").alias("term_b"),
                      "shared", "only_a", "only_b",
                      (F.col("shared") + F.col("only_a") + F.col("only_b")).alias("total"))


def search_grid(terms: DataFrame, locations: DataFrame, pages: int = 1) -> DataFrame:
    """Every search a collection plans: each term in each location, pages 1..``pages``,
    with the query text sent for it.

    The grid is the result: terms x locations x pages rows, whatever makes it.
    """
    grid = terms.select(F.col(terms.columns[0]).alias("search_term")).crossJoin(
        locations.select(F.col(locations.columns[0]).alias("search_location")))
    grid = grid.select("search_term", "search_location",
                       F.explode(F.sequence(F.lit(1), F.lit(pages))).alias("page"))
    query = F.concat_ws(" in ", F.col("search_term"), F.col("search_location"))
    return grid.withColumn("query", query)


def search_yield_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows returned per (term, location) over the full grid, zeros included."""
    t = Tables(spark, root)
    loc = F.coalesce(F.col("search_location"), F.lit("United States"))
    r = t.feed_responses.where(F.col("feed") == "structured")
    pages = r.select("response_seq", "search_term", loc.alias("search_location"), "status", "page_size",
                     FD.page_items_count(F.try_parse_json("body"), F.col("feed")).alias("n"),
                     FD.ok_status().alias("ok"))
    pages = FD.distinct_responses(pages).withColumn("returned", F.when(F.col("ok"), F.col("n")).otherwise(0))
    cells = pages.groupBy("search_term", "search_location").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if("ok").alias("ok"),
        F.sum("returned").cast("long").alias("returned"),
        F.sum("page_size").cast("long").alias("requested"))
    grid = search_grid(pages.select("search_term").distinct(),
                       pages.select("search_location").distinct()).select(
        "search_term", "search_location")
    cells = cells.withColumnRenamed("search_term", "_ct").withColumnRenamed(
        "search_location", "_cl")
    out = grid.join(cells, [F.col("search_term").eqNullSafe(F.col("_ct")),
                            F.col("search_location") == F.col("_cl")], "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")
    return out.select("search_term", "search_location", z("searches").alias("searches"),
                      z("ok").alias("ok"), z("returned").alias("returned"),
                      F.when(z("ok") > 0, F.floor(z("returned") / z("ok"))).otherwise(0)
                      .cast("long").alias("avg_per_ok"),
                      z("requested").alias("requested"),
                      (z("requested") - z("returned")).alias("shortfall"),
                      z("returned").alias("credits"))


def all_feed_postings(t: Tables) -> DataFrame:
    """(feed, seq, title, company, fetched_at) of every job feed, feed defaults applied."""
    r = t.feed_responses
    base = ["feed", "seq", "title", "company", "fetched_at"]
    s = FD.normalize_structured(r, columns=["title", "company"]).select(*base)
    b = FD.read_board(r, columns=["title", "company"]).select(
        "feed", "seq", first_filled("title", default="No title").alias("title"),
        first_filled("company", default="Company not specified").alias("company"), "fetched_at")
    m = FD.read_multiboard(r, columns=["title", "company"]).select(
        "feed", "seq", first_filled("title", default="No title").alias("title"),
        first_filled("company", default="No company").alias("company"), "fetched_at")
    j = jobs_serp_postings(t, ["title", "company"]).select(*base)
    return s.unionByName(b).unionByName(m).unionByName(j)


def cross_feed_dedupe_job(spark: SparkSession, root: str) -> DataFrame:
    """First sighting (earliest fetch, then seq) of each employer and title across feeds."""
    p = all_feed_postings(Tables(spark, root))
    keyed = p.select(lower_strip("title").alias("tk"), lower_strip("company").alias("ck"),
                     F.struct("fetched_at", "seq", "feed", "title", "company").alias("r"), "feed")
    g = keyed.groupBy("tk", "ck").agg(F.min("r").alias("r"),
                                      F.count_distinct("feed").cast("int").alias("feeds"))
    return g.select("r.seq", "r.feed", "r.title", "r.company", "feeds")


def duplicate_rate_by_feed_job(spark: SparkSession, root: str) -> DataFrame:
    p = all_feed_postings(Tables(spark, root))
    g = p.groupBy("feed").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct(lower_strip("title"), lower_strip("company")).alias("distinct_keys"))
    return g.withColumn("rate", (1 - F.col("distinct_keys") / F.col("postings")).cast("double"))


def employer_activity_job(spark: SparkSession, root: str) -> DataFrame:
    p = FD.normalize_structured(Tables(spark, root).feed_responses,
                                columns=["title", "company", "job_id", "salary_max"])
    return p.groupBy(employer_key("company").alias("employer")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct(F.when(F.col("job_id") != "", F.col("job_id"))).alias("jobs"),
        F.count_distinct(lower_strip("title")).alias("titles"),
        F.max("salary_max").alias("max_pay"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))


def distinct_employers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Postings per UTC day (exact) and distinct employers (HyperLogLog++ estimate)."""
    p = FD.normalize_structured(Tables(spark, root).feed_responses, columns=["company"])
    return p.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct(lower_strip("company"), rsd=0.01).cast("double").alias("employers"))


def pay_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of minimum annual pay per term (rank error <= 0.1%)."""
    p = FD.normalize_structured(Tables(spark, root).feed_responses, columns=["salary_min"])
    p = p.where(F.col("salary_min").isNotNull())
    q = F.percentile_approx("salary_min", [0.5, 0.9], 1000)
    return p.groupBy("search_term").agg(F.count(F.lit(1)).alias("n"), q.alias("q")) \
        .select("search_term", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------- the scheduled run

def ingest_run_job(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Item outcomes of the scheduled run; every run when ``run_id`` is None."""
    t = Tables(spark, root)
    return I.ingest_run(t.feed_responses, t.stored_jobs, t.exclusions, t.screen_rules, run_id)


# ---------------------------------------------------------------- every feed in one shape

def canonical_postings_job(spark: SparkSession, root: str) -> DataFrame:
    """Postings of the structured, board, multiboard, job-search and web feeds
    in one canonical shape, one row per item."""
    from jobsieve.operators.canonical import canonical_postings
    from jobsieve.plans.curate import city_table
    t = Tables(spark, root)
    pay = R.terms(R.load_rules(t.screen_rules, "pay_words"))
    return canonical_postings(t.feed_responses, city_table(t.stored_jobs), pay)
