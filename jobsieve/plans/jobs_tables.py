"""Jobs over the stored job, contact, exclusion and rule tables.

Each is a function of (spark, folder) returning a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsieve.functions import derive as DV
from jobsieve.functions import salary as SAL
from jobsieve.functions.text import blank_to_null, domain_of, employer_key, filled, lower_strip, strip_ws
from jobsieve.operators import dedupe as DD
from jobsieve.operators import enrich as EN
from jobsieve.operators import merge as MG
from jobsieve.operators import screens as SC
from jobsieve.operators.graph import connected_components
from jobsieve.operators.ordering import latest_earlier
from jobsieve.sources import feeds as FD
from jobsieve.sources.exports import export_records, unreadable_exports
from jobsieve.sources.tables import Tables


# Stored names that stand for no known employer.
NO_EMPLOYER = ["Unknown Company", "Company not specified", "No company", "Confidential"]

# Days that a run fetches when no earlier run succeeded.
FIRST_LOOKBACK_DAYS = 3


def latest(df: DataFrame, column: str):
    return df.agg(F.max(column)).collect()[0][0]


# ---------------------------------------------------------------- derivations

def salary_range_job(spark: SparkSession, root: str) -> DataFrame:
    j = Tables(spark, root).stored_jobs
    pay = SAL.salary_range("salary")
    return j.select("id", "salary", pay["salary_min"].alias("salary_min"),
                    pay["salary_max"].alias("salary_max"),
                    pay["salary_period"].alias("salary_period"))


def employer_key_job(spark: SparkSession, root: str) -> DataFrame:
    return SC.employer_key_table(Tables(spark, root).stored_jobs)


def employer_domain_job(spark: SparkSession, root: str) -> DataFrame:
    w = Tables(spark, root).website_candidates
    return w.select("company", "rank", "link", domain_of("link").alias("domain"))


def seniority_job(spark: SparkSession, root: str) -> DataFrame:
    j = Tables(spark, root).stored_jobs
    return j.select("id", DV.seniority("title").alias("seniority"))


def placeholder_email_job(spark: SparkSession, root: str) -> DataFrame:
    j = Tables(spark, root).stored_jobs.where(~filled("email"))
    return j.select("id", DV.placeholder_email("title", "location").alias("email"))


def display_fields_job(spark: SparkSession, root: str) -> DataFrame:
    j = Tables(spark, root).stored_jobs
    return j.select("id", DV.pacific_datetime("date_added").alias("added"),
                    DV.pacific_short_date("date_added").alias("short"),
                    DV.excerpt("job_details").alias("excerpt"))


# ---------------------------------------------------------------- screens

def classify_employers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SC.classify_employers(t.stored_jobs, t.screen_rules)


def screen_pay_word_employers_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SC.screen_pay_word_employers(t.stored_jobs.select("id", "company"), t.screen_rules)


def screen_urls_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = SC.screen_urls(t.website_candidates, t.screen_rules, "link")
    return out.select("company", "rank", "link", "blocked", "matched")


def needs_website_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SC.needs_website(t.stored_jobs, t.screen_rules).select("id", "company", "needs")


def history_rescreen_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SC.history_rescreen(t.stored_jobs, t.exclusions, t.screen_rules)


def exclusion_terms_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return SC.exclusion_terms(t.screen_rules, t.exclusions)


def find_by_keyword_job(spark: SparkSession, root: str, keywords=("chef", "manager"),
                        first_only: bool = False) -> DataFrame:
    """Stored jobs whose lower title contains a keyword; optionally only the first."""
    j = Tables(spark, root).stored_jobs
    low = F.lower("title")
    kw = F.lit(None).cast("string")
    for k in reversed([k.lower() for k in keywords]):
        kw = F.when(F.instr(low, k) > 0, F.lit(k)).otherwise(kw)
    out = j.select("id", "title", "date_added", kw.alias("keyword")).where(
        F.col("keyword").isNotNull())
    if first_only:
        out = out.orderBy("date_added", "id").limit(1)
    return out.select("id", "title", "keyword")


# ---------------------------------------------------------------- links and history

def recent_urls_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    j = Tables(spark, root).stored_jobs
    as_of = as_of or latest(j, "date_added")
    return DD.recent_urls(j, as_of)


def stale_jobs_job(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Stored jobs whose link has not been seen in any feed for ``days`` days."""
    t = Tables(spark, root)
    as_of = as_of or latest(t.feed_responses, "fetched_at")
    a = F.lit(as_of).cast("timestamp")
    window_start = a - F.expr(f"INTERVAL {days} DAYS")
    seen = FD.normalize_structured(t.feed_responses, columns=["apply_link"]).where(
        F.col("fetched_at").between(window_start, a)).select(
        strip_ws("apply_link").alias("_seen")).where(F.col("_seen") != "").dropDuplicates()
    j = t.stored_jobs.withColumn("_u", strip_ws("url")).where(
        (F.col("_u") != "") & (F.col("date_added") < window_start))
    stale = j.join(seen, j["_u"] == seen["_seen"], "left_anti")
    secs = F.unix_seconds(a) - F.unix_seconds(F.col("date_added"))
    return stale.select("id", "url", F.floor(secs / 86400).cast("int").alias("days"))


def jobs_added_daily_job(spark: SparkSession, root: str) -> DataFrame:
    j = Tables(spark, root).stored_jobs
    return j.groupBy(F.to_date("date_added").alias("day")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct(lower_strip("company")).alias("employers"),
        F.count_if(F.coalesce(strip_ws("url"), F.lit("")) == "").alias("no_url"))


def employer_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Employers linked by a shared domain or parent, grouped transitively."""
    j = Tables(spark, root).stored_jobs
    nodes = j.select(F.col("company").alias("node")).where(F.col("node").isNotNull()).dropDuplicates()
    linkable = j.where(~F.col("company").isin(NO_EMPLOYER) & F.col("company").isNotNull())
    by_domain = linkable.select(F.col("company").alias("node"),
                                F.concat(F.lit("d:"), F.lower("domain")).alias("attr")).where(
        F.lower("domain") != "")
    by_parent = linkable.select(F.col("company").alias("node"),
                                F.concat(F.lit("p:"), lower_strip("parent_company")).alias("attr")
                                ).where(lower_strip("parent_company") != "")
    labels = connected_components(nodes, by_domain.unionByName(by_parent))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("company"),
                                              F.col("label").alias("group_name"), "size")


# ---------------------------------------------------------------- enrichment

def best_website_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return EN.best_website(t.website_candidates, t.screen_rules)


def enrich_websites_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = EN.enrich_websites(t.stored_jobs, t.website_candidates, t.screen_rules)
    return out.select("id", "company", "website", "found")


def enrichment_rate_job(spark: SparkSession, root: str) -> DataFrame:
    e = enrich_websites_job(spark, root)
    g = e.agg(F.count_if("found").alias("found"), F.count_if(~F.col("found")).alias("not_found"))
    total = F.col("found") + F.col("not_found")
    return g.select("found", "not_found",
                    F.when(total > 0, F.floor(F.col("found") * 100 / total + 0.5)).otherwise(0)
                    .cast("int").alias("percent"))


def rank_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = EN.rank_contacts(t.contact_candidates, t.screen_rules)
    return out.select("domain", "rank", "email", "priority", "generic")


def enrich_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = EN.enrich_contacts(t.stored_jobs, t.contact_candidates, t.screen_rules)
    return out.select("job_id", "email", "priority", "generic", "rank")


def primary_contact_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return EN.primary_contact(t.stored_jobs, t.stored_contacts)


def upsert_contacts_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    as_of = as_of or latest(t.stored_contacts, "last_updated")
    out = MG.upsert_contacts(t.contact_candidates, t.stored_jobs, t.stored_contacts, as_of)
    return out.select("id", "job_id", "email", "name", "title", "last_updated", "action")


# ---------------------------------------------------------------- contacts and jobs

def jobs_with_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    j, c = t.stored_jobs, t.stored_contacts
    out = j.join(c, j["id"] == c["job_id"], "left")
    return out.select(j["id"].alias("job_id"), j["title"], j["company"],
                      c["id"].alias("contact_id"), c["name"].alias("contact_name"),
                      c["email"].alias("contact_email"))


def contacts_per_job_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    counts = t.stored_contacts.where(F.col("job_id").isNotNull()).groupBy(
        F.col("job_id").alias("_j")).agg(F.count(F.lit(1)).alias("contacts"))
    j = t.stored_jobs.join(counts, F.col("id") == F.col("_j"), "left")
    return j.select("id", "title", "company",
                    F.coalesce(F.col("contacts"), F.lit(0)).cast("long").alias("contacts"))


def latest_jobs_job(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The n newest jobs and contacts (ties: larger id first)."""
    t = Tables(spark, root)
    parts = []
    for label, df, name in [("jobs", t.stored_jobs, "title"), ("contacts", t.stored_contacts,
                                                                "email")]:
        top = df.select("id", F.col(name).alias("name"), "date_added") \
            .orderBy(F.col("date_added").desc(), F.col("id").desc()).limit(n)
        w = Window.orderBy(F.col("date_added").desc(), F.col("id").desc())
        parts.append(top.select(F.lit(label).alias("table_name"),
                                F.row_number().over(w).cast("int").alias("pos"),
                                "id", "name", "date_added"))
    return parts[0].unionByName(parts[1])


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("label"), "rows")
             for label, df in [("jobs", t.stored_jobs), ("contacts", t.stored_contacts),
                               ("exclusions", t.exclusions)]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def exclusion_summary_job(spark: SparkSession, root: str) -> DataFrame:
    e = SC.active_exclusions(Tables(spark, root).exclusions)
    g = e.agg(F.count(F.lit(1)).alias("total"),
              F.count_if(F.coalesce(F.col("reason").contains("Fast food"), F.lit(False)))
              .alias("fast_food"),
              F.count_if(F.coalesce(F.col("reason").contains("Budget hotel"), F.lit(False)))
              .alias("budget_hotels"))
    return g.select("total", "fast_food", "budget_hotels",
                    (F.col("total") - F.col("fast_food") - F.col("budget_hotels")).alias("other"))


def purge_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return MG.purge_orphans(t.stored_contacts, t.stored_jobs).select("id", "job_id", "email")


def link_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return MG.link_contacts(t.stored_contacts, t.stored_jobs)


def delete_jobs_job(spark: SparkSession, root: str, ids: list[str] | None = None) -> DataFrame:
    """Contacts left after deleting ``ids`` (default: jobs of active exclusions)."""
    t = Tables(spark, root)
    d = (spark.createDataFrame([(i,) for i in ids], "id string") if ids is not None
         else MG.excluded_job_ids(t.stored_jobs, t.exclusions))
    _, contacts = MG.delete_jobs(t.stored_jobs, t.stored_contacts, d)
    return contacts.select("id", "job_id", "email")


def add_exclusions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = MG.add_exclusions(t.exclusions, t.exclusion_changes)
    return out.select("id", "company_name", "parent_company", "is_active", "reason", "added")


def update_exclusions_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = MG.update_exclusions(t.exclusions, t.exclusion_changes)
    return out.select("id", "company_name", "is_active", "reason", "updated_at")


def lookback_window(run_log: DataFrame) -> DataFrame:
    """Days each run must fetch: since the previous successful run, clamped 1-14."""
    runs = run_log.select("run_id", "started_at", "succeeded")
    r = latest_earlier(runs, "started_at", "run_id", F.col("succeeded"), "started_at", "prev")
    secs = F.unix_micros("started_at") - F.unix_micros("prev")
    days = F.ceil(secs / F.lit(86400.0 * 1e6))
    days = F.when(F.col("prev").isNull(), F.lit(FIRST_LOOKBACK_DAYS)).otherwise(
        F.least(F.lit(14), F.greatest(F.lit(1), days)))
    d = F.col("days")
    snapped = (F.when(d <= 2, 1).when(d <= 5, 3).when(d <= 10, 7).otherwise(14))
    return r.select("run_id", days.cast("int").alias("days")).select(
        "run_id", "days", snapped.cast("int").alias("snapped"))


def lookback_window_job(spark: SparkSession, root: str) -> DataFrame:
    return lookback_window(Tables(spark, root).run_log)


# ---------------------------------------------------------------- exports and merges

def _records(t: Tables) -> DataFrame:
    return export_records(t.export_files)


def enforce_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = MG.enforce_constraints(_records(t), t.stored_jobs)
    return out.select("file_name", "position", "title", "url", "accepted", "reason", "contacts")


def repair_url_collisions_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    as_of = as_of or latest(t.stored_jobs, "date_added")
    out = MG.repair_url_collisions(_records(t), t.stored_jobs, as_of)
    return out.select("file_name", "position", "url", "new_url")


def assign_ids_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return MG.assign_ids(_records(t), t.stored_jobs).select(
        "file_name", "position", "job_id", "email", "existing")


def backfill_export_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out = MG.backfill(_records(t), t.stored_jobs)
    return out.select("file_name", "position", "title", "company", "url", "status", "contacts")


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """One row: inserted jobs, inserted contacts and errors (rejected records plus
    unreadable files)."""
    t = Tables(spark, root)
    checked = MG.backfill(_records(t), t.stored_jobs)
    per_record = checked.select(
        (F.col("status") == "inserted").cast("long").alias("jobs"),
        F.col("contacts").cast("long").alias("contacts"),
        (F.col("status") == "rejected").cast("long").alias("errors"))
    per_file = unreadable_exports(t.export_files).select(
        F.lit(0).cast("long").alias("jobs"), F.lit(0).cast("long").alias("contacts"),
        F.lit(1).cast("long").alias("errors"))
    u = per_record.unionByName(per_file)
    return u.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                   for c in ["jobs", "contacts", "errors"]])


def upsert_jobs_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    as_of = as_of or latest(t.stored_jobs, "last_updated")
    out = MG.upsert_jobs(t.stored_jobs, _records(t), as_of)
    return out.select("id", "title", "company", "location", "salary", "url", "date_added",
                      "last_updated", "action")


def upsert_jobs_by_location_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    as_of = as_of or latest(t.stored_jobs, "last_updated")
    out = MG.upsert_jobs_by_location(t.stored_jobs, _records(t), as_of)
    return out.select("id", "title", "company", "location", "salary", "url", "date_added",
                      "last_updated", "action")


def upsert_jobs_replace_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    as_of = as_of or latest(t.stored_jobs, "last_updated")
    out = MG.upsert_jobs_replace(t.stored_jobs, _records(t), as_of)
    return out.select("id", "title", "company", "location", "url", "date_added",
                      "contacts_last_viewed", "action")


def upsert_jobs_by_url_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    as_of = as_of or latest(t.stored_jobs, "last_updated")
    out = MG.upsert_jobs_by_url(t.stored_jobs, _records(t), as_of)
    return out.select("id", "url", "title", "company", "date_added", "last_updated", "action")


def employer_leads(stored_jobs: DataFrame, stored_contacts: DataFrame, exclusions: DataFrame,
                   rules: DataFrame) -> DataFrame:
    """Lead list: every hiring employer with its jobs and its best contact.

    Employers are told apart by their comparison key. Jobs that current rules
    exclude and placeholder employers are left out; a best contact is a minimum
    over its ranking key, so no employer's contacts are gathered in one task.
    """
    open_jobs = SC.history_rescreen(stored_jobs, exclusions, rules).where(
        F.col("reason").isNull()).select(F.col("id").alias("_open"))
    jobs = stored_jobs.join(open_jobs, F.col("id") == F.col("_open"), "left_semi")
    jobs = (jobs.select("id", employer_key("company").alias("employer"), lower_strip("title").alias("title"), "date_added",
                        F.when(filled("domain"), F.lower("domain")).alias("domain"))
            .where(filled("employer") & ~F.col("employer").isin([employer_key(F.lit(name)) for name in NO_EMPLOYER])))
    totals = jobs.groupBy("employer").agg(
        F.count(F.lit(1)).alias("jobs"), F.countDistinct("title").alias("titles"), F.max("date_added").alias("newest"))
    domains = (jobs.where("domain is not null").groupBy("employer", "domain").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("employer").agg(F.min(F.struct(-F.col("n"), "domain")).alias("d")).select("employer", "d.domain"))

    people = stored_contacts.where(filled("email")).withColumn(
        "priority", EN.contact_priority("title", rules)).withColumn(
        "generic", EN.generic_mailbox("email", rules))
    people = people.select("job_id", "priority", "generic", F.lower("email").alias("email"), F.col("id").alias("contact_id"),
                           blank_to_null(strip_ws("name")).alias("name"), F.col("title").alias("contact_title"))
    best = F.struct("priority", "generic", "email", "contact_id", "name", "contact_title")
    contacts = (people.join(jobs.select("id", "employer"), F.col("job_id") == F.col("id")).groupBy("employer")
                .agg(F.countDistinct("email").alias("contacts"), F.min(best).alias("best")))
    return (totals.join(domains, "employer", "left").join(contacts, "employer", "left")
            .select("employer", "jobs", "titles", "newest", "domain", F.coalesce("contacts", F.lit(0)).alias("contacts"),
                    "best.email", "best.name", "best.contact_title"))


def employer_leads_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return employer_leads(t.stored_jobs, t.stored_contacts, t.exclusions, t.screen_rules)
