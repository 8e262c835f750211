"""What a scheduled run leaves behind: output records, new jobs and their contacts.

Every function works on one run or on all runs at once, each on its own; a
posting is named by its run and ``seq``. Only new postings, a small share of
what a run reads, are joined with their long descriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions.salary import numeric_or_text_pay
from jobsieve.functions.text import blank_to_null, domain_of, strip_ws
from jobsieve.operators import merge as MG
from jobsieve.operators.enrich import enrich_contacts, enrich_websites
from jobsieve.plans import ingest as I
from jobsieve.session import cut_lineage
from jobsieve.sources import feeds as FD
from jobsieve.sources.tables import Tables

LINKS = "array<struct<link:string,source:string>>"
HIGHLIGHTS = "array<struct<title:string,items:array<string>>>"
NO_CONTACTS = "array<struct<email:string>>"


def with_websites(postings: DataFrame, candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the employer's ``website`` and its ``domain``: the posting's own
    ``company_website``, else the employer's best search result."""
    found = enrich_websites(postings.withColumn("parent_url", F.col("company_website")), candidates, rules)
    return (found.drop("parent_url", "needs", "found").withColumn("website", blank_to_null("website"))
            .withColumn("domain", domain_of("website")))


def run_records(outcomes: DataFrame, responses: DataFrame, candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Output records of the new postings among a run's ``outcomes``."""
    texts = FD.normalize_structured(responses, columns=["description"]).select("seq", "description")
    new = with_websites(outcomes.where(F.col("outcome") == "new").join(texts, "seq"), candidates, rules)
    pay = numeric_or_text_pay("salary", "salary_min", "salary_max")
    link = F.struct(F.col("apply_link").alias("link"), F.lit("structured").alias("source"))
    return new.select(
        "run_id", "seq", "title", "company", "location", "description", "salary",
        *[pay[c].alias(c) for c in ("salary_min", "salary_max", "salary_period")], "skills", "job_id", "experience_level",
        "posted_at", "apply_link", "website", "domain", "schedule", F.col("schedule").alias("job_type"),
        F.lit("structured").alias("source"), F.col("fetched_at").alias("scraped_at"),
        F.col("posted_at").alias("job_board_date_added"), F.array().cast(HIGHLIGHTS).alias("job_highlights"),
        F.when(F.col("apply_link") != "", F.array(link)).otherwise(F.array().cast(LINKS)).alias("apply_links"), "run_start")


def checked_records(records: DataFrame, stored_jobs: DataFrame) -> DataFrame:
    """Records with ``accepted`` and ``reason`` by the jobs table's rules, a run's
    records taken in ``seq`` order."""
    batch = records.withColumn("file_name", F.col("run_id")).withColumn("position", F.col("seq")).withColumn(
        "emails", F.array().cast(NO_CONTACTS))
    return MG.enforce_constraints(batch, stored_jobs, within="run_id").drop("file_name", "position", "emails", "contacts")


def run_contacts(jobs: DataFrame, candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Ranked contacts of postings (run_id, seq, company, domain), each address once."""
    found = enrich_contacts(jobs.select(F.struct("run_id", "seq").alias("id"), "company", "domain"), candidates, rules)
    return found.select(
        "job_id.run_id", "job_id.seq", F.col("rank").cast("int").alias("rank"), F.lower("email").alias("email"),
        blank_to_null(strip_ws(F.concat_ws(" ", "first_name", "last_name"))).alias("name"), F.col("position").alias("title"))


def next_tables(accepted: DataFrame, contacts: DataFrame, stored_jobs: DataFrame,
                stored_contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The jobs and contacts tables after a run: stored rows unchanged, plus the
    run's jobs, with their first contact, and those jobs' contacts.

    A job's id follows from its title and employer and a contact's from its job
    and address, so adding the same run again adds no row.
    """
    first = contacts.where(F.col("rank") == 1).select(
        "run_id", "seq", F.col("name").alias("contact_name"), F.col("title").alias("contact_title"), "email")
    jobs = accepted.join(first, ["run_id", "seq"], "left").select(
        "run_id", "seq", MG.stable_id("j", "title", "company").alias("id"), "title", "company", "location", "salary",
        blank_to_null("apply_link").alias("url"), F.col("description").alias("job_details"), "domain",
        F.col("website").alias("parent_url"), "job_board_date_added", "contact_name", "contact_title", "email",
        F.col("run_start").alias("date_added"), F.col("run_start").alias("last_updated"))
    people = contacts.join(jobs.select("run_id", "seq", F.col("id").alias("job_id"), "company", "domain", "date_added",
                                       "last_updated"), ["run_id", "seq"])
    people = people.withColumn("id", MG.stable_id("c", "job_id", "email")).drop("run_id", "seq", "rank")

    def plus(stored: DataFrame, new: DataFrame) -> DataFrame:
        kept = stored.join(new.select("id"), "id", "left_anti").select(stored.columns)
        return kept.unionByName(new, allowMissingColumns=True).select(stored.columns)
    return plus(stored_jobs, jobs.drop("run_id", "seq")), plus(stored_contacts, people)


def _all_records(t: Tables) -> DataFrame:
    outcomes = I.ingest_outcomes(t.feed_responses, t.stored_jobs, t.exclusions, t.screen_rules)
    return run_records(outcomes, t.feed_responses, t.website_candidates, t.screen_rules)


# ---------------------------------------------------------------- (spark, folder) jobs

def scheduled_run_outputs_job(spark: SparkSession, root: str) -> DataFrame:
    """Every run's output records, the jobs it adds and its log figures."""
    t = Tables(spark, root)
    records = cut_lineage(_all_records(t))
    shown = ["run_id", "seq", "title", "company", "location", "description", "salary", "salary_min", "salary_max",
             "salary_period", "skills", "job_id", "experience_level", "posted_at", "apply_link", "website", "domain"]
    jobs = cut_lineage(checked_records(records, t.stored_jobs).where("accepted").select(
        "run_id", "seq", "title", "company", "location", "description", "salary",
        blank_to_null("apply_link").alias("apply_link"), "website", "domain"))
    failed = F.when(~FD.ok_status(), F.col("response_seq"))
    runs = t.feed_responses.where(F.col("feed") == "structured").groupBy("run_id").agg(F.count_distinct(failed).alias("errors"))
    added = jobs.groupBy("run_id").agg(F.count(F.lit(1)).alias("_added"))
    runs = runs.join(added, "run_id", "left").select(
        "run_id", (F.lit(t.stored_jobs.count()) + F.coalesce("_added", F.lit(0))).alias("jobs"), "errors")
    parts = [part.withColumn("output", F.lit(name)) for name, part in
             [("record", records.select(shown)), ("job", jobs), ("run", runs)]]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return out.select("run_id", "output", *shown[1:], "jobs", "errors")


def contact_upsert_from_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """The contacts that every run adds for the jobs it stores."""
    t = Tables(spark, root)
    jobs = checked_records(_all_records(t), t.stored_jobs).where("accepted").select("run_id", "seq", "company", "domain")
    return run_contacts(cut_lineage(jobs), t.contact_candidates, t.screen_rules)
