"""What paid searches are worth: how precise each one is and what it adds.

Both reports read the structured feed's postings once and shuffle only compact
keys, never bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsieve.operators.dedupe import posting_key
from jobsieve.plans.jobs_tables import FIRST_LOOKBACK_DAYS, lookback_window
from jobsieve.session import cut_lineage
from jobsieve.sources import feeds as FD
from jobsieve.sources.tables import Tables

ANYWHERE = "United States"


def search_precision(postings: DataFrame, run_log: DataFrame) -> DataFrame:
    """Per search: postings returned, and how many miss its title, place or age.

    ``postings`` needs run_id, search_term, search_location, fetched_at, title,
    location and posted_at. A posting may miss several; ``matched`` counts those
    that miss none. A search without a place asked for any place, a posting
    without a readable date is not too old, and a run without a log entry looked
    back as far as a first run does.
    """
    days = lookback_window(run_log).select(F.col("run_id").alias("_run"), "days")
    p = postings.withColumn("search_term", F.coalesce("search_term", F.lit(""))).withColumn(
        "search_location", F.coalesce("search_location", F.lit(ANYWHERE)))
    p = p.join(days, F.col("run_id") == F.col("_run"), "left")

    place = F.lower("search_location")
    posted = F.when(F.col("posted_at").rlike(r"^\s*\d{4}-\d\d-\d\d"), F.col("posted_at").try_cast("timestamp"))
    age = F.unix_micros("fetched_at") - F.unix_micros(posted)
    allowed = F.coalesce("days", F.lit(FIRST_LOOKBACK_DAYS)) * F.lit(86_400_000_000)
    p = p.select(
        "search_term", "search_location",
        (~F.lower("title").contains(F.lower("search_term"))).alias("off_title"),
        ((place != ANYWHERE.lower()) & ~F.lower("location").contains(place)).alias("off_place"),
        F.coalesce(age > allowed, F.lit(False)).alias("too_old"))
    misses = ["off_title", "off_place", "too_old"]
    return p.groupBy("search_term", "search_location").agg(
        F.count(F.lit(1)).alias("returned"), *[F.count_if(m).alias(m) for m in misses],
        F.count_if(~F.greatest(*misses)).alias("matched"))


def search_plan(postings: DataFrame) -> DataFrame:
    """Search terms in the order in which they add most jobs to those before them.

    ``postings`` needs search_term, title and company; a job is a title and
    employer, whatever their case. Jobs found by the same set of terms are
    counted together first, so each choice reads those counts and not the jobs.
    The driver sees one term per choice; terms that add nothing follow in order.
    """
    found = postings.select(F.coalesce("search_term", F.lit("")).alias("term"),
                            *[key.alias(name) for name, key in posting_key().items()])
    sets = (found.groupBy("title_key", "company_key").agg(F.sort_array(F.collect_set("term")).alias("terms"))
            .groupBy("terms").agg(F.count(F.lit(1)).alias("jobs")))
    sets = cut_lineage(sets)

    chosen: list[tuple[int, str, int]] = []
    left = sets
    while best := (left.select(F.explode("terms").alias("term"), "jobs").groupBy("term")
                   .agg(F.sum("jobs").alias("added")).orderBy(F.desc("added"), "term").first()):
        chosen.append((len(chosen) + 1, best.term, best.added))
        left = left.where(~F.array_contains("terms", best.term))

    placed = sets.sparkSession.createDataFrame(chosen, "place int, placed string, added long")
    totals = sets.select(F.explode("terms").alias("search_term"), "jobs").groupBy("search_term").agg(
        F.sum("jobs").alias("found"))
    # One row per search term from here on.
    order = Window.orderBy(F.asc_nulls_last("place"), "search_term")
    plan = totals.join(placed, F.col("search_term") == F.col("placed"), "left").select(
        F.row_number().over(order).alias("pos"), "search_term", "found",
        F.coalesce("added", F.lit(0)).alias("added"),
        F.sum(F.coalesce("added", F.lit(0))).over(order).alias("total"))
    everything = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return plan.withColumn("share", F.col("total") / F.max("total").over(everything))


# ---------------------------------------------------------------- (spark, folder) jobs

def search_precision_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    postings = FD.normalize_structured(t.feed_responses, columns=["title", "location", "posted_at"])
    return search_precision(postings, t.run_log)


def search_plan_job(spark: SparkSession, root: str) -> DataFrame:
    return search_plan(FD.normalize_structured(Tables(spark, root).feed_responses, columns=["title", "company"]))
