"""How postings changed between sightings, and when employers advertised them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsieve.functions.text import filled, lower_strip
from jobsieve.plans.jobs_feeds import all_feed_postings
from jobsieve.plans.jobs_tables import NO_EMPLOYER
from jobsieve.sources import feeds as FD
from jobsieve.sources.tables import Tables

# Tracked fields by name, with the text that stands for a missing value.
TRACKED = {"company": "Unknown Company", "location": "Location not specified", "salary_max": None, "salary_min": None,
           "title": "No title"}

# Lower-cased texts that stand for a missing title, and the longest pause within a spell.
NO_TITLES = ["no title", "unknown title"]
PAUSE_DAYS = 15


def posting_history(postings: DataFrame) -> DataFrame:
    """One row per version of each posting (job_id, fetched_at, seq and the
    tracked fields).

    A missing value repeats the last known one. A version begins where a tracked
    value differs from the sighting before, letter case and outer white space
    aside; it shows the values as its first sighting has them.
    """
    by_time = Window.partitionBy("job_id").orderBy("fetched_at", "seq")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    seen = postings.where(filled("job_id")).withColumns({
        name: F.last(F.when(F.col(name) != missing, F.col(name)) if missing else F.col(name), ignorenulls=True).over(so_far)
        for name, missing in TRACKED.items()})
    plain = F.struct(*[(lower_strip(name) if missing else F.col(name)).alias(name) for name, missing in TRACKED.items()])
    seen = seen.withColumn("plain", plain)
    new = ~F.col("plain").eqNullSafe(F.lag("plain").over(by_time))
    versions = (seen.withColumn("new", new.cast("int")).withColumn("version", F.sum("new").over(so_far).cast("int"))
                .groupBy("job_id", "version")
                .agg(F.count(F.lit(1)).alias("sightings"),
                     F.min_by(F.struct("fetched_at", "plain", *TRACKED), F.struct("fetched_at", "seq")).alias("first")))
    by_version = Window.partitionBy("job_id").orderBy("version")
    before = F.lag("first.plain").over(by_version)
    changed = F.array_compact(F.array(*[
        F.when(~F.col("first.plain")[name].eqNullSafe(F.col("before")[name]), F.lit(name)) for name in TRACKED]))
    return versions.withColumn("before", before).select(
        "job_id", "version", F.col("first.fetched_at").alias("valid_from"),
        F.lead("first.fetched_at").over(by_version).alias("valid_to"), "sightings",
        *[f"first.{name}" for name in ("title", "company", "location", "salary_min", "salary_max")],
        F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(changed).alias("changed"))


def posting_history_job(spark: SparkSession, root: str) -> DataFrame:
    postings = FD.normalize_structured(Tables(spark, root).feed_responses, columns=["job_id", *TRACKED])
    return posting_history(postings)


def hiring_spells(postings: DataFrame, until: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """Spells in which an employer kept advertising the same title.

    ``postings`` holds title, company, feed and fetched_at. A posting more than
    ``pause_days`` after the one before it starts a new spell. ``until`` is one row
    with the latest fetch time of all, which tells the spells that are still open.
    Postings fetched together are added up first, so the rows of a key that are put
    in order are no more than its fetch times.
    """
    pause = F.expr(f"INTERVAL {pause_days} DAYS")
    keyed = postings.select(lower_strip("company").alias("company"), lower_strip("title").alias("title"), "feed", "fetched_at")
    named = keyed.where(filled("company") & filled("title") & ~F.col("title").isin(NO_TITLES)
                        & ~F.col("company").isin([name.lower() for name in NO_EMPLOYER]))
    seen = named.groupBy("company", "title", "fetched_at").agg(F.count("*").alias("n"), F.collect_set("feed").alias("feeds"))
    order = Window.partitionBy("company", "title").orderBy("fetched_at")
    before = F.lag("fetched_at").over(order)
    seen = seen.withColumn("before", before).withColumn("starts", F.col("before").isNull() | (F.col("fetched_at") > F.col("before") + pause))
    seen = seen.withColumn("spell", F.sum(F.col("starts").cast("int")).over(order).cast("int"))
    gap = F.floor((F.unix_micros("fetched_at") - F.unix_micros("before")) / F.lit(86_400_000_000)).cast("int")
    spells = seen.groupBy("company", "title", "spell").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.sum("n").alias("postings"),
        F.size(F.array_distinct(F.flatten(F.collect_set("feeds")))).alias("feeds"),
        F.max(F.when(F.col("starts"), gap)).alias("gap_days"))
    return spells.join(F.broadcast(until.toDF("_until"))).withColumn("open", F.col("last_seen") >= F.col("_until") - pause).drop("_until")


def hiring_spells_job(spark: SparkSession, root: str) -> DataFrame:
    """Jobs that employers keep advertising again, over all job feeds."""
    t = Tables(spark, root)
    return hiring_spells(all_feed_postings(t), t.feed_responses.agg(F.max("fetched_at")))
