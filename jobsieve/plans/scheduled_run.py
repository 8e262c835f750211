"""The scheduled collection run end to end, with its writes.

``run_collection`` takes one run's landed structured responses through the
whole job and stores what it produces below an output folder:

``outcomes/``    the fate of every item (partitioned by run_id);
``quarantine/``  failed responses as (city, term, status, message) records;
``records/``     output records of the new postings, with employer websites and,
                 for those that the jobs table's rules reject, the reason;
``jobs/``        the next snapshot of the jobs table, accepted postings added;
``contacts/``    the next snapshot of the contacts table with the contacts
                 found for the jobs this run inserted;
``run_log/``     one row per run: start, end, success flag, queries, errors;
``digest/``      the run's report (subject, counts and an HTML body);
``cursor/``      the last successful run, advanced only when every step
                 above has been written.

Every per-run output is a partition ``run_id=<run>`` written with dynamic
partition overwrite, and the jobs snapshot is named after the run, so
running a run again replaces its own outputs and never duplicates them. The
outcome table is written first and read back, which cuts the lineage: the
later steps read a small stored table instead of re-parsing the responses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.plans import ingest as I
from jobsieve.plans import run_outputs as RO
from jobsieve.plans import runs as RN
from jobsieve.sources import feeds as FD
from jobsieve.sources.tables import ERROR_RECORD, read_table

ERRORS_TYPE = f"array<{ERROR_RECORD.simpleString()}>"


@dataclass
class RunOutput:
    """Where one run's outputs were written."""
    run_id: str
    out_dir: str
    jobs_snapshot: str
    succeeded: bool

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.out_dir}/{name}").where(F.col("run_id") == self.run_id)


def _write_run_partition(df: DataFrame, path: str) -> None:
    """Replace this run's partition of a table, leaving other runs alone."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def run_collection(spark: SparkSession, root: str, out_dir: str, run_id: str,
                   jobs_path: str | None = None, test_mode: bool = False,
                   floor: float = I.PAY_FLOOR, contacts_path: str | None = None) -> RunOutput:
    """Run the scheduled collection for ``run_id`` and store its outputs.

    ``root`` holds the landed tables; ``jobs_path`` and ``contacts_path`` are
    the tables to merge into (default: the landed ``stored_jobs`` and
    ``stored_contacts``). The cursor moves only when
    every write of the run succeeded; a failure still logs the run as failed.
    """
    out_dir = out_dir.rstrip("/")
    responses = read_table(spark, root, "feed_responses").where(F.col("run_id") == run_id)
    exclusions = read_table(spark, root, "exclusions")
    rules = read_table(spark, root, "screen_rules")
    candidates = read_table(spark, root, "website_candidates")
    starts = I.run_starts(responses)
    started = starts.first()
    run_start = started.run_start if started else None
    jobs_snapshot = f"{out_dir}/jobs/snapshot={run_id}"
    if jobs_path and jobs_path.rstrip("/") == jobs_snapshot:
        raise ValueError("a run cannot merge into its own jobs snapshot")

    succeeded = False
    try:
        stored = (spark.read.parquet(jobs_path) if jobs_path
                  else read_table(spark, root, "stored_jobs"))
        outcomes = I.ingest_outcomes(responses, stored, exclusions, rules, floor=floor)
        _write_run_partition(outcomes, f"{out_dir}/outcomes")
        out = spark.read.parquet(f"{out_dir}/outcomes").where(F.col("run_id") == run_id)

        _write_run_partition(FD.response_errors(responses), f"{out_dir}/quarantine")

        records = RO.run_records(out, responses, candidates, rules)
        checked = RO.checked_records(records, stored)
        _write_run_partition(checked, f"{out_dir}/records")
        accepted = spark.read.parquet(f"{out_dir}/records").where((F.col("run_id") == run_id) & F.col("accepted"))

        people = read_table(spark, root, "contact_candidates")
        found = RO.run_contacts(accepted, people, rules)
        contacts = spark.read.parquet(contacts_path) if contacts_path else read_table(spark, root, "stored_contacts")
        next_jobs, next_contacts = RO.next_tables(accepted, found, stored, contacts)
        next_jobs.write.mode("overwrite").parquet(jobs_snapshot)
        next_contacts.write.mode("overwrite").parquet(f"{out_dir}/contacts/snapshot={run_id}")

        # The log row already holds the failed responses, so the digest gets none.
        log = _log_row(responses, run_id, run_start, True)
        summary = RN.run_summary(out, log)
        top = RN.with_contact_counts(RN.top_per_section(out, responses), candidates, people, rules)
        digest = RN.run_digest(summary, top, responses.where(F.lit(False)), test_mode)
        _write_run_partition(digest, f"{out_dir}/digest")

        last = last_successful_run(spark, out_dir)
        if last is None or run_start is None or last.run_start is None or last.run_start <= run_start:
            cursor = spark.createDataFrame([(run_id, run_start)], "run_id string, run_start timestamp")
            cursor.write.mode("overwrite").parquet(f"{out_dir}/cursor")
        succeeded = True
    finally:
        _write_run_partition(_log_row(responses, run_id, run_start, succeeded), f"{out_dir}/run_log")
    return RunOutput(run_id, out_dir, jobs_snapshot, succeeded)


def _log_row(responses: DataFrame, run_id: str, run_start, succeeded: bool) -> DataFrame:
    """The run's log row: queries searched and failed responses."""
    # One pass: searched terms and end time from the responses, error records
    # from the failed ones (copies once); a run has a bounded number of pages.
    errors = FD.response_errors(responses).select(
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("string").alias("search_term"),
        F.struct("city", "search_term", "status", "message").alias("e"))
    seen = responses.select("fetched_at", "search_term", F.lit(None).cast(
        ERROR_RECORD.simpleString()).alias("e"))
    row = seen.unionByName(errors).agg(
        F.max("fetched_at").alias("ended_at"),
        F.array_sort(F.collect_set("search_term")).alias("queries"),
        F.collect_list("e").alias("errors"))
    return row.select(
        F.lit(run_id).alias("run_id"), F.lit(run_start).cast("timestamp").alias("started_at"),
        F.when(F.lit(succeeded), F.col("ended_at")).alias("ended_at"),
        F.lit(succeeded).alias("succeeded"), "queries",
        F.coalesce(F.col("errors"), F.array().cast(ERRORS_TYPE)).cast(ERRORS_TYPE).alias("errors"))


def last_successful_run(spark: SparkSession, out_dir: str):
    """The cursor: (run_id, run_start) of the last successful run, or None."""
    try:
        rows = spark.read.parquet(f"{out_dir.rstrip('/')}/cursor").collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return rows[0] if rows else None
