"""Jobs that change the stored tables and write what they become.

Each write goes to a new snapshot folder, so the tables being read stay intact
and repeating a job replaces only its own snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.operators import merge as MG
from jobsieve.plans.jobs_tables import backfill_report
from jobsieve.sources.exports import export_records, unreadable_exports
from jobsieve.sources.tables import Tables


def backfill_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """The job and contact rows that loading the exported files adds."""
    t = Tables(spark, root)
    return MG.backfill_rows(MG.backfill(export_records(t.export_files), t.stored_jobs))


def load_exports(spark: SparkSession, root: str, out_dir: str, load: str, as_of) -> DataFrame:
    """Append the exported files to the jobs and contacts tables.

    Writes the next ``jobs`` and ``contacts`` tables and the unreadable files as
    ``errors`` below ``out_dir``; returns one row of inserted jobs, contacts and errors.
    """
    t = Tables(spark, root)
    jobs, contacts = MG.backfill_tables(backfill_tables_job(spark, root), as_of)
    MG.write_snapshot(t.stored_jobs.unionByName(jobs, allowMissingColumns=True), f"{out_dir}/jobs", load)
    MG.write_snapshot(t.stored_contacts.unionByName(contacts, allowMissingColumns=True), f"{out_dir}/contacts", load)
    MG.write_snapshot(unreadable_exports(t.export_files), f"{out_dir}/errors", load)
    return backfill_report(spark, root)


def apply_exclusion_edits_job(spark: SparkSession, root: str) -> DataFrame:
    """What pending edits to the exclusion list change for every stored job."""
    t = Tables(spark, root)
    edited = MG.update_exclusions(t.exclusions, t.exclusion_changes)
    return MG.exclusion_effects(t.stored_jobs, t.stored_contacts, t.exclusions, edited)


def write_exclusion_edits(spark: SparkSession, root: str, out_dir: str, load: str) -> None:
    """Write the edited exclusion list, and the jobs and contacts tables without
    the jobs of excluded employers; contacts of no job stay."""
    t = Tables(spark, root)
    gone = apply_exclusion_edits_job(spark, root).where("after").select("id")
    jobs, contacts = MG.delete_jobs(t.stored_jobs, t.stored_contacts, gone)
    MG.write_snapshot(MG.update_exclusions(t.exclusions, t.exclusion_changes), f"{out_dir}/exclusions", load)
    MG.write_snapshot(jobs, f"{out_dir}/jobs", load)
    MG.write_snapshot(contacts, f"{out_dir}/contacts", load)


def write_deletion(spark: SparkSession, root: str, out_dir: str, load: str, ids: DataFrame) -> None:
    """Write the jobs table without the jobs in ``ids``, and the contacts table
    without their contacts."""
    t = Tables(spark, root)
    jobs, contacts = MG.delete_jobs(t.stored_jobs, t.stored_contacts, ids)
    MG.write_snapshot(jobs, f"{out_dir}/jobs", load)
    MG.write_snapshot(contacts, f"{out_dir}/contacts", load)
