"""The scheduled run as a stream: landed structured responses, run by run.

Each micro-batch stores the compact pages it brings (bodies parsed once,
reduced to the posting fields), finds the runs it touched and settles every run
from the earliest touched one onward, all together. Each run is checked against
the stored jobs plus the postings that earlier runs marked new (added at their
run's start), so a row that lands late still belongs to its own run and the
final outcome table equals running the batch job run after run. Outputs are partitioned by run and each batch rewrites only the
runs it redid: the outcomes, the run summaries and the jobs it added (the
jobs table is the stored jobs plus these). Exclusions are re-read in every
batch. Replays and restarts give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.operators.merge import stable_id
from jobsieve.plans import ingest as I
from jobsieve.sources.tables import read_table, table_path
from jobsieve.streaming.common import RunTable, by_run, run_available, stream_table, work_dir

OUTCOME = ("run_id string, seq bigint, title string, company string, apply_link string, "
           "outcome string, run_start timestamp")
RUNS = "run_id string, run_start timestamp, processed bigint, new bigint"
ADDED = "id string, title string, company string, url string, date_added timestamp, run_id string"


def history_rows(new_postings: DataFrame, keep: tuple = ()) -> DataFrame:
    """New postings in the shape the history checks read (plus ``keep``)."""
    return new_postings.select(stable_id("j", "title", "company").alias("id"), "title", "company",
                               F.col("apply_link").alias("url"),
                               F.col("run_start").alias("date_added"), *keep)


def run_ingest_stream(spark: SparkSession, source: str, root: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    outcomes = RunTable(spark, f"{out_dir}/outcomes", OUTCOME)
    runs = RunTable(spark, f"{out_dir}/runs", RUNS)
    added_jobs = RunTable(spark, f"{out_dir}/jobs_added", ADDED)
    landed = f"{out_dir}/landed"
    stream = stream_table(spark, source, "feed_responses", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        I.compact_pages(batch).write.mode("overwrite").parquet(f"{landed}/pages/batch={batch_id}")
        I.run_starts(batch).write.mode("overwrite").parquet(f"{landed}/starts/batch={batch_id}")
        all_pages = _read_batches(spark, f"{landed}/pages", batch_id)
        starts = (_read_batches(spark, f"{landed}/starts", batch_id)
                  .groupBy("run_id").agg(F.min("run_start").alias("run_start")))
        touched = (_read_batches(spark, f"{landed}/starts", batch_id, only=batch_id)
                   .select("run_id").dropDuplicates())
        first = starts.join(touched, "run_id", "left_semi").agg(F.min("run_start")).first()[0]
        if first is None:
            return
        stored = read_table(spark, root, "stored_jobs").select("id", "title", "company", "url",
                                                              "date_added")
        exclusions = read_table(spark, root, "exclusions")
        rules = read_table(spark, root, "screen_rules")
        # Runs before ``first`` are not rewritten by this batch, so their
        # outcomes can be read even when a failed attempt of it left others.
        prior = outcomes.current()
        earlier_new = prior.where((F.col("outcome") == "new") & (F.col("run_start") < F.lit(first)))
        history = stored.unionByName(history_rows(earlier_new))
        redone = starts.where(F.col("run_start") >= F.lit(first))
        items = I.read_pages(all_pages.join(redone.select("run_id"), "run_id", "left_semi"))
        settled = I.settle_runs(I.check_items(items, redone, history, exclusions, rules).select(
            "run_id", "seq", "title", "company", "apply_link", "run_start", *I.CHECKED))
        recomputed = by_run(settled.select("run_id", "seq", "title", "company", "apply_link", "outcome", "run_start"))
        outcomes.write(recomputed)
        summary = recomputed.groupBy("run_id").agg(
            F.min("run_start").alias("run_start"), F.count(F.lit(1)).alias("processed"),
            F.count_if(F.col("outcome") == "new").alias("new"))
        runs.write(summary)
        # The jobs table is the stored jobs plus these rows: a new posting's key
        # is absent from the history it was checked against, so its merge is an
        # insert, written with its run.
        new_jobs = recomputed.where(F.col("outcome") == "new")
        added_jobs.write(history_rows(new_jobs, keep=("run_id",)))

    run_available(stream.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return outcomes.current()


def _read_batches(spark: SparkSession, path: str, upto: int,
                  only: int | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    df = df.where(F.col("batch") <= upto) if only is None else df.where(F.col("batch") == only)
    return df.drop("batch")


def ingest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    out = run_ingest_stream(spark, table_path(root, "feed_responses"), root,
                            work_dir(spark, "ingest_stream"))
    return out.select("run_id", "seq", "title", "company", "apply_link", "outcome")
