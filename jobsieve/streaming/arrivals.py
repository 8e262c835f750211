"""Landed responses, items and failures per feed in hourly windows of fetch time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.sources import feeds as FD
from jobsieve.sources.tables import table_path
from jobsieve.streaming.common import SnapshotTable, run_available, stream_table, work_dir

RESULT = "feed string, window_start timestamp, responses bigint, failed bigint, items bigint"


def arrival_counts(responses: DataFrame) -> DataFrame:
    """Per (feed, UTC hour of fetched_at): responses, failed responses and items.

    Identical landed copies count once. Without a watermark every window
    stays open, so a response counts in its own hour however late it lands;
    the state is one row per (feed, hour) plus the seen response keys.
    """
    r = responses.select("response_seq", "feed", "fetched_at", "status", "body")
    r = r.dropDuplicates(["response_seq"])
    r = r.select("feed", "fetched_at", FD.failed().alias("is_failed"),
                 FD.page_items_count(F.try_parse_json("body"), F.col("feed")).alias("n"))
    g = r.groupBy("feed", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("is_failed").alias("failed"),
        F.sum("n").cast("long").alias("items"))
    return g.select("feed", F.col("w.start").alias("window_start"), "responses", "failed", "items")


def run_arrivals_stream(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the windowed count stream over ``source``; updated windows are merged
    into a snapshot table under ``out_dir`` after each micro-batch."""
    table = SnapshotTable(spark, f"{out_dir}/result", ["feed", "window_start"], RESULT)
    counts = arrival_counts(stream_table(spark, source, "feed_responses", max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink),
                  f"{out_dir}/checkpoint")
    return table.current()


def arrivals_by_window_job(spark: SparkSession, root: str) -> DataFrame:
    return run_arrivals_stream(spark, table_path(root, "feed_responses"),
                               work_dir(spark, "arrivals_by_window"))
