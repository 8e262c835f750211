"""Suppress postings whose link was seen in the previous fifteen days of fetch time.

A posting with a link is kept exactly when no other posting with the same link
comes earlier in (fetched_at, seq) order within the horizon; since suppressed
postings count as seen too, that is when its immediate predecessor for the
link is older than the horizon. The result depends only on the data, not on
arrival order: each micro-batch re-decides the links it touches, using the
seen-link state of earlier batches. Decisions are an append-only log, one partition per
micro-batch; the kept postings are the latest decision of each posting. State
older than the horizon plus ``lateness_days`` is dropped: rows that land later
than that are rare, and for their links the log is read instead, so the result
is exact however late a row lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsieve.functions.text import strip_ws
from jobsieve.session import cut_lineage
from jobsieve.sources import feeds as FD
from jobsieve.sources.tables import table_path
from jobsieve.streaming.common import SnapshotTable, run_available, stream_table, work_dir

HORIZON_DAYS = 15
SEEN = "seq bigint, link string, fetched_at timestamp"
DECISION = "seq bigint, link string, fetched_at timestamp, kept boolean, batch int"


def decide_links(rows: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``kept`` to (seq, link, fetched_at) rows holding every posting of their links."""
    w = Window.partitionBy("link").orderBy("fetched_at", "seq")
    prev = F.lag("fetched_at").over(w)
    limit = F.col("fetched_at") - F.expr(f"INTERVAL {horizon_days} DAYS")
    return rows.withColumn("kept", prev.isNull() | (prev < limit))


def posting_links(responses: DataFrame) -> DataFrame:
    p = FD.normalize_structured(responses, columns=["apply_link"])
    return p.select("seq", strip_ws("apply_link").alias("link"), "fetched_at")


def kept_postings(spark: SparkSession, decisions_path: str) -> DataFrame:
    """The kept postings: the latest decision (by batch) of every posting."""
    d = spark.read.schema(DECISION).parquet(decisions_path)
    latest = d.groupBy("seq").agg(
        F.max_by(F.struct("link", "fetched_at", "kept"), "batch").alias("r"))
    return latest.where("r.kept").select("seq", "r.link", "r.fetched_at")


def run_dedupe_stream(spark: SparkSession, source: str, out_dir: str,
                      lateness_days: int = 15, horizon_days: int = HORIZON_DAYS,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream to the end of what has landed and return the kept postings.

    Each micro-batch writes only the decisions it made (its own partition of
    the decision log, replaced on replay) and the seen-link state, which is
    cut to the horizon plus the allowed lateness.
    """
    seen = SnapshotTable(spark, f"{out_dir}/seen", ["seq"], SEEN)
    decisions = f"{out_dir}/decisions"
    landed = stream_table(spark, source, "feed_responses", max_files_per_trigger)

    def sink(responses: DataFrame, batch_id: int) -> None:
        # Copies are dropped per micro-batch: as a streaming step that would
        # keep every response number for ever.
        batch = cut_lineage(posting_links(responses).dropDuplicates(["seq"]))
        prior = seen.current(before=batch_id)
        with_link = batch.where(F.col("link") != "")
        links = with_link.select("link").dropDuplicates()
        touched = prior.join(links, "link", "left_semi").unionByName(with_link)
        reached = prior.agg(F.max("fetched_at")).first()[0]
        if reached is not None:
            late = with_link.where(F.col("fetched_at") < F.lit(reached) - F.expr(f"INTERVAL {lateness_days} DAYS"))
            late = late.select("link").dropDuplicates()
            if not late.isEmpty():
                log = spark.read.schema(DECISION).parquet(decisions).where(F.col("batch") < batch_id)
                touched = touched.unionByName(log.join(late, "link", "left_semi").select(touched.columns))
        touched = touched.dropDuplicates(["seq"])
        decided = decide_links(touched, horizon_days)
        no_link = batch.where(F.col("link") == "").withColumn("kept", F.lit(True))
        decided.unionByName(no_link).write.mode("overwrite").parquet(
            f"{decisions}/batch={batch_id}")
        newest = prior.unionByName(with_link).agg(F.max("fetched_at")).collect()[0][0]
        all_seen = prior.unionByName(with_link).dropDuplicates(["seq"])
        if newest is not None:
            cutoff = F.lit(newest) - F.expr(f"INTERVAL {horizon_days + lateness_days} DAYS")
            all_seen = all_seen.where(F.col("fetched_at") >= cutoff)
        all_seen.write.mode("overwrite").parquet(f"{seen.path}/v={batch_id}")

    run_available(landed.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    return kept_postings(spark, decisions)


def dedupe_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return run_dedupe_stream(spark, table_path(root, "feed_responses"),
                             work_dir(spark, "dedupe_stream"))
