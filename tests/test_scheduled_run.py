"""The scheduled run's writes: complete, consistent and safe to repeat."""

import tempfile

from pyspark.sql import functions as F
from jobsieve.plans import scheduled_run as SR
from jobsieve.sources.tables import read_table


def _runs_in_order(spark, root):
    r = read_table(spark, root, "feed_responses").where(F.col("feed") == "structured")
    rows = r.groupBy("run_id").agg(F.min("fetched_at").alias("s")).orderBy("s", "run_id").collect()
    return [x.run_id for x in rows]


def _count(spark, out, name, run_id=None):
    df = spark.read.parquet(f"{out}/{name}")
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df.count()


def test_failed_run_is_logged_and_cursor_stays(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _runs_in_order(spark, sf001)[0]
    SR.run_collection(spark, sf001, out, first)
    broken = f"{out}/no-such-jobs-table"
    try:
        SR.run_collection(spark, sf001, out, "another-run", jobs_path=broken)
    except Exception:
        pass
    else:
        raise AssertionError("a run over a missing jobs table must fail")
    assert SR.last_successful_run(spark, out).run_id == first
    failed = spark.read.parquet(f"{out}/run_log").where(F.col("run_id") == "another-run").first()
    assert failed is not None and failed.succeeded is False
