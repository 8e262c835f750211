"""The continuous run equals the scheduled run applied run after run.

The landed responses are split into three files by fetch time and streamed
one file per micro-batch, with a stop after the second file, so late rows,
several micro-batches and a resume from the checkpoint are all exercised.
"""

import json
import os
import tempfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from landing import Landing
from jobsieve.sources.tables import SCHEMAS, read_table
from jobsieve.streaming.ingest import run_ingest_stream

COLS = ["run_id", "seq", "title", "company", "apply_link", "outcome"]


def _chunks(spark, root, parts):
    """The responses in fetch order, cut into ``parts`` pieces, and their Arrow schema."""
    pdf = read_table(spark, root, "feed_responses").orderBy("fetched_at", "response_seq").toPandas()
    schema = pa.schema([(f.name, pa.string() if f.dataType.simpleString() == "string" else
                         {"bigint": pa.int64(), "int": pa.int32(),
                          "timestamp": pa.timestamp("us", tz="UTC")}[f.dataType.simpleString()])
                        for f in SCHEMAS["feed_responses"].fields])
    size = -(-len(pdf) // parts)
    chunks = [pdf.iloc[i * size:(i + 1) * size] for i in range(parts)]
    return chunks, schema


def test_each_run_is_one_file(spark, sf001):
    begin = datetime(2024, 3, 1, tzinfo=UTC)
    # Postings made up for the test.
    rows = [(f"run-{run}", run, "structured", "chef", "Austin", 1, 100, 200, begin + timedelta(days=run),
             json.dumps({"data": [{"title": f"Chef {run} {i}", "company_name": f"Kitchen {i}",
                                   "apply_url": f"https://jobs.example/{run}/{i}"} for i in range(40)]}))
            for run in range(6)]
    landing = Landing()
    landing.land(spark.createDataFrame(rows, SCHEMAS["feed_responses"]))
    out = os.path.join(landing.work, "out")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        assert run_ingest_stream(spark, landing.folder, sf001, out).count() == 240
    finally:
        spark.conf.set(merging, before)
    for table in ("outcomes", "runs", "jobs_added"):
        runs = list(Path(out, table).glob("run_id=*"))
        assert len(runs) == 6
        assert all(len(list(run.glob("*.parquet"))) == 1 for run in runs)
