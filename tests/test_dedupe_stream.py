"""The link de-duplication stream gives the same postings whatever the arrival order."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from jobsieve.plans.sql import reference_sql
from jobsieve.sources.tables import SCHEMAS, read_table
from jobsieve.streaming.links import run_dedupe_stream

from compare import duck, norm


def test_out_of_order_batches_with_resume_match_batch_statement(spark, sf001):
    pdf = read_table(spark, sf001, "feed_responses").orderBy("response_seq").toPandas()
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(),
             "timestamp": pa.timestamp("us", tz="UTC")}
    schema = pa.schema([(f.name, types[f.dataType.simpleString()])
                        for f in SCHEMAS["feed_responses"].fields])
    # Newest responses land first, the oldest last: rows arrive up to the
    # whole span of the data late, far beyond what the state remembers.
    pdf = pdf.sort_values("fetched_at", ascending=False)
    lateness = 5
    size = -(-len(pdf) // 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "landed")
    os.makedirs(source)

    def land(i):
        path = os.path.join(source, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pandas(pdf.iloc[i * size:(i + 1) * size], schema=schema,
                                            preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))

    out = os.path.join(work, "out")
    land(0)
    land(1)
    run_dedupe_stream(spark, source, out, lateness_days=lateness, max_files_per_trigger=1)
    land(2)
    got = run_dedupe_stream(spark, source, out, lateness_days=lateness, max_files_per_trigger=1)
    got = sorted(tuple(norm(r[c]) for c in ["seq", "link", "fetched_at"]) for r in got.collect())
    want = sorted(tuple(norm(v) for v in r)
                  for r in duck(sf001).execute(reference_sql("dedupe_stream")).fetchall())
    assert got == want
