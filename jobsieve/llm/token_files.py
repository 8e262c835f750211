"""Token ids of a corpus as flat binary files for memory-mapped training reads.

A token folder holds, per shard, ``.tokens`` (all ids of its documents one
after another, unsigned 16-bit where the vocabulary fits, else 32-bit),
``.offsets`` (64-bit start of each document in the shard and the shard's end)
and ``.ids`` (64-bit document ids), all little-endian. The Parquet table
``manifest`` names the shards in order. A shard's base, its place in the whole
corpus, is the sum of the tokens of the shards before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsieve.llm.tokens import TokenizerFile
from jobsieve.llm.words import slices

# Stands for a null document id in the ``.ids`` files.
NO_ID = -(1 << 63)

_MANIFEST = "shard int, file string, token_bytes int, n_docs long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = 2) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to
    ``folder`` in ascending order of the integer ``doc_id``.

    ``folder`` must be storage that all executors share, as a path or URI that
    Arrow's filesystems open. Null ids come first, rows of equal id are ordered
    by a hash of their text, a null text is empty (one end id), other columns
    are ignored, and an empty table leaves a manifest without rows. Every task
    attempt writes files of its own name and the manifest lists only those of
    the attempts that counted, so lost executors leave no trace in the result.
    """
    file = TokenizerFile(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = file.encoder()
        width = 2 if max(encoder.size - 1, end_id) < 1 << 16 else 4
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid4().hex}"
        store, path = fs.FileSystem.from_uri(folder)
        at, count = 0, 0
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out = [store.open_output_stream(f"{path}/{name}.{kind}") for kind in ("tokens", "offsets", "ids")]
            tokens, offsets, ids = out
            ids.write(batch.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                      .astype("<i8").tobytes())
            for part in slices(batch.column(1)):
                sizes, found = encoder.encode(part)
                sizes += 1
                with_ends = np.full(sizes.sum(), end_id, f"<u{width}")
                inside = np.ones(len(with_ends), bool)
                inside[np.cumsum(sizes) - 1] = False
                with_ends[inside] = found
                tokens.write(with_ends.tobytes())
                offsets.write((at + np.cumsum(sizes) - sizes).astype("<i8").tobytes())
                at += int(sizes.sum())
                count += len(sizes)
        if out is not None:
            out[1].write(at.to_bytes(8, "little"))
            for stream in out:
                stream.close()
            yield pa.RecordBatch.from_pylist([{
                "shard": shard, "file": name, "token_bytes": width, "n_docs": count, "n_tokens": at}],
                pa.schema([("shard", pa.int32()), ("file", pa.string()), ("token_bytes", pa.int32()),
                           ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    tie = F.xxhash64("text")
    (rows.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
     .mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest"))


def map_token_files(spark: SparkSession, folder: str,
                    function: Callable[[np.ndarray], object], returns: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it),
    n_tokens (with the end id) and ``value``, the SQL type ``returns``, which
    ``function`` makes of the document's ids as they lie in the mapped file."""
    shards = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    schema = f"doc_id long, start long, n_tokens long, value {returns}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens, offsets, ids = (
                pa.memory_map(name) if local else store.open_input_file(name)
                for name in (f"{path}/{shard['file']}.{kind}" for kind in ("tokens", "offsets", "ids")))
            starts = np.frombuffer(offsets.read_buffer(), "<i8")
            names = np.frombuffer(ids.read_buffer(), "<i8")
            width = shard["token_bytes"]
            for at in range(0, len(names), 4096):
                own = starts[at:at + 4097]
                values = [function(np.frombuffer(tokens.read_buffer(int(size) * width), f"<u{width}"))
                          for size in np.diff(own)]
                some = names[at:at + 4096]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, mask=some == NO_ID), pa.array(own[:-1] + shard["base"]),
                     pa.array(np.diff(own)), pa.array(values)], ["doc_id", "start", "n_tokens", "value"])

    return shards.repartition(max(shards.count(), 1)).mapInArrow(read, schema)
