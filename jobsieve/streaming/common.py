"""Shared pieces of the streaming jobs: sources, snapshot sinks and runners."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.session import checkpoint_dir
from jobsieve.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over landed Parquet: a folder of files or one file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not os.path.isdir(path):
        base = os.path.dirname(path.rstrip("/"))
        return reader.option("basePath", base).parquet(path + "*")
    return reader.parquet(path)


def work_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A fresh folder for one stream's checkpoint and outputs, below the
    cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/jobsieve/{job}/{run or uuid.uuid4().hex}"


class SnapshotTable:
    """A keyed result table kept as versioned Parquet snapshots.

    ``merge(updates, version)`` writes version ``version`` as the previous
    snapshot with the updated keys replaced; writing the same version twice
    gives the same snapshot, so a replayed micro-batch is harmless.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str):
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), keys, schema

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def current(self, before: int | None = None) -> DataFrame:
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]}")

    def merge(self, updates: DataFrame, version: int, drop_keys: DataFrame | None = None) -> None:
        prev = self.current(before=version)
        replaced = updates.select(*self.keys).dropDuplicates()
        if drop_keys is not None:
            replaced = replaced.unionByName(drop_keys.select(*self.keys)).dropDuplicates()
        replaced = replaced.select(*[F.col(k).alias(f"_r_{k}") for k in self.keys])
        kept = prev.join(replaced, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in self.keys],
                         "left_anti")
        cols = [c.split(" ")[0] for c in self.schema.split(", ")]
        nxt = kept.select(*cols).unionByName(updates.select(*cols))
        nxt.write.mode("overwrite").parquet(f"{self.path}/v={version}")


class RunTable:
    """A result table partitioned by ``run_id``.

    ``write`` replaces the partitions of the runs it holds and leaves every
    other run alone (dynamic partition overwrite), so a micro-batch writes
    only the runs it redid and a replayed batch rewrites the same partitions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def current(self) -> DataFrame:
        cols = [c.split(" ")[0] for c in self.schema.split(", ")]
        if not self._exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*cols)

    def write(self, df: DataFrame) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(self.path))


def by_run(df: DataFrame) -> DataFrame:
    """``df`` with all rows of a run in one task, so that ``RunTable`` writes one
    file per run instead of one per run and task.

    The number of tasks is given, as adaptive execution would put small rows
    into a few tasks and opening files, not their size, takes the time.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, "run_id")


def run_available(query_builder, checkpoint: str):
    """Start a stream with ``trigger(availableNow=True)`` and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
