"""Tables written once to the cluster's shared folder and read again."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from jobsieve.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that nothing else uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a frame that reads it.

    This cuts the lineage in a way that survives lost executors, and tells the
    planner the table's true size, so it broadcasts the table only if small.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
