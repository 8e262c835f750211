"""Order-dependent helpers that stay distributed.

Global positions and "latest earlier row" lookups are usually written as a
window with no partition, which moves every row into one task. These
helpers split the order into value buckets instead: the heavy per-row work
runs per bucket in parallel, and only one summary row per bucket is scanned
in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_position(df: DataFrame, order: str, bucket_width: int, name: str = "pos") -> DataFrame:
    """Add ``name``: the 1-based rank of each row by ``order`` (a unique long).

    Rows are grouped into buckets of ``bucket_width`` consecutive ``order``
    values. Bucket sizes (one row per bucket) give each bucket's offset; a
    row's rank is its offset plus its row number inside the bucket.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    keyed = df.withColumn("_bucket", b)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"))
    inner = F.row_number().over(Window.partitionBy("_bucket").orderBy(order))
    ranked = keyed.withColumn("_inner", inner).join(offsets, "_bucket", "left")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_inner")).cast("long")) \
        .drop("_bucket", "_inner", "_offset")


def latest_earlier(df: DataFrame, ts: str, tie: str, flag: Column, value: str,
                   name: str, bucket_seconds: int = 7 * 86400) -> DataFrame:
    """Add ``name``: ``value`` of the latest earlier row (by ``ts``, then ``tie``)
    for which ``flag`` holds; null when there is none.

    Rows are bucketed by time. Inside a bucket a window finds the latest
    earlier flagged row; for rows with none, the last flagged row of all
    earlier buckets is carried in from a one-row-per-bucket summary.
    """
    bucket = F.floor(F.unix_seconds(F.col(ts)) / F.lit(bucket_seconds)).cast("long")
    keyed = df.withColumn("_b", bucket).withColumn("_f", F.coalesce(flag, F.lit(False)))
    cand = F.when(F.col("_f"), F.struct(F.col(ts).alias("t"), F.col(tie).alias("k"),
                                        F.col(value).alias("v")))
    w = Window.partitionBy("_b").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_in", F.max(cand).over(w))
    last_per_bucket = keyed.groupBy("_b").agg(F.max(cand).alias("_last"))
    carry = last_per_bucket.select(
        "_b", F.max("_last").over(Window.orderBy("_b").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_carry"))
    out = keyed.join(carry, "_b", "left")
    return out.withColumn(name, F.coalesce(F.col("_in.v"), F.col("_carry.v"))) \
        .drop("_b", "_f", "_in", "_carry")


def rank_within(df: DataFrame, group: str, lead: list[Column], rest: list[Column],
                name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``group``, by the
    values of ``lead`` ascending (nulls first), then by ``rest``.

    A window partitioned by the group would sort a hot group in one task.
    Instead the rows of a group are split by their ``lead`` values: a row's
    position is the number of rows in its group's earlier buckets (one summary
    row per bucket) plus its position in its own. Both parts depend on values
    only, so they agree however often and wherever Spark computes them.
    """
    keys = [f"_lead{i}" for i in range(len(lead))]
    keyed = df.withColumns(dict(zip(keys, lead, strict=True)))
    inner = F.row_number().over(Window.partitionBy(group, *keys).orderBy(*rest))
    before = Window.partitionBy(group).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy(group, *keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(F.struct(group, *keys).alias("_of"),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = keyed.withColumn("_inner", inner).join(
        offsets, F.struct(group, *keys).eqNullSafe(F.col("_of")), "left")
    return out.withColumn(name, (F.col("_offset") + F.col("_inner")).cast("int")) \
        .drop(*keys, "_inner", "_of", "_offset")
