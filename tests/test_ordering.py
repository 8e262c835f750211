"""Distributed ranking within groups equals a per-group window numbering."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from jobsieve.operators.ordering import rank_within


def test_rank_within_matches_window_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(0, 50), f"e{i}") for i in range(6000)]
    rows += [(f"g{i % 40}", rnd.randint(0, 50), f"x{i}") for i in range(400)]
    rows += [(None, rnd.randint(0, 5), f"n{i}") for i in range(30)]
    df = spark.createDataFrame(rows, "grp string, score int, email string")
    order = [F.col("score").desc(), F.col("email")]
    ranked = rank_within(df, "grp", [-F.col("score")], [F.col("email")])
    got = {(r.grp, r.email): r.rank for r in ranked.collect()}
    want = {(r.grp, r.email): r.rank for r in df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order))).collect()}
    assert got == want


def test_hot_group_of_many_rows_has_every_rank_once(spark):
    df = spark.range(400_000).select(
        F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 5000)).alias("grp"),
        (F.xxhash64("id") % 40).alias("score"), "id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    ranked = rank_within(df, "grp", [F.col("score")], [F.col("id")])
    plain = F.row_number().over(Window.partitionBy("grp").orderBy("score", "id"))
    for columns in (["id", "rank"], ["*"]):
        both = ranked.select(*columns).join(df.select(F.col("id").alias("i"), plain.alias("want")), F.col("id") == F.col("i"))
        assert both.where("rank <> want or rank is null").count() == 0
