"""Mixing the sources of a corpus to target weights by hash thresholds.

A source's target is met by taking all its documents a whole number of times
and, for the rest, once more those whose hash lies under a threshold. The
threshold is read from a histogram of words by source and hash bucket; only the
bucket in which the budget ends is refined. No row is sorted or collected, and a
larger budget always keeps what a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"

# Buckets of the first histogram and of the refined one.
_BITS = 12


def _bucket(level: int) -> Column:
    """The next _BITS bits of the hash, from the top."""
    return F.shiftrightunsigned("_hash", 64 - level * _BITS).bitwiseAND((1 << _BITS) - 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Targets that share the total size by weight, none above ``most_repeats``
    times its source's size.

    ``sizes`` has one row per source (_source, source_size). Weights go round
    the sources in ascending order, null last. What a capped source cannot take
    is shared by the others by weight: all of them take ``level`` times their
    weight, and the level is found from the sources in the order in which they
    reach their caps.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("_source"))))
    shares = F.array(*[F.lit(float(weight)) for weight in weights])
    ranked = (ranked.withColumn("_weight", F.get(shares, (F.col("_rank") - 1) % len(weights)))
              .withColumn("_cap", (F.col("source_size") * most_repeats).cast("double"))
              .withColumn("_full_at", F.col("_cap") / F.col("_weight")))
    by_cap = Window.orderBy("_full_at", "_rank")
    whole = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    levels = ranked.withColumn("_level", (
        F.sum("source_size").over(whole) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        / F.sum("_weight").over(after))
    reached = F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_rank", "_level"))
    level = F.coalesce(F.min(reached).over(whole)["_level"], F.max("_full_at").over(whole))
    return levels.select("_source", "source_size",
                         F.least("_cap", level * F.col("_weight")).alias("target"))


def _crossing(histogram: DataFrame, rest: Column) -> DataFrame:
    """The bucket of each source in which the rest of its budget ends, with the
    words of the buckets before it."""
    upto = Window.partitionBy("_source").orderBy("_bucket")
    return (histogram.withColumn("_upto", F.sum("_words").over(upto))
            .withColumn("_before", F.col("_upto") - F.col("_words"))
            .where((F.col("_before") <= rest) & (rest < F.col("_upto"))))


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                weights: tuple[float, ...] = (1.0, 2.0, 3.0), most_repeats: int = 3) -> DataFrame:
    """Add size (words), source_size, target, copies and taken to every row.

    ``copies`` says how often the mix takes the document (0 to
    ``most_repeats``), ``taken`` is copies times size. A null text has size 0, a
    null source is a source of its own, a null or repeated key only means that
    rows of equal key and text are taken alike. An empty table gives no rows.
    Columns of the added names are replaced. The same rows give the same mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    mark = F.xxhash64(F.col(key), F.col(text))
    rows = staged(docs.select(F.col(source).alias("_source"), size.alias("size"), mark.alias("_hash")), "mix-sizes")

    first = staged(rows.groupBy("_source", _bucket(1).alias("_bucket")).agg(F.sum("size").alias("_words")),
                   "mix-histogram")
    sizes = first.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, most_repeats).withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    same = lambda left, right: left["_source"].eqNullSafe(right["_source"])

    ends = _crossing(first.join(targets, same(first, targets)).select(first["*"], "_rest"), F.col("_rest"))
    ends = staged(ends.select("_source", F.col("_bucket").alias("_end"), "_before", "_rest"), "mix-ends")
    inside = rows.join(ends, same(rows, ends) & (_bucket(1) == F.col("_end"))).select(
        rows["_source"], "size", _bucket(2).alias("_bucket"), (F.col("_rest") - F.col("_before")).alias("_left"))
    second = inside.groupBy("_source", "_bucket", "_left").agg(F.sum("size").alias("_words"))
    fine = _crossing(second, F.col("_left")).select(
        "_source", (F.col("_bucket") + (F.col("_upto") - F.col("_left") < F.col("_left") - F.col("_before"))
                    .cast("int")).alias("_fine"))
    plan = (targets.alias("t")
            .join(ends.alias("e"), F.col("t._source").eqNullSafe(F.col("e._source")), "left")
            .join(fine.alias("f"), F.col("t._source").eqNullSafe(F.col("f._source")), "left")
            .select(F.col("t._source").alias("_of"), "source_size", "target", "_whole",
                    (F.coalesce("_end", F.lit(0)) * (1 << _BITS) + F.coalesce("_fine", F.lit(0))).alias("_limit")))
    plan = staged(plan, "mix-plan")

    added = ["size", "source_size", "target", "copies", "taken"]
    place = F.shiftrightunsigned("_hash", 64 - 2 * _BITS)
    copies = F.least(F.col("_whole") + (place < F.col("_limit")).cast("int"), F.lit(most_repeats)).cast("int")
    marked = docs.withColumns({"size": size, "_hash": mark, "_from": F.col(source)}).drop(*added[1:])
    return (marked.join(plan, F.col("_from").eqNullSafe(F.col("_of")))
            .withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
            .drop("_hash", "_from", "_of", "_whole", "_limit"))


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")
