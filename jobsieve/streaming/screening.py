"""Screen arriving postings against the exclusion list as it stood at arrival.

The exclusion table and its edits are read again in every micro-batch, so edits
apply without a restart. They become a table of the spans of time in which each
name was excluded. Postings are joined with the names that their employer holds,
through an index of the names' pieces, and then with the spans that cover their
fetch time. A micro-batch writes only the rows of its own postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsieve.functions.text import lower_strip
from jobsieve.operators.term_index import indexed, term_hits
from jobsieve.sources import feeds as FD
from jobsieve.sources.tables import read_table, table_path
from jobsieve.streaming.common import run_available, stream_table, work_dir

RESULT = "seq bigint, company string, excluded boolean, matched string, batch int"


def active_spans(exclusions: DataFrame, changes: DataFrame) -> DataFrame:
    """(name, active_from, active_to): when each lower, trimmed name is excluded,
    after all edits in their order. The end does not belong to a span; an open
    span has none."""
    parent = F.coalesce(F.lower("parent_company"), F.lit("")).alias("parent")
    listed = exclusions.select("id", lower_strip("company_name").alias("name"), parent,
                               F.coalesce("is_active", F.lit(False)).alias("active"), F.col("created_at").alias("at"))
    listed = listed.where("at is not null and name <> ''")
    edits = changes.where("is_active is not null and changed_at is not null").select(
        lower_strip("company_name").alias("name"), parent, F.col("is_active").alias("edited"), "changed_at", "change_id")
    edited = listed.join(edits, ["name", "parent"]).select(
        "id", "name", F.col("edited").alias("active"), F.greatest("at", "changed_at").alias("at"), "changed_at", "change_id")
    none = F.lit(None)
    states = listed.select("id", "name", "active", "at", none.cast("timestamp").alias("changed_at"),
                           none.cast(changes.schema["change_id"].dataType).alias("change_id")).union(edited)
    order = Window.partitionBy("id").orderBy(F.col("changed_at").asc_nulls_first(), "change_id")
    return (states.withColumn("active_to", F.lead("at").over(order))
            .where("active and (active_to is null or active_to > at)")
            .select("name", F.col("at").alias("active_from"), "active_to"))


def screen_as_of(postings: DataFrame, spans: DataFrame, at: str = "fetched_at", company: str = "company",
                 key: str = "seq") -> DataFrame:
    """Add ``excluded`` and ``matched``: the shortest, then smallest name excluded at
    the time ``at`` that the lower employer name contains. ``key`` tells rows apart.

    People maintain the list, so its distinct names fit the driver, which files
    them under their pieces.
    """
    names = indexed(postings.sparkSession, sorted(map(tuple, spans.select("name").distinct().collect())), "name string")
    lower = F.lower(F.col(company))
    employers = postings.select(lower.alias("_company")).where("_company is not null").distinct()
    held = term_hits(employers, ["_company"], names).where(F.instr("_company", F.col("name")) > 0)
    hits = postings.select(key, at, lower.alias("_company")).join(held.join(spans, "name"), "_company").where(
        (F.col(at) >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col(at) < F.col("active_to"))))
    first = hits.groupBy(F.col(key).alias("_key")).agg(F.min(F.struct(F.length("name"), "name")).alias("_first"))
    return postings.join(first, F.col(key) == F.col("_key"), "left").withColumns(
        {"excluded": F.col("_first").isNotNull(), "matched": F.col("_first.name")}).drop("_key", "_first")


def run_screen_stream(spark: SparkSession, source: str, root: str, out_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Screen what has landed since the last call and return all screened postings.

    A replayed micro-batch replaces its own partition of the results; of a posting
    that landed more than once, the last row counts.
    """
    results = f"{out_dir}/result"
    stream = stream_table(spark, source, "feed_responses", max_files_per_trigger)

    def sink(responses: DataFrame, batch_id: int) -> None:
        batch = FD.normalize_structured(responses, columns=["company"]).select("seq", "company", "fetched_at")
        spans = active_spans(read_table(spark, root, "exclusions"), read_table(spark, root, "exclusion_changes"))
        screen_as_of(batch, spans).select("seq", "company", "excluded", "matched").write.mode("overwrite").parquet(
            f"{results}/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint")
    rows = spark.read.schema(RESULT).parquet(results)
    last = rows.groupBy("seq").agg(F.max_by(F.struct("company", "excluded", "matched"), "batch").alias("row"))
    return last.select("seq", "row.*")


def screen_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return run_screen_stream(spark, table_path(root, "feed_responses"), root,
                             work_dir(spark, "screen_stream"))
