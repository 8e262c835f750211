"""Live memory of recently seen links, as keyed streaming state with timers.

Every posting is one entry in the state of its link and day, so a link that is
seen very often is spread over days and never held in memory as a whole; a copy
of a landed response only rewrites its entries. A day's timer removes its
entries once the event time has moved past the horizon and the allowed lateness.
The state itself is the result: it is read from the stream's checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from jobsieve.functions.text import strip_ws
from jobsieve.sources.feeds import structured_fields, structured_items
from jobsieve.sources.tables import table_path
from jobsieve.streaming.common import run_available, stream_table, work_dir
from jobsieve.streaming.links import HORIZON_DAYS

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_DAY = 86_400_000_000  # in microseconds, as times are kept in the state

# Postings without a link only tell how far the event time has got. They are
# spread over so many keys a day, each of which holds one entry.
_SPREAD = 64


class LinkMemory(StatefulProcessor):
    """Remembers the postings of one link and day until the day is too old."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._seen = handle.getMapState("seen", "seq bigint", "at bigint")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        link, day, _ = key
        latest = None
        for row in rows:
            if link:
                self._seen.updateValue((row.seq,), (row.at,))
            elif latest is None or row.at > latest:
                latest = row.at
        if latest is not None and not (self._seen.containsKey((-1,)) and self._seen.getValue((-1,))[0] >= latest):
            self._seen.updateValue((-1,), (latest,))
        self._handle.registerTimer((day + 1) * _DAY // 1000)
        return iter(())

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        self._seen.clear()
        return iter(())

    def close(self) -> None:
        pass


def remembered_postings(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(link, seq, fetched_at) of every posting in the stream's state; postings
    without a link are represented by the latest ones."""
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "seen").load()
    return state.select("key.link", F.col("user_map_key.seq").alias("seq"),
                        F.timestamp_micros("user_map_value.at").alias("fetched_at"))


def seen_before(postings: DataFrame, remembered: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``seen`` to (seq, link, fetched_at) rows: another posting of the same
    link was fetched earlier, by at most the horizon. Right for late postings too,
    as long as they are within the lateness that the state allows for."""
    old = remembered.where("link <> ''").select(
        F.col("link").alias("_link"), F.struct("fetched_at", "seq").alias("_at"))
    at = F.struct("fetched_at", "seq")
    hits = postings.join(old, (F.col("link") == F.col("_link")) & (F.col("_at") < at) & (
        F.col("_at.fetched_at") >= F.col("fetched_at") - F.expr(f"INTERVAL {horizon_days} DAYS")), "left_semi")
    return postings.join(hits.select(F.col("seq").alias("_hit")).distinct(), F.col("seq") == F.col("_hit"), "left").select(
        *postings.columns, F.col("_hit").isNotNull().alias("seen"))


def recent_links(remembered: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per link seen within the horizon before the latest posting."""
    now = remembered.agg(F.max("fetched_at").alias("_now"))
    recent = remembered.join(F.broadcast(now)).where(
        (F.col("link") != "") & (F.col("fetched_at") >= F.col("_now") - F.expr(f"INTERVAL {horizon_days} DAYS")))
    return recent.groupBy("link").agg(
        F.max(F.struct("fetched_at", "seq")).alias("last"), F.count("*").alias("sightings")).select(
        "link", F.col("last.fetched_at").alias("last_seen"), F.col("last.seq").alias("last_seq"), "sightings")


def run_link_memory(spark: SparkSession, source: str, out_dir: str, lateness_days: int = 15,
                    horizon_days: int = HORIZON_DAYS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what has landed since the last call and return the links to remember:
    link, last_seen, last_seq and sightings within the horizon.

    Progress and state are kept in ``out_dir``. Postings that land later than the
    horizon plus ``lateness_days`` are passed over, as they are no longer recent.
    """
    landed = stream_table(spark, source, "feed_responses", max_files_per_trigger)
    items = structured_items(landed)
    postings = items.select(strip_ws(structured_fields(F.col("item"))["apply_link"]).alias("link"), "seq", "fetched_at")
    at = F.unix_micros("fetched_at")
    # A second more, as Spark also drops what is exactly as old as the watermark.
    keyed = postings.withWatermark("fetched_at", f"{(horizon_days + lateness_days) * 86_400 + 1} seconds").select(
        "*", at.alias("at"), F.floor(at / _DAY).alias("day"),
        F.when(F.col("link") == "", F.pmod("seq", F.lit(_SPREAD))).otherwise(0).alias("part"))
    memory = keyed.groupBy("link", "day", "part").transformWithState(
        LinkMemory(), "link string", outputMode="Update", timeMode="EventTime")
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        run_available(memory.writeStream.format("noop").outputMode("update"), f"{out_dir}/checkpoint")
    finally:
        spark.conf.set(_PROVIDER, before)
    return recent_links(remembered_postings(spark, f"{out_dir}/checkpoint"), horizon_days)


def seen_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Links that the de-duplication stream must still remember at its end."""
    return run_link_memory(spark, table_path(root, "feed_responses"), work_dir(spark, "seen_links"))
