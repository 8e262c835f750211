"""Declared schemas and readers for the stored and landed tables.

Every table is read with its schema spelled out, so a drifting file fails
loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, B, TS, D = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                     T.TimestampType(), T.DoubleType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ERROR_RECORD = _struct(("city", S), ("search_term", S), ("status", S), ("message", S))

SCHEMAS: dict[str, T.StructType] = {
    "feed_responses": _struct(
        ("run_id", S), ("response_seq", L), ("feed", S), ("search_term", S),
        ("search_location", S), ("page", I), ("page_size", I), ("status", I),
        ("fetched_at", TS), ("body", S)),
    "job_pages": _struct(
        ("page_id", L), ("url", S), ("fetched_at", TS), ("search_term", S), ("html", S)),
    "stored_jobs": _struct(
        ("id", S), ("title", S), ("company", S), ("parent_company", S), ("location", S),
        ("salary", S), ("contact_name", S), ("contact_title", S), ("email", S), ("url", S),
        ("job_details", S), ("linkedin", S), ("domain", S), ("company_size", S),
        ("date_added", TS), ("last_updated", TS), ("contacts_last_viewed", TS),
        ("parent_url", S), ("job_board_date_added", S)),
    "stored_contacts": _struct(
        ("id", S), ("job_id", S), ("name", S), ("title", S), ("email", S),
        ("date_added", TS), ("last_updated", TS), ("company", S), ("domain", S)),
    "website_candidates": _struct(
        ("company", S), ("rank", I), ("title", S), ("link", S), ("domain", S)),
    "contact_candidates": _struct(
        ("lookup", S), ("company", S), ("domain", S), ("email", S), ("first_name", S),
        ("last_name", S), ("position", S), ("confidence", I)),
    "run_log": _struct(
        ("run_id", S), ("started_at", TS), ("ended_at", TS), ("succeeded", B),
        ("queries", T.ArrayType(S)), ("errors", T.ArrayType(ERROR_RECORD))),
    "export_files": _struct(("file_name", S), ("body", S)),
    "exclusions": _struct(
        ("id", S), ("company_name", S), ("parent_company", S), ("domain", S),
        ("excluded_by", S), ("excluded_at", TS), ("reason", S), ("is_active", B),
        ("created_at", TS), ("updated_at", TS)),
    "exclusion_changes": _struct(
        ("change_id", S), ("company_name", S), ("parent_company", S), ("is_active", B),
        ("reason", S), ("changed_at", TS)),
    "screen_rules": _struct(
        ("ruleset", S), ("priority", I), ("term", S), ("mode", S), ("normalize", B),
        ("reason", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).stored_jobs``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
