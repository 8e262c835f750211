"""Exported datasets: files that each hold one JSON array of output records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import first_filled
from jobsieve.sources.feeds import varr, vnum, vstr


RECORD_TEXT_FIELDS = ["title", "company", "location", "description", "salary", "posted_at",
                      "apply_link", "job_id", "source", "scraped_at", "company_website",
                      "company_domain", "job_type", "schedule", "experience_level",
                      "job_board_date_added", "salary_period", "salary_currency"]


def parsed_exports(export_files: DataFrame) -> DataFrame:
    """(file_name, doc, readable): the body parsed, readable when it is a JSON array."""
    doc = F.try_parse_json("body")
    arr = F.try_variant_get(doc, "$", "array<variant>")
    return export_files.select("file_name", arr.alias("records"),
                               arr.isNotNull().alias("readable"))


def contact(e: Column) -> Column:
    """A contact of a record; names are read in either spelling."""
    return F.struct(
        vstr(e, "$.email").alias("email"),
        first_filled(vstr(e, "$.first_name"), vstr(e, "$.firstName")).alias("first_name"),
        first_filled(vstr(e, "$.last_name"), vstr(e, "$.lastName")).alias("last_name"),
        vstr(e, "$.position").alias("position"),
        F.try_variant_get(e, "$.confidence", "int").alias("confidence"))


def export_records(export_files: DataFrame) -> DataFrame:
    """One row per record of every readable file, parsed against the record schema.

    ``position`` is the record's 0-based index in its file; ``emails`` holds
    its contact records (empty when absent).
    """
    p = parsed_exports(export_files).where("readable")
    r = p.select("file_name", F.posexplode("records").alias("position", "rec"))
    rec = F.col("rec")
    fields = [vstr(rec, f"$.{f}").alias(f) for f in RECORD_TEXT_FIELDS]
    emails = F.transform(F.coalesce(varr(rec, "$.emails"), F.array()), contact)
    return r.select("file_name", F.col("position").cast("int").alias("position"), *fields,
                    vnum(rec, "$.salary_min").alias("salary_min"),
                    vnum(rec, "$.salary_max").alias("salary_max"),
                    F.coalesce(F.try_variant_get(rec, "$.skills", "array<string>"),
                               F.array().cast("array<string>")).alias("skills"),
                    emails.alias("emails"))


def unreadable_exports(export_files: DataFrame) -> DataFrame:
    """Files whose body is not a JSON array, as error records."""
    return parsed_exports(export_files).where(~F.col("readable")).select(
        "file_name", F.lit("not a JSON array of records").alias("message"))
