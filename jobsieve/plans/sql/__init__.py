"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<query>.sql`` file reads the tables as views named after them and
returns the job's columns; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The statement for ``name``; ``{structured_postings}``, ``{board_items}``,
    ``{web_results}``, ``{enrich_websites}``, ``{export_records}``,
    ``{jobs_serp_curated}``, ``{all_feed_postings}`` and ``{ingest_run}`` stand for those shared statements."""
    text = (HERE / f"{name}.sql").read_text()
    if "{structured_postings}" in text:
        text = text.replace("{structured_postings}",
                            (HERE / "_structured_postings.sql").read_text())
    if "{board_items}" in text:
        text = text.replace("{board_items}", (HERE / "_board_items.sql").read_text())
    if "{web_results}" in text:
        text = text.replace("{web_results}", (HERE / "_web_results.sql").read_text())
    if "{enrich_websites}" in text:
        text = text.replace("{enrich_websites}", (HERE / "enrich_websites.sql").read_text())
    if "{export_records}" in text:
        text = text.replace("{export_records}", (HERE / "_export_records.sql").read_text())
    if "{jobs_serp_curated}" in text:
        text = text.replace("{jobs_serp_curated}", (HERE / "_jobs_serp_curated.sql").read_text())
    if "{all_feed_postings}" in text:
        text = text.replace("{all_feed_postings}", (HERE / "_all_feed_postings.sql").read_text())
    if "{ingest_run}" in text:
        text = text.replace("{ingest_run}", (HERE / "ingest_run.sql").read_text())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
