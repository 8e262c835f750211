"""Which landed pages a paging loop would have read."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.sources.feeds import page_summary

SEARCH = ["run_id", "feed", "search_term", "search_location"]


def valid_pages(responses: DataFrame, cap: int | None = 50) -> DataFrame:
    """Each search's pages up to and including its first terminal page.

    A page is terminal when it failed, holds no items, holds fewer than its
    page size, or (token paging) has no next-page token. Pages above ``cap``
    are dropped. A search has at most a few hundred pages, so the window
    partition per search stays small however large the table grows.
    """
    pages = page_summary(responses)
    terminal = (~F.col("ok") | (F.col("items") == 0)
                | (F.col("items") < F.col("page_size"))
                | ((F.col("feed") == "jobs_serp") & F.col("next_token").isNull()))
    pages = pages.withColumn("terminal", F.coalesce(terminal, F.lit(True)))
    w = (Window.partitionBy(*SEARCH).orderBy("page", "response_seq")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum(F.col("terminal").cast("int")).over(w), F.lit(0))
    kept = pages.withColumn("_before", before).where(F.col("_before") == 0)
    if cap is not None:
        kept = kept.where(F.col("page") <= cap)
    return kept.drop("_before")
