"""De-duplication within a batch and against stored history.

Hot keys are expected: a placeholder employer or one large employer can hold
a third of all rows, and many postings have no link. So:

* "first per key" is an aggregation (``min`` of a struct led by ``seq``),
  which Spark combines map-side before the shuffle, instead of a window
  that would pull a hot key's rows into one task;
* history sides are reduced to distinct keys before they are joined;
* rows without a link never enter the link joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import lower_strip, strip_ws


def first_per_key(df: DataFrame, keys: dict[str, Column], order: str = "seq") -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    ``keys`` maps key column names to expressions. Implemented as a grouped
    ``min(struct(order, *row))``, so partial aggregation bounds every task.
    """
    cols = [c for c in df.columns if c != order]
    keyed = df.select(*[e.alias(k) for k, e in keys.items()],
                      F.struct(F.col(order), *[F.col(c) for c in cols]).alias("_row"))
    firsts = keyed.groupBy(*keys.keys()).agg(F.min("_row").alias("_row"))
    return firsts.select(*[F.col(f"_row.{c}").alias(c) for c in [order] + cols])


def flag_later_copies(df: DataFrame, keys: dict[str, Column], flag: str,
                      order: str = "seq") -> DataFrame:
    """Add ``flag``: true when an earlier row (by ``order``) has the same key.

    The first ``order`` per key is a grouped minimum (combined map-side), joined
    back on the key; null key parts compare equal.
    """
    kcols = [f"_k_{k}" for k in keys]
    keyed = df.select("*", *[e.alias(f"_k_{k}") for k, e in keys.items()])
    firsts = keyed.groupBy(*kcols).agg(F.min(order).alias("_first")).select(
        *[F.col(k).alias(f"{k}_f") for k in kcols], "_first")
    cond = [F.col(k).eqNullSafe(F.col(f"{k}_f")) for k in kcols]
    joined = keyed.join(firsts, cond, "left")
    return joined.select(*[F.col(c) for c in df.columns],
                         (F.col(order) > F.col("_first")).alias(flag))


def posting_key(title="title", company="company") -> dict[str, Column]:
    """Batch identity: lower-cased title and company without edge whitespace."""
    return {"title_key": lower_strip(title), "company_key": lower_strip(company)}


def dedupe_postings(postings: DataFrame) -> DataFrame:
    """Keep the first posting (lowest seq) per (company, title), ignoring case,
    edge whitespace and location."""
    return first_per_key(postings, posting_key())


def known_pairs(pairs: DataFrame, stored_jobs: DataFrame) -> DataFrame:
    """The (``_pt``, ``_pc``) pairs of a batch that occur in the history.

    The history is the largest table; it is never de-duplicated as a whole.
    Its keys are joined to the batch's distinct pairs first -- an inner join
    that adaptive execution broadcasts while the batch side is small, so the
    history streams through without a shuffle -- and only the matches are
    de-duplicated.
    """
    batch = pairs.select("_pt", "_pc").where(F.col("_pt").isNotNull() & F.col("_pc").isNotNull()) \
        .dropDuplicates()
    hist = stored_jobs.select(F.lower("title").alias("_tl"), F.lower("company").alias("_cl"))
    hit = hist.join(batch, (hist["_tl"] == batch["_pt"]) & (hist["_cl"] == batch["_pc"]))
    return hit.select("_pt", "_pc").dropDuplicates()


def mark_known_jobs(postings: DataFrame, stored_jobs: DataFrame, flag: str = "known",
                    title: str = "title", company: str = "company") -> DataFrame:
    """Add ``flag``: the lower title and company already occur in the history."""
    p = postings.select("*", F.lower(title).alias("_pt"), F.lower(company).alias("_pc"))
    keys = known_pairs(p, stored_jobs).select(F.col("_pt").alias("_kt"), F.col("_pc").alias("_kc"),
                                               F.lit(True).alias("_hit"))
    joined = p.join(keys, (p["_pt"] == keys["_kt"]) & (p["_pc"] == keys["_kc"]), "left")
    return joined.select(*[p[c] for c in postings.columns],
                         F.coalesce(F.col("_hit"), F.lit(False)).alias(flag))


def drop_known_jobs(postings: DataFrame, stored_jobs: DataFrame,
                    title: str = "title", company: str = "company") -> DataFrame:
    """Drop postings whose lower, untrimmed title and company are in the history."""
    p = postings.select("*", F.lower(title).alias("_pt"), F.lower(company).alias("_pc"))
    keys = known_pairs(p, stored_jobs).select(F.col("_pt").alias("_kt"), F.col("_pc").alias("_kc"))
    kept = p.join(keys, (p["_pt"] == keys["_kt"]) & (p["_pc"] == keys["_kc"]), "left_anti")
    return kept.select(*postings.columns)


def recent_urls(stored_jobs: DataFrame, as_of, days: int = 15) -> DataFrame:
    """Distinct trimmed, non-empty links added within ``days`` before ``as_of``."""
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    url = strip_ws("url")
    return (stored_jobs
            .where(F.col("date_added").between(as_of - F.expr(f"INTERVAL {days} DAYS"), as_of))
            .select(url.alias("url"))
            .where(F.col("url") != "")
            .dropDuplicates())


def drop_seen_urls(postings: DataFrame, recent: DataFrame, link: str = "apply_link") -> DataFrame:
    """Drop postings whose trimmed link is a recent stored link; no link survives."""
    p = postings.withColumn("_link", strip_ws(link))
    no_link = p.where(F.col("_link") == "")
    with_link = p.where(F.col("_link") != "")
    kept = with_link.join(recent, with_link["_link"] == recent["url"], "left_anti")
    return no_link.unionByName(kept).drop("_link")
