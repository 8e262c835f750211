"""Enrichment: employer websites and ranked contacts.

Website and contact look-ups are computed once per employer or domain and
then joined to the jobs, so the work grows with distinct employers, not with
jobs; rows with nothing to look up never enter the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import filled, strip_ws
from jobsieve.operators import rules as R
from jobsieve.operators.ordering import rank_within
from jobsieve.operators.screens import needs_website

TOP_RESULTS = 5


def best_website(candidates: DataFrame, rules: DataFrame, top: int = TOP_RESULTS) -> DataFrame:
    """(company, website, rank): the first of each employer's top results that is
    not a blocked domain; null when none is clean."""
    blocked = R.load_rules(rules, "blocked_domains")
    bad = F.coalesce(R.any_match(F.lower("link"), blocked, mode="substring"), F.lit(False))
    cand = F.when(F.col("rank").between(1, top) & F.col("link").isNotNull() & ~bad,
                  F.struct("rank", "link"))
    best = candidates.groupBy("company").agg(F.min(cand).alias("b"))
    return best.select("company", F.col("b.link").alias("website"), F.col("b.rank").alias("rank"))


def enrich_websites(jobs: DataFrame, candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Every job with ``website`` and ``found``; only jobs that need a look-up join."""
    blocked = R.load_rules(rules, "blocked_domains")
    j = needs_website(jobs, rules)
    keep = j.where(~F.col("needs")).withColumn("website", F.col("parent_url"))
    look = j.where(F.col("needs"))
    best = best_website(candidates, rules).select(F.col("company").alias("_c"),
                                                  F.col("website").alias("_w"))
    looked = look.join(best, look["company"] == best["_c"], "left")
    board_page = F.coalesce(R.any_match(F.lower("parent_url"), blocked, mode="substring"),
                            F.lit(False))
    looked = looked.withColumn("website", F.coalesce(
        F.col("_w"), F.when(board_page, F.col("parent_url")))).drop("_c", "_w")
    out = keep.unionByName(looked)
    return out.withColumn("found", F.coalesce(filled("website"), F.lit(False)))


def contact_priority(position, rules: DataFrame) -> Column:
    """Role tier of a contact: the first contact_priority rule in the lower
    position (its reason is the tier), 999 without a position, 100 otherwise."""
    tiers = R.load_rules(rules, "contact_priority")
    tier = R.pick(R.match_index(F.lower(position), tiers, mode="substring"),
                  [r.reason for r in tiers]).try_cast("int")
    return F.when(F.col(position).isNull(), F.lit(999)).otherwise(F.coalesce(tier, F.lit(100)))


def generic_mailbox(email, rules: DataFrame) -> Column:
    boxes = R.terms(R.load_rules(rules, "generic_mailboxes"))
    local = F.lower(F.substring_index(F.col(email), "@", 1))
    return F.coalesce(local.isin(boxes), F.lit(False)) if boxes else F.lit(False)


def contact_rank(candidates: DataFrame, group: str, address: Column) -> DataFrame:
    """Rank each group's contacts by role, confidence (highest first), named
    before generic mailboxes, then ``address``."""
    return rank_within(
        candidates, group,
        [F.col("priority"), -F.coalesce(F.col("confidence"), F.lit(0)), F.col("generic")],
        [address.asc(), F.col("email").asc()])


def scored_candidates(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    return (candidates.where(filled("email"))
            .withColumn("priority", contact_priority("position", rules))
            .withColumn("generic", generic_mailbox("email", rules)))


def rank_contacts(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Domain candidates ranked per lower domain (repeated rows each ranked);
    addresses in dictionary order, so that "chef@" comes before "chef2@"."""
    c = scored_candidates(candidates.where(F.col("lookup") == "domain"), rules)
    c = c.withColumn("domain", F.lower("domain"))
    return contact_rank(c, "domain", F.collate(F.lower("email"), "UNICODE"))


def _ranked_distinct(c: DataFrame, group: str) -> DataFrame:
    """Per group: the best-ranked row per lower address, then ranked from 1.

    Of rows that rank equally the smallest position and name count, nulls last.
    The best row per (group, lower address) is a grouped minimum of the
    ranking key (combined map-side); the ranking itself splits large groups
    over several tasks (:func:`contact_rank`), addresses in plain character order.
    """
    cols = [x for x in c.columns if x not in (group,)]
    best_key = F.struct(F.col("priority"), (-F.coalesce(F.col("confidence"), F.lit(0))).alias("_c"),
                        F.col("generic"),
                        *[part.alias(f"_{name}_{i}") for name in ("position", "first_name", "last_name")
                          for i, part in enumerate((F.col(name).isNull(), F.col(name)))],
                        F.col("email"),
                        *[F.col(x).alias(f"_v_{x}") for x in cols])
    best = c.groupBy(F.col(group).alias(group), F.lower("email").alias("_le")).agg(
        F.min(best_key).alias("_b"))
    c = best.select(group, *[F.col(f"_b._v_{x}").alias(x) for x in cols])
    return contact_rank(c, group, F.lower("email"))


def enrich_contacts(jobs: DataFrame, candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """(job_id, email, priority, generic, rank) for jobs with a domain: the domain's
    contacts, else the employer's by-company contact."""
    scored = scored_candidates(candidates, rules)
    by_domain = _ranked_distinct(
        scored.where(F.col("lookup") == "domain").withColumn("_key", F.lower("domain")), "_key")
    by_company = _ranked_distinct(
        scored.where(F.col("lookup") == "company").withColumn("_key", F.col("company")), "_key")
    cols = ["email", "priority", "generic", "rank", "first_name", "last_name", "position"]
    j = jobs.where(filled("domain")).select(F.col("id").alias("job_id"), "company",
                                            F.lower("domain").alias("_dom"))
    dom = by_domain.select(F.col("_key").alias("_dom"), *cols)
    hit = j.join(dom, "_dom", "inner")
    domains_with = by_domain.select(F.col("_key").alias("_dom")).distinct()
    miss = j.join(domains_with, "_dom", "left_anti")
    comp = by_company.select(F.col("_key").alias("company"), *cols)
    fallback = miss.join(comp, "company", "inner")
    return hit.select("job_id", *cols).unionByName(fallback.select("job_id", *cols))


def first_contacts(contacts: DataFrame) -> DataFrame:
    """Each job's first contact: earliest date_added, then smallest id."""
    return contacts.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.min(F.struct("date_added", "id", "name", "title", "email")).alias("c"))


def primary_contact(jobs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Contact name, title and address of each job's first contact, '' when none."""
    first = first_contacts(contacts)
    j = jobs.join(first, jobs["id"] == first["job_id"], "left")
    has = F.col("c").isNotNull()
    return j.select("id",
                    F.when(has, F.coalesce(strip_ws("c.name"), F.lit(""))).otherwise("")
                    .alias("contact_name"),
                    F.when(has, F.coalesce(F.col("c.title"), F.lit(""))).otherwise("")
                    .alias("contact_title"),
                    F.when(has, F.coalesce(F.col("c.email"), F.lit(""))).otherwise("")
                    .alias("email"))
