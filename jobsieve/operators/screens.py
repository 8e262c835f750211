"""Screens: flag rows against rule lists and the exclusion table.

Screens add ``reason``/``matched`` (or a boolean) instead of dropping rows,
so one pass gives both the survivors and the audit trail. Matching is a
lower-cased substring test unless a rule's mode says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import col, employer_key, filled, lower_strip, strip_ws
from jobsieve.operators import rules as R

PLACEHOLDER_EMPLOYERS = ["Unknown Company", "Company not specified", "No company", "Unknown"]


def active_exclusions(exclusions: DataFrame) -> DataFrame:
    """Rows with is_active true; a null flag counts as inactive."""
    return exclusions.where(F.coalesce(F.col("is_active"), F.lit(False)))


def exclusion_terms(rules: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Distinct employer exclusion terms: static blocked employers (lower) and the
    lower name and non-empty parent of every active exclusion; not trimmed."""
    static = (rules.where(F.col("ruleset") == "blocked_employers")
              .select(F.lower("term").alias("term")))
    act = active_exclusions(exclusions)
    names = act.select(F.lower("company_name").alias("term"))
    parents = act.where(filled("parent_company")).select(F.lower("parent_company").alias("term"))
    return static.unionByName(names).unionByName(parents).where(F.col("term").isNotNull()) \
        .dropDuplicates()


def exclusion_term_list(exclusions: DataFrame, trim: bool = False) -> list[str]:
    """Active exclusion names and parents, shortest first; the table is
    maintained by people, so its names fit the driver."""
    act = active_exclusions(exclusions)
    name = lower_strip("company_name") if trim else F.lower("company_name")
    parent = lower_strip("parent_company") if trim else F.lower("parent_company")
    rows = act.select(name.alias("n"), parent.alias("p")).distinct().collect()
    found = {t for r in rows for t in (r.n, r.p) if t}
    return sorted(found, key=lambda t: (len(t), t))


def screen_urls(df: DataFrame, rules: DataFrame, link: str = "link") -> DataFrame:
    """Add ``blocked`` and ``matched``: the lower link contains a blocked domain."""
    blocked = R.load_rules(rules, "blocked_domains")
    found = R.with_match_index(df, "_rule", F.lower(col(link)), blocked, mode="substring")
    return found.withColumn("blocked", F.col("_rule").isNotNull()) \
        .withColumn("matched", R.pick(F.col("_rule"), R.terms(blocked))).drop("_rule")


def classify_employers(companies: DataFrame, rules: DataFrame,
                       company: str = "company") -> DataFrame:
    """Exclusion class of each distinct employer from the tiered employer rules."""
    tiers = R.load_rules(rules, "employer_tiers")
    distinct = companies.select(company).where(F.col(company).isNotNull()).dropDuplicates()
    distinct = R.with_match_index(distinct, "_rule", F.lower(company), tiers, key=employer_key(company))
    reason, matched = R.employer_class(F.col(company), tiers, F.col("_rule"))
    return distinct.select(company, reason.alias("reason"), matched.alias("matched"))


def screen_interstitials(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``blocked``/``matched`` for block and challenge pages."""
    phrases = R.load_rules(rules, "interstitial_phrases")
    title_text = F.lower(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1))
    whole = F.lower("html")
    idx = F.coalesce(R.match_index(whole, phrases, mode="substring"),
                     R.match_index(title_text, phrases, mode="substring"))
    return pages.withColumn("blocked", F.coalesce(idx.isNotNull(), F.lit(False))) \
        .withColumn("matched", R.pick(idx, R.terms(phrases)))


def pay_word_flag(company, rules: DataFrame):
    words = R.terms(R.load_rules(rules, "pay_words"))
    return F.coalesce(lower_strip(company).isin(words), F.lit(False)) if words else F.lit(False)


def screen_pay_word_employers(df: DataFrame, rules: DataFrame,
                              company: str = "company") -> DataFrame:
    """Add ``flagged``: the trimmed, lower employer is exactly a pay word."""
    return df.withColumn("flagged", pay_word_flag(company, rules))


def history_rescreen(stored_jobs: DataFrame, exclusions: DataFrame,
                     rules: DataFrame) -> DataFrame:
    """Re-screen stored jobs against current title rules and active exclusions."""
    titles = R.load_rules(rules, "blocked_titles")
    employers = R.load_rules(rules, "blocked_employers")
    names = [R.Rule(i, t, "substring", False, "excluded_company")
             for i, t in enumerate(exclusion_term_list(exclusions, trim=True))]
    lt, lc = F.lower("title"), F.lower("company")
    for place, text, rule_list in (("_title", lt, titles), ("_employer", lc, employers), ("_name", lc, names)):
        stored_jobs = R.with_match_index(stored_jobs, place, text, rule_list, mode="substring")
    t_idx, e_idx, x_idx = F.col("_title"), F.col("_employer"), F.col("_name")
    reason = (F.when(t_idx.isNotNull(), "blocked_title").when(e_idx.isNotNull(), "blocked_employer")
              .when(x_idx.isNotNull(), "excluded_company"))
    matched = (F.when(t_idx.isNotNull(), R.pick(t_idx, R.terms(titles)))
               .when(e_idx.isNotNull(), R.pick(e_idx, R.terms(employers)))
               .when(x_idx.isNotNull(), R.pick(x_idx, R.terms(names))))
    return stored_jobs.select("id", "title", "company", reason.alias("reason"),
                              matched.alias("matched"))


def search_postings(postings: DataFrame, rules: DataFrame, countries=("US",),
                    direct_only: bool = True, floor: float = 0) -> DataFrame:
    """Postings that meet the search criteria (wanted title, no blocked title or
    employer, country, direct employer, optional pay floor)."""
    wanted = R.load_rules(rules, "wanted_titles")
    titles = R.load_rules(rules, "blocked_titles")
    employers = R.load_rules(rules, "blocked_employers")
    lt, lc = F.lower("title"), F.lower("company")
    cond = F.lit(True)
    if wanted:
        cond = cond & R.any_match(lt, wanted, mode="substring")
    if titles:
        cond = cond & ~R.any_match(lt, titles, mode="substring")
    if employers:
        cond = cond & ~R.any_match(lc, employers, mode="substring")
    if countries:
        cond = cond & F.col("country").isin(list(countries))
    if direct_only:
        cond = cond & (F.col("company_type") == "direct_employer")
    if floor and floor > 0:
        cond = cond & (F.col("salary_min").isNull() | (F.col("salary_min") >= floor))
    return postings.where(F.coalesce(cond, F.lit(False)))


def needs_website(df: DataFrame, rules: DataFrame, website: str = "parent_url",
                  company: str = "company") -> DataFrame:
    """Add ``needs``: no usable website (missing or a job-board page) and an
    employer name worth looking up."""
    boards = R.load_rules(rules, "blocked_domains")
    w = col(website)
    board_page = F.coalesce(R.any_match(F.lower(w), boards, mode="substring"), F.lit(False))
    missing = w.isNull() | (w == "") | board_page
    name = strip_ws(company)
    worth = ((F.length(name) > 3) & ~name.isin(PLACEHOLDER_EMPLOYERS)
             & ~name.startswith("Excluded:"))
    return df.withColumn("needs", F.coalesce(missing & worth, F.lit(False)))


def employer_key_table(stored_jobs: DataFrame) -> DataFrame:
    return stored_jobs.select("company").dropDuplicates().select(
        "company", employer_key("company").alias("key"))
