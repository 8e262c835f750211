"""Derived posting fields: seniority, skills, contacts, links, titles, display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.functions.text import col, filled, host_of, strip_ws

# Title keywords per seniority level, checked in this order.
SENIORITY_LEVELS = [
    ("executive", ["executive chef", "head chef", "chef de cuisine", "culinary director"]),
    ("senior", ["senior", "sr.", "lead", "sous chef"]),
    ("entry", ["junior", "jr.", "entry", "trainee", "apprentice", "commis"]),
]


def seniority(title) -> Column:
    """executive, senior, entry or mid from title keywords (substrings count)."""
    low = F.coalesce(F.lower(col(title)), F.lit(""))
    out = None
    for level, words in SENIORITY_LEVELS:
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w)
        out = F.when(cond, level) if out is None else out.when(cond, level)
    return out.otherwise("mid")


def skills(description, highlights, vocabulary: list[str]) -> Column:
    """Vocabulary terms in the description, then new ones from Qualifications items."""
    vocab = F.array(*[F.lit(t) for t in vocabulary]) if vocabulary else F.array().cast(
        "array<string>")
    desc = F.coalesce(F.lower(col(description)), F.lit(""))
    in_desc = F.filter(vocab, lambda t: F.instr(desc, t) > 0)
    quals = F.flatten(F.transform(
        F.filter(F.coalesce(col(highlights), F.array()), lambda h: h["title"] == "Qualifications"),
        lambda h: F.coalesce(h["items"], F.array().cast("array<string>"))))
    in_quals = F.filter(vocab, lambda t: F.exists(quals, lambda q: F.instr(F.lower(q), t) > 0))
    return F.concat(in_desc, F.filter(in_quals, lambda t: ~F.array_contains(in_desc, t)))


# An e-mail address: local part, "@", dot-joined labels and a final alphabetic label.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
# Mailboxes that never reach a person.
UNWANTED_MAILBOX_WORDS = ["noreply", "no-reply", "donotreply", "support", "help"]


def emails_in(text) -> Column:
    """Distinct addresses in order of appearance, minus no-reply and support boxes."""
    found = F.regexp_extract_all(F.coalesce(col(text), F.lit("")), F.lit(EMAIL), 0)

    def wanted(e):
        low = F.lower(e)
        bad = F.lit(False)
        for w in UNWANTED_MAILBOX_WORDS:
            bad = bad | low.contains(w)
        return ~bad

    return F.array_distinct(F.filter(found, wanted))


# companyLinks keys that may hold the LinkedIn page, in order.
LINKEDIN_KEYS = ["linkedin", "linkedIn", "linkedinUrl", "linkedInUrl", "linkedin_url",
                 "social_linkedin", "companyLinkedin"]


def _is_linkedin(c: Column) -> Column:
    return F.coalesce(F.lower(c).contains("linkedin"), F.lit(False))


def linkedin(custom_links, company_links_variant, item_variant=None) -> Column:
    """First LinkedIn URL among custom links, company-link keys and social links, else ''."""
    custom = F.filter(F.coalesce(col(custom_links), F.array()),
                      lambda e: _is_linkedin(e["name"]) & _is_linkedin(e["url"]))
    custom_url = F.try_element_at(F.transform(custom, lambda e: e["url"]), F.lit(1))
    cl = col(company_links_variant)
    keyed = [F.when(_is_linkedin(F.try_variant_get(cl, f"$.{k}", "string")),
                    F.try_variant_get(cl, f"$.{k}", "string")) for k in LINKEDIN_KEYS]
    social = F.try_variant_get(cl, "$.socialLinks", "variant")
    social_text = F.when(F.schema_of_variant(social) == "STRING",
                         F.try_variant_get(social, "$", "string"))
    social_list = F.coalesce(F.try_variant_get(social, "$", "array<variant>"),
                             F.try_variant_get(F.try_parse_json(social_text), "$",
                                               "array<variant>"))
    social_urls = F.transform(
        F.coalesce(social_list, F.array()),
        lambda e: F.coalesce(
            F.when(F.schema_of_variant(e) == "STRING", F.try_variant_get(e, "$", "string")),
            F.try_variant_get(e, "$.url", "string")))
    social_first = F.try_element_at(F.filter(social_urls, _is_linkedin), F.lit(1))
    social_plain = F.when(social_list.isNull() & _is_linkedin(social_text), social_text)
    return F.coalesce(custom_url, *keyed, social_first, social_plain, F.lit(""))


def company_size(revenue, employees) -> Column:
    """Trimmed revenue and headcount, the filled ones joined by a space."""
    r, e = strip_ws(col(revenue)), strip_ws(col(employees))
    return F.concat_ws(" ", F.when(r != "", r), F.when(e != "", e))


def placeholder_email(title, location) -> Column:
    """no-email-<title_location, 20 safe characters>@placeholder.com."""
    part = F.concat(F.coalesce(col(title), F.lit("undefined")), F.lit("_"),
                    F.coalesce(col(location), F.lit("undefined")))
    part = F.substring(F.regexp_replace(part, "[^A-Za-z0-9]", "_"), 1, 20)
    return F.concat(F.lit("no-email-"), part, F.lit("@placeholder.com"))


REPORT_ZONE = "America/Los_Angeles"


def pacific_datetime(ts) -> Column:
    """"Aug 12, 2025, 01:49 PM" in Pacific time."""
    return F.date_format(F.from_utc_timestamp(col(ts), REPORT_ZONE), "MMM d, yyyy, hh:mm a")


def pacific_short_date(ts) -> Column:
    """"Aug 12" in Pacific time."""
    return F.date_format(F.from_utc_timestamp(col(ts), REPORT_ZONE), "MMM d")


def excerpt(text, limit: int = 150) -> Column:
    t = F.coalesce(col(text), F.lit(""))
    return F.when(F.length(t) <= limit, t).otherwise(
        F.concat(F.substring(t, 1, limit), F.lit("...")))


# Headline separators, tried in this order; then whichever joining word comes first.
HEADLINE_SEPARATORS = ["|", "-", "@", ","]
HEADLINE_WORD = r"(?is)^(.*?) (?:at|with|for) "


def headline_title(headline) -> Column:
    """Job title out of a web-result headline; 'Unknown Position' when empty."""
    h = col(headline)
    out = None
    for sep in HEADLINE_SEPARATORS:
        cond = F.instr(h, sep) > 0
        val = F.substring_index(h, sep, 1)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    out = out.when(h.rlike(HEADLINE_WORD), F.regexp_extract(h, HEADLINE_WORD, 1))
    title = strip_ws(out.otherwise(h))
    return F.when(title.isNull() | (title == ""), F.lit("Unknown Position")).otherwise(title)


def split_title(headline) -> Column:
    """(title, employer) of a "Title - Employer" headline; employer null otherwise."""
    h = col(headline)
    pos = F.instr(h, " - ")
    title = F.when(pos > 0, F.substring(h, F.lit(1), pos - 1)).otherwise(h)
    employer = F.when(pos > 0, F.substring(h, pos + 3, F.lit(1 << 30)))
    return F.struct(strip_ws(title).alias("title"), strip_ws(employer).alias("employer"))


# "at / with / for / join" + whitespace + the shortest name-like run before " in" . ! ,
EMPLOYER_IN_TEXT = r"(?i)(?:at|with|for|join)\s+([\p{L}\p{N}_\s&']+?)(?: in|[.!,])"


def inferred_employer(company, title, description, pay_words: list[str]) -> Column:
    """A missing employer from "Employer - Title" or the description, refusing pay words."""
    pay = F.array(*[F.lit(w) for w in pay_words]) if pay_words else F.array().cast(
        "array<string>")

    def refused(c):
        return F.array_contains(pay, F.lower(strip_ws(c)))

    t = col(title)
    pos = F.instr(t, " - ")
    from_title = strip_ws(F.when(pos > 0, F.substring(t, F.lit(1), pos - 1)))
    from_title = F.when(from_title.isNotNull() & ~refused(from_title), from_title)
    m = F.regexp_extract(F.coalesce(col(description), F.lit("")), EMPLOYER_IN_TEXT, 1)
    from_text = strip_ws(F.when(m != "", m))
    from_text = F.when(from_text.isNotNull() & ~refused(from_text), from_text)
    return F.when(filled(company), col(company)).otherwise(
        F.coalesce(from_title, from_text, F.lit("Unknown Company")))


def _site_clean(c: Column) -> Column:
    s = F.regexp_replace(F.lower(c), "^www\\.", "")
    return F.regexp_replace(s, "\\.(com|org|net)$", "")


def site_employer(source, domain, link, pay_words: list[str]) -> Column:
    """Employer of a web result from its source, domain or link host."""
    pay = F.array(*[F.lit(w) for w in pay_words]) if pay_words else F.array().cast(
        "array<string>")
    src = col(source)
    src = F.when(~F.coalesce(F.lower(src).contains("search engine"), F.lit(False)), src)
    cands = F.array(_site_clean(src), _site_clean(col(domain)),
                    _site_clean(F.when(col(link).isNotNull(), host_of(link))))
    ok = F.filter(cands, lambda c: c.isNotNull() & (F.length(c) > 2) & ~F.array_contains(pay, c))
    return F.try_element_at(ok, F.lit(1))


def hourly_text(title, snippet) -> Column:
    """Headline or snippet advertising hourly pay."""
    t = F.lower(F.concat(F.coalesce(col(title), F.lit("")), F.lit(" "),
                         F.coalesce(col(snippet), F.lit(""))))
    return (t.contains("per hour") | t.contains("/hour") | t.contains("/hr")
            | t.rlike(r"\bhour(ly)?\s*(rate|wage|pay)"))


def hourly_pay_text(text) -> Column:
    """Pay text that names an hourly rate ("hour" or "/hr")."""
    low = F.lower(col(text))
    return F.coalesce(low.contains("hour") | low.contains("/hr"), F.lit(False))
