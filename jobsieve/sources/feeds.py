"""Landed feed responses -> one row per posting item.

Each response row carries a raw body as fetched. Bodies are parsed once per
row into Spark's VARIANT type (``try_parse_json``), so a body that is not
JSON simply yields no items, the JSON type of every member stays visible
(pay must be a JSON number, not a string) and nothing is inferred.

Items get ``seq = response_seq * 100000 + position``; every "first" in the
package is defined on it. Identical landed copies of a response share
``response_seq``; readers drop the copies after projecting the fields they
need, so the de-duplication shuffle moves parsed columns, not raw bodies.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import first_filled, first_nonzero

SEQ_STRIDE = 100000

PAGE_COLUMNS = ["run_id", "response_seq", "feed", "search_term", "search_location",
                "page", "page_size", "status", "fetched_at"]

# Where each feed keeps its item array, in order of preference.
ITEM_PATHS = {
    "structured": ["$.data", "$.jobs"],
    "board": ["$.returnvalue.data"],
    "multiboard": ["$.jobs"],
    "jobs_serp": ["$.jobs"],
    "web_serp": ["$.organic_results"],
    "hits": ["$.hits", "$.jobs", "$.results", "$.data"],
}

NUMERIC_TYPES = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def vstr(v, path: str) -> Column:
    """A member as text (objects and arrays as JSON text), null when absent."""
    return F.try_variant_get(v, path, "string")


def vnum(v, path: str) -> Column:
    """A member as a double, only when it is a JSON number."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind.rlike(NUMERIC_TYPES), F.try_variant_get(v, path, "double"))


def vbool(v, path: str) -> Column:
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def varr(v, path: str) -> Column:
    """A member as an array of variants, null unless it is a JSON array."""
    return F.try_variant_get(v, path, "array<variant>")


def ok_status(feed="feed", status="status") -> Column:
    """Success: 201 for the board feed, any 2xx status for the others."""
    f, s = F.col(feed), F.col(status)
    return F.when(f == "board", s == 201).otherwise(s.between(200, 299))


def parsed(responses: DataFrame) -> DataFrame:
    """Page columns plus ``doc``, the body parsed as VARIANT (null if not JSON)."""
    return responses.select(*PAGE_COLUMNS, F.try_parse_json("body").alias("doc"))


def item_array(doc: Column, paths: list[str]) -> Column:
    return F.coalesce(*[varr(doc, p) for p in paths]) if len(paths) > 1 else varr(doc, paths[0])


def items(responses: DataFrame, feed: str, only_ok: bool = True,
          paths: list[str] | None = None, page_extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per item of a feed's responses: page columns, pos, seq and ``item``.

    Copies are not yet removed; callers project what they need and then call
    :func:`distinct_items`.
    """
    r = responses.where(F.col("feed") == feed)
    if only_ok:
        r = r.where(ok_status())
    doc = parsed(r)
    extra = page_extra(F.col("doc")) if callable(page_extra) else {}
    doc = doc.select(*PAGE_COLUMNS, *[c.alias(n) for n, c in extra.items()],
                     item_array(F.col("doc"), paths or ITEM_PATHS[feed]).alias("arr"))
    out = doc.select(*PAGE_COLUMNS, *extra.keys(), F.posexplode("arr").alias("pos", "item"))
    return out.withColumn("seq", F.col("response_seq") * SEQ_STRIDE + F.col("pos"))


def distinct_items(df: DataFrame, key: str = "seq") -> DataFrame:
    """Drop landed copies: rows equal in ``key`` came from identical responses."""
    return df.dropDuplicates([key])


def distinct_responses(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["response_seq"])


# --------------------------------------------------------------------------
# structured feed


def structured_items(responses: DataFrame) -> DataFrame:
    """Items of successful structured responses (copies not yet removed)."""
    return items(responses, "structured")


def read_structured(responses: DataFrame) -> DataFrame:
    """One row per structured item with its JSON text and arrival order."""
    it = structured_items(responses)
    out = it.select("run_id", "response_seq", "seq", "search_term",
                    F.to_json("item").alias("item"))
    return distinct_items(out)


def structured_fields(item: Column) -> dict[str, Column]:
    """Canonical posting fields of a structured item (first-filled aliases)."""
    s = partial(vstr, item)
    n = partial(vnum, item)
    smin = first_nonzero(n("$.compensation_annual_min_usd"), n("$.salary_min_usd"))
    smax = first_nonzero(n("$.compensation_annual_max_usd"), n("$.salary_max_usd"))
    smin = F.floor(smin + 0.5).cast("double")
    smax = F.floor(smax + 0.5).cast("double")
    return {
        "title": first_filled(s("$.title"), s("$.job_title"), default="No title"),
        "company": first_filled(s("$.company_name"), s("$.company"), default="Unknown Company"),
        "location": first_filled(s("$.location"), s("$.job_location"), s("$.city"),
                                 default="Location not specified"),
        "apply_link": first_filled(s("$.apply_url"), s("$.url"), s("$.job_url"), default=""),
        "company_website": first_filled(s("$.company_url"), s("$.company_website"),
                                        s("$.company_domain"), default=""),
        "salary": first_filled(s("$.salary_text"), s("$.compensation_text"),
                               s("$.salary_string"), default=""),
        "salary_min": smin,
        "salary_max": smax,
        "salary_period": F.when(smin.isNotNull() | smax.isNotNull(), F.lit("year")),
        "salary_currency": F.lit("USD"),
        "description": first_filled(s("$.description"), s("$.job_description"), s("$.summary"),
                                    default=""),
        "job_id": first_filled(s("$.id"), s("$.job_id"), default=""),
        "posted_at": first_filled(s("$.posted_at"), s("$.date_posted"), s("$.published_at"),
                                  default=""),
        "linkedin": first_filled(s("$.company_object.linkedin_url"), s("$.linkedin_url"),
                                 s("$.company_linkedin_url"), default=""),
        "schedule": first_filled(s("$.job_type"), s("$.schedule"), default=""),
        "experience_level": first_filled(s("$.seniority"), s("$.experience_level"), default=""),
        "skills": F.coalesce(F.try_variant_get(item, "$.skills", "array<string>"),
                             F.array().cast("array<string>")),
        "country": s("$.country"),
        "company_type": s("$.company_type"),
    }


def normalize_structured(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Canonical structured postings, one row per distinct item.

    ``columns`` limits the posting fields that are extracted (and shuffled by
    the copy removal); page columns and ``seq`` are always kept.
    """
    it = structured_items(responses)
    fields = structured_fields(F.col("item"))
    if columns is not None:
        fields = {k: v for k, v in fields.items() if k in columns}
    out = it.select(*PAGE_COLUMNS, "pos", "seq", *[c.alias(k) for k, c in fields.items()])
    return distinct_items(out)


# --------------------------------------------------------------------------
# board feed


def board_fields(item: Column) -> dict[str, Column]:
    s = partial(vstr, item)
    return {
        "job_key": s("$.jobKey"),
        "title": s("$.title"),
        "company": first_filled(s("$.companyName"), s("$.company")),
        "job_url": s("$.jobUrl"),
        "apply_url": s("$.applyUrl"),
        "city": s("$.location.city"),
        "full_address": s("$.location.fullAddress"),
        "address_short": s("$.location.formattedAddressShort"),
        "country": s("$.location.country"),
        "salary_text": first_filled(s("$.salary.salaryText"), s("$.salaryText")),
        "salary_min": vnum(item, "$.salary.salaryMin"),
        "salary_max": vnum(item, "$.salary.salaryMax"),
        "salary_type": s("$.salary.salaryType"),
        "salary_currency": s("$.salary.salaryCurrency"),
        "remote": F.coalesce(vbool(item, "$.isRemote"), vbool(item, "$.remote")),
        "description": s("$.description"),
        "company_revenue": s("$.companyRevenue"),
        "company_employees": s("$.companyNumEmployees"),
        "company_url": s("$.companyUrl"),
        "company_links": F.transform_values(
            F.try_variant_get(item, "$.companyLinks", "map<string,variant>"),
            lambda k, v: F.try_variant_get(v, "$", "string")),
        "links_doc": F.try_variant_get(item, "$.companyLinks", "variant"),
        "custom_links": F.try_variant_get(item, "$.customLinks",
                                          "array<struct<name:string,url:string>>"),
        "job_types": F.try_variant_get(item, "$.jobType", "array<string>"),
        "date_published": s("$.datePublished"),
        "posted_date": first_filled(s("$.postedDate"), s("$.datePublished"), default=""),
        "full_description": first_filled(s("$.descriptionHtml"), s("$.description"), default=""),
        "job_type": first_filled(
            F.array_join(F.try_variant_get(item, "$.jobType", "array<string>"), ", "),
            F.when(F.schema_of_variant(F.try_variant_get(item, "$.jobType", "variant")) == "STRING", s("$.jobType")),
            default="Full-time"),
    }


def read_board(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Board postings of successful (201) responses, tagged with term and city."""
    it = items(responses, "board")
    fields = board_fields(F.col("item"))
    if columns is not None:
        fields = {k: v for k, v in fields.items() if k in columns}
    out = it.select(*PAGE_COLUMNS, "pos", "seq", *[c.alias(k) for k, c in fields.items()])
    return distinct_items(out)


# --------------------------------------------------------------------------
# multiboard feed


def multiboard_fields(item: Column) -> dict[str, Column]:
    s = partial(vstr, item)
    return {
        "job_id": first_filled(s("$.job_id"), s("$.id")),
        "title": s("$.title"),
        "company": s("$.company"),
        "location": s("$.location"),
        "salary": s("$.salary"),
        "link": first_filled(s("$.job_url"), s("$.url")),
        "source": first_filled(s("$.site"), default="Unknown"),
        "parent_url": s("$.company_url"),
        "posted": first_filled(s("$.date_posted"), s("$.posted_date")),
        "description": first_filled(s("$.description"), s("$.summary")),
    }


def read_multiboard(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    it = items(responses, "multiboard")
    fields = multiboard_fields(F.col("item"))
    if columns is not None:
        fields = {k: v for k, v in fields.items() if k in columns}
    out = it.select(*PAGE_COLUMNS, "pos", "seq", *[c.alias(k) for k, c in fields.items()])
    return distinct_items(out)


# --------------------------------------------------------------------------
# job-search results feed

HIGHLIGHTS = "array<struct<title:string,items:array<string>>>"


def jobs_serp_fields(item: Column) -> dict[str, Column]:
    s = partial(vstr, item)
    return {
        "title": s("$.title"),
        "company": s("$.company_name"),
        "location": s("$.location"),
        "via": s("$.via"),
        "description": s("$.description"),
        "posted_at": s("$.detected_extensions.posted_at"),
        "schedule": s("$.detected_extensions.schedule"),
        "highlights": F.coalesce(F.try_variant_get(item, "$.job_highlights", HIGHLIGHTS),
                                 F.array().cast(HIGHLIGHTS)),
        "highlight_count": F.coalesce(F.size(varr(item, "$.job_highlights")), F.lit(0)),
        "apply_link": s("$.apply_link"),
    }


def read_jobs_serp(responses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Job-search postings; bodies with an ``error`` member give none."""
    r = responses.where(F.col("feed") == "jobs_serp").where(ok_status())
    doc = parsed(r)
    has_error = F.try_variant_get(F.col("doc"), "$.error", "variant").isNotNull() & \
        ~F.is_variant_null(F.try_variant_get(F.col("doc"), "$.error", "variant"))
    doc = doc.where(F.col("doc").isNotNull() & ~F.coalesce(has_error, F.lit(False)))
    doc = doc.select(*PAGE_COLUMNS,
                     vstr(F.col("doc"), "$.pagination.next_page_token").alias("next_token"),
                     varr(F.col("doc"), "$.jobs").alias("arr"))
    it = doc.select(*PAGE_COLUMNS, "next_token", F.posexplode("arr").alias("pos", "item"))
    it = it.withColumn("seq", F.col("response_seq") * SEQ_STRIDE + F.col("pos"))
    fields = jobs_serp_fields(F.col("item"))
    if columns is not None:
        fields = {k: v for k, v in fields.items() if k in columns}
    out = it.select(*PAGE_COLUMNS, "pos", "seq", "next_token",
                    *[c.alias(k) for k, c in fields.items()])
    return distinct_items(out)


# --------------------------------------------------------------------------
# web results feed


def read_web_serp(responses: DataFrame) -> DataFrame:
    """Ranked web results: rank is the 1-based position in the result list."""
    it = items(responses, "web_serp")
    s = partial(vstr, F.col("item"))
    out = it.select(*PAGE_COLUMNS, "pos", "seq", (F.col("pos") + 1).alias("rank"),
                    s("$.title").alias("title"), s("$.link").alias("link"),
                    s("$.snippet").alias("snippet"), s("$.source").alias("source"),
                    s("$.domain").alias("domain"))
    return distinct_items(out)


# --------------------------------------------------------------------------
# contact lookups


def read_contacts(responses: DataFrame) -> DataFrame:
    """Contact candidates: many per domain lookup, one per company lookup. Copies of
    responses are dropped after parsing, so no body is shuffled."""
    r = responses.where(F.col("feed") == "contacts").where(ok_status())
    doc = r.select("response_seq", "search_term", "search_location",
                   F.try_parse_json("body").alias("doc"))
    by_domain = (doc.where(F.col("search_location") == "domain")
                 .select("response_seq", "search_term",
                         F.posexplode(varr(F.col("doc"), "$.data.emails")).alias("_pos", "e"))
                 .select("response_seq", "_pos", F.lit("domain").alias("lookup"),
                         F.lit(None).cast("string").alias("company"),
                         F.col("search_term").alias("domain"),
                         vstr(F.col("e"), "$.value").alias("email"),
                         vstr(F.col("e"), "$.first_name").alias("first_name"),
                         vstr(F.col("e"), "$.last_name").alias("last_name"),
                         vstr(F.col("e"), "$.position").alias("position"),
                         F.try_variant_get(F.col("e"), "$.confidence", "int").alias("confidence")))
    one = F.try_variant_get(F.col("doc"), "$.data.email", "variant")
    by_company = (doc.where(F.col("search_location") == "company")
                  .where(one.isNotNull() & ~F.is_variant_null(one))
                  .select("response_seq", F.lit(0).alias("_pos"), F.lit("company").alias("lookup"),
                          F.col("search_term").alias("company"),
                          F.lit(None).cast("string").alias("domain"),
                          vstr(one, "$.value").alias("email"),
                          vstr(one, "$.first_name").alias("first_name"),
                          vstr(one, "$.last_name").alias("last_name"),
                          F.lit(None).cast("string").alias("position"),
                          F.try_variant_get(one, "$.confidence", "int").alias("confidence")))
    found = by_domain.unionByName(by_company).where(F.col("email").isNotNull())
    return found.dropDuplicates(["response_seq", "_pos"]).drop("_pos")


# --------------------------------------------------------------------------
# generic search envelopes


def read_hits(responses: DataFrame) -> DataFrame:
    it = items(responses, "hits")
    s = partial(vstr, F.col("item"))
    out = it.select("seq", s("$.id").alias("id"), s("$.title").alias("title"),
                    s("$.company").alias("company"), s("$.location").alias("location"))
    return distinct_items(out)


# --------------------------------------------------------------------------
# page-level views


def failed(feed="feed", status="status") -> Column:
    return ~ok_status(feed, status)


def response_errors(responses: DataFrame) -> DataFrame:
    """Failed responses as (city, term, status, message) error records."""
    doc = F.try_parse_json("body")
    msg_kind = F.schema_of_variant(F.try_variant_get(doc, "$.message", "variant"))
    message = (F.when(doc.isNotNull() & (msg_kind == "STRING"),
                      F.try_variant_get(doc, "$.message", "string"))
               .when(doc.isNull() & (F.col("body") != ""), F.col("body"))
               .otherwise(F.lit("Unknown error")))
    return distinct_responses(responses.where(failed()).select(
        "response_seq", "run_id", "feed", F.col("search_location").alias("city"), "search_term",
        F.col("status").cast("string").alias("status"), "fetched_at", message.alias("message")))


def page_items_count(doc: Column, feed: Column) -> Column:
    """Length of the feed's item array, 0 when there is none."""
    def n(paths):
        return F.coalesce(F.size(item_array(doc, paths)), F.lit(0))
    return (F.when(feed == "structured", n(["$.data", "$.jobs"]))
            .when(feed == "board", n(["$.returnvalue.data"]))
            .otherwise(n(["$.jobs", "$.organic_results"])))


def page_summary(responses: DataFrame) -> DataFrame:
    """One row per distinct response: item count, next token and success flag."""
    doc = parsed(responses)
    out = doc.select(*PAGE_COLUMNS,
                     page_items_count(F.col("doc"), F.col("feed")).alias("items"),
                     vstr(F.col("doc"), "$.pagination.next_page_token").alias("next_token"),
                     ok_status().alias("ok"))
    return distinct_responses(out)
