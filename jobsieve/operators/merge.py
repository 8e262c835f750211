"""Set-based merges into the jobs, contacts and exclusion tables.

Plain Parquet tables cannot be updated in place, so every merge is a join
that returns the **next snapshot** of the table with an ``action`` per row
(``inserted``, ``updated``/``replaced`` or ``unchanged``). Writers store the
snapshot at a new location (:func:`write_snapshot`), never over the one being
read, so a failed or repeated write leaves the previous snapshot intact.

Batch order is ``(file_name, position)``; "the last record wins" is a grouped
``max`` of a struct led by that order, which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.salary import plain_number
from jobsieve.functions.text import blank_to_null, filled, first_filled, lower_strip, strip_ws
from jobsieve.operators import rules as R

MAX_TEXT = 255

# Columns of the jobs table that an exported record has no value for.
NOT_IN_RECORDS = ["parent_company", "contact_name", "contact_title", "email", "linkedin", "company_size"]


def stable_id(prefix: str, *parts) -> Column:
    """Deterministic id from key parts: md5 over length-prefixed parts.

    Length prefixes keep ("ab", "c") and ("a", "bc") apart; the prefix letter
    and length keep new ids disjoint from ids issued by other systems.
    """
    pieces = []
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        s = F.coalesce(c.cast("string"), F.lit("\u0000null"))
        pieces += [F.length(s).cast("string"), F.lit(":"), s, F.lit("|")]
    return F.concat(F.lit(prefix), F.md5(F.concat(*pieces)))


def key_of(*parts) -> Column:
    """A join key from parts: length-prefixed and joined, null when any part is null."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces = []
    for c in cols:
        t = c.cast("string")
        pieces += [F.length(t).cast("string"), F.lit(":"), t, F.lit("|")]
    anynull = F.lit(False)
    for c in cols:
        anynull = anynull | c.isNull()
    return F.when(~anynull, F.concat(*pieces))


def pair_with_batch(table: DataFrame, batch: DataFrame, table_key: Column, batch_key: Column,
                    fill: dict[str, Column], large_batch: bool = False) -> DataFrame:
    """Every table row beside its batch record, plus one row per unmatched batch key.

    The table is the large side and is only scanned, never shuffled: a semi
    join against the batch's keys (the build side, which adaptive execution
    broadcasts while the batch is small) finds the keys already stored; batch
    keys without a stored row become placeholder rows (null ``id``, key
    columns from ``fill``); one left join then pairs every row with its
    record. ``table_key`` is null for rows that can never match; every batch
    row must have a non-null ``batch_key``. Adds ``_new`` (placeholder) and
    ``_matched`` (stored row with a record).

    A batch that grows with the table is never small: with ``large_batch`` one
    full join shuffles both sides once, and a batch grouped by ``batch_key``
    not again. It holds the table rows of one key in memory, so the key should
    name one table row or a few.
    """
    t = table.withColumn("_jk", table_key)
    b = batch.withColumn("_bk", batch_key)
    if large_batch:
        j = t.join(b, t["_jk"] == b["_bk"], "full")
        j = j.withColumns({c: F.coalesce(F.col(c), value) for c, value in fill.items()})
    else:
        keys = b.select(F.col("_bk").alias("_hk"))
        hit = (t.select("_jk").where(F.col("_jk").isNotNull())
               .join(keys, F.col("_jk") == F.col("_hk"), "left_semi").dropDuplicates())
        missing = b.join(hit, b["_bk"] == hit["_jk"], "left_anti")
        placeholders = missing.select(
            *[(fill[f.name] if f.name in fill else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in table.schema.fields], F.col("_bk").alias("_jk"))
        universe = t.unionByName(placeholders)
        j = universe.join(b, universe["_jk"] == b["_bk"], "left")
    return (j.withColumn("_new", F.col("id").isNull())
            .withColumn("_matched", F.col("id").isNotNull() & F.col("_bk").isNotNull())
            .drop("_jk", "_bk"))


def batch_records(records: DataFrame) -> DataFrame:
    """Export records as merge input: url = apply_link, null when ''."""
    return records.withColumn("url", F.when(F.col("apply_link") != "", F.col("apply_link")))


def last_per_key(batch: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The last batch record per key by (file_name, position)."""
    g = batch.groupBy(*keys).agg(F.max(F.struct("file_name", "position", *cols)).alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(f"b_{c}") for c in
                             ["file_name", "position"] + cols])


def upsert_jobs(stored: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """Merge on exact (title, company): the last record per key updates location,
    salary, url, job_details, domain and parent_url of every stored row with the
    key (even with blanks); new keys insert one row."""
    as_of = F.lit(as_of).cast("timestamp")
    b = batch_records(records).where(F.col("title").isNotNull() & F.col("company").isNotNull())
    upd = {"location": "location", "salary": "salary", "url": "url",
           "job_details": "description", "domain": "company_domain",
           "parent_url": "company_website"}
    last = last_per_key(b.withColumnRenamed("title", "k_title").withColumnRenamed(
        "company", "k_company"), ["k_title", "k_company"], list(set(upd.values())))
    j = pair_with_batch(stored, last, key_of("title", "company"), key_of("k_title", "k_company"),
                        {"title": F.col("k_title"), "company": F.col("k_company")})
    matched, new = F.col("_matched"), F.col("_new")
    out = {"id": F.when(new, stable_id("j", "k_title", "k_company")).otherwise(F.col("id")),
           "title": F.col("title"), "company": F.col("company")}
    for col_name, src in upd.items():
        out[col_name] = F.when(matched | new, F.col(f"b_{src}")).otherwise(F.col(col_name))
    out["date_added"] = F.when(new, as_of).otherwise(F.col("date_added"))
    out["last_updated"] = F.when(new | matched, as_of).otherwise(F.col("last_updated"))
    out["action"] = F.when(new, "inserted").when(matched, "updated").otherwise("unchanged")
    rest = [c for c in stored.columns if c not in out]
    return j.select(*[e.alias(k) for k, e in out.items()], *rest)


def upsert_jobs_by_location(stored: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """Merge on exact (title, company, location); a null location never matches.
    Matched rows keep id, date_added, contacts_last_viewed and parent_url."""
    as_of = F.lit(as_of).cast("timestamp")
    b = batch_records(records).where(F.col("title").isNotNull())
    b = b.withColumn("company", F.when(filled("company"), F.col("company"))
                     .otherwise("Unknown Company"))
    cols = ["salary", "url", "description", "company_domain", "company_website", "job_board_date_added"]
    keyed = b.select("file_name", "position", *cols, F.col("title").alias("k_title"),
                     F.col("company").alias("k_company"), F.col("location").alias("k_location"),
                     F.when(F.col("location").isNull(), F.struct("file_name", "position"))
                     .alias("k_single"))
    last = last_per_key(keyed, ["k_title", "k_company", "k_location", "k_single"], cols)
    # A record without location gets a key of its own (its file and position).
    batch_key = F.coalesce(key_of("k_title", "k_company", "k_location"),
                           key_of(F.lit("single"), "k_single.file_name", "k_single.position"))
    j = pair_with_batch(stored, last, key_of("title", "company", "location"), batch_key,
                        {"title": F.col("k_title"), "company": F.col("k_company"),
                         "location": F.col("k_location")})
    matched, new = F.col("_matched"), F.col("_new")
    take = matched | new
    out = {
        "id": F.when(new, stable_id("j", "k_title", "k_company", "k_location",
                                    F.col("k_single.file_name"), F.col("k_single.position")))
        .otherwise(F.col("id")),
        "title": F.when(take, F.col("k_title")).otherwise(F.col("title")),
        "company": F.when(take, F.col("k_company")).otherwise(F.col("company")),
        "location": F.when(take, F.col("k_location")).otherwise(F.col("location")),
        "salary": F.when(take, F.col("b_salary")).otherwise(F.col("salary")),
        "url": F.when(take, F.col("b_url")).otherwise(F.col("url")),
        "job_details": F.when(take, F.col("b_description")).otherwise(F.col("job_details")),
        "domain": F.when(take, F.col("b_company_domain")).otherwise(F.col("domain")),
        "parent_url": F.when(new, F.col("b_company_website")).otherwise(F.col("parent_url")),
        "date_added": F.when(new, as_of).otherwise(F.col("date_added")),
        "last_updated": F.when(take, as_of).otherwise(F.col("last_updated")),
        "job_board_date_added": F.when(take, F.col("b_job_board_date_added")).otherwise(F.col("job_board_date_added")),
        "action": F.when(new, "inserted").when(matched, "updated").otherwise("unchanged"),
    }
    for c in NOT_IN_RECORDS:
        out[c] = F.when(take, F.lit(None).cast("string")).otherwise(F.col(c))
    rest = [c for c in stored.columns if c not in out]
    return j.select(*[e.alias(k) for k, e in out.items()], *rest)


def upsert_jobs_replace(stored: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """Merge on (title, company): a match keeps only its id; everything else comes
    from the record and the row looks newly added."""
    as_of = F.lit(as_of).cast("timestamp")
    b = batch_records(records).where(F.col("title").isNotNull() & F.col("company").isNotNull())
    cols = ["location", "salary", "url", "description", "company_domain", "company_website", "job_board_date_added"]
    last = last_per_key(b.withColumnRenamed("title", "k_title").withColumnRenamed(
        "company", "k_company"), ["k_title", "k_company"], cols)
    j = pair_with_batch(stored, last, key_of("title", "company"), key_of("k_title", "k_company"),
                        {"title": F.col("k_title"), "company": F.col("k_company")})
    matched, new = F.col("_matched"), F.col("_new")
    take = matched | new
    out = {
        "id": F.when(new, stable_id("j", "k_title", "k_company")).otherwise(F.col("id")),
        "title": F.col("title"),
        "company": F.col("company"),
        "location": F.when(take, F.col("b_location")).otherwise(F.col("location")),
        "salary": F.when(take, F.col("b_salary")).otherwise(F.col("salary")),
        "url": F.when(take, F.col("b_url")).otherwise(F.col("url")),
        "job_details": F.when(take, F.col("b_description")).otherwise(F.col("job_details")),
        "domain": F.when(take, F.col("b_company_domain")).otherwise(F.col("domain")),
        "parent_url": F.when(take, F.col("b_company_website")).otherwise(F.col("parent_url")),
        "date_added": F.when(take, as_of).otherwise(F.col("date_added")),
        "last_updated": F.when(take, as_of).otherwise(F.col("last_updated")),
        "contacts_last_viewed": F.when(take, F.lit(None).cast("timestamp"))
        .otherwise(F.col("contacts_last_viewed")),
        "job_board_date_added": F.when(take, F.col("b_job_board_date_added")).otherwise(F.col("job_board_date_added")),
        "action": F.when(new, "inserted").when(matched, "replaced").otherwise("unchanged"),
    }
    for c in NOT_IN_RECORDS:
        out[c] = F.when(take, F.lit(None).cast("string")).otherwise(F.col(c))
    rest = [c for c in stored.columns if c not in out]
    return j.select(*[e.alias(k) for k, e in out.items()], *rest)


def upsert_jobs_by_url(stored: DataFrame, records: DataFrame, as_of) -> DataFrame:
    """Merge on the exact trimmed url; keeps date_added and id of matched rows and
    writes only columns the jobs table has."""
    as_of = F.lit(as_of).cast("timestamp")
    b = batch_records(records).where(F.col("url").isNotNull())
    b = b.withColumn("k_url", strip_ws("url"))
    cols = ["title", "company", "location", "salary", "description", "company_domain", "company_website"]
    last = last_per_key(b, ["k_url"], cols)
    j = pair_with_batch(stored, last, key_of(strip_ws("url")), key_of("k_url"),
                        {"url": F.col("k_url")})
    matched, new = F.col("_matched"), F.col("_new")
    take = matched | new
    out = {
        "id": F.when(new, stable_id("j", "k_url")).otherwise(F.col("id")),
        "url": F.col("url"),
        "title": F.when(take, F.col("b_title")).otherwise(F.col("title")),
        "company": F.when(take, F.col("b_company")).otherwise(F.col("company")),
        "location": F.when(take, F.col("b_location")).otherwise(F.col("location")),
        "salary": F.when(take, F.col("b_salary")).otherwise(F.col("salary")),
        "job_details": F.when(take, F.col("b_description")).otherwise(F.col("job_details")),
        "domain": F.when(take, F.col("b_company_domain")).otherwise(F.col("domain")),
        "parent_url": F.when(new, F.col("b_company_website")).otherwise(F.col("parent_url")),
        "date_added": F.when(new, as_of).otherwise(F.col("date_added")),
        "last_updated": F.when(take, as_of).otherwise(F.col("last_updated")),
        "action": F.when(new, "inserted").when(matched, "updated").otherwise("unchanged"),
    }
    rest = [c for c in stored.columns if c not in out]
    return j.select(*[e.alias(k) for k, e in out.items()], *rest)


def first_url_flags(batch: DataFrame, stored: DataFrame, flag: str = "url_taken",
                    within: str | None = None) -> DataFrame:
    """Add ``flag``: the url equals a stored url or the url of an earlier record,
    with ``within`` of an earlier record that shares that column."""
    group = F.col(within) if within else F.lit("")
    # Stored urls are looked up only for the batch's urls (the batch is the
    # build side), so the stored table is scanned, not de-duplicated whole.
    batch_urls = batch.select(F.col("url").alias("_bu")).where(F.col("_bu").isNotNull())
    stored_urls = (stored.select(F.col("url").alias("_su")).where(F.col("_su").isNotNull())
                   .join(batch_urls, F.col("_su") == F.col("_bu"), "left_semi")
                   .dropDuplicates().withColumn("_in_stored", F.lit(True)))
    firsts = batch.where(F.col("url").isNotNull()).groupBy(F.col("url").alias("_fu"), group.alias("_fg")).agg(
        F.min(F.struct("file_name", "position")).alias("_first"))
    b = batch.join(stored_urls, batch["url"] == stored_urls["_su"], "left") \
        .join(firsts, (F.col("url") == F.col("_fu")) & (group == F.col("_fg")), "left")
    earlier = F.struct("file_name", "position") > F.col("_first")
    taken = F.col("url").isNotNull() & (F.coalesce(F.col("_in_stored"), F.lit(False))
                                        | F.coalesce(earlier, F.lit(False)))
    return b.withColumn(flag, taken).drop("_su", "_in_stored", "_fu", "_fg", "_first")


def enforce_constraints(records: DataFrame, stored: DataFrame, within: str | None = None) -> DataFrame:
    """Accept or reject each record with all its contacts; first failing rule wins.
    ``within`` names the column that tells several batches apart."""
    b = first_url_flags(batch_records(records), stored, within=within)
    too_long = F.lit(False)
    for c in ["title", "company", "location", "salary"]:
        too_long = too_long | F.coalesce(F.length(c) > MAX_TEXT, F.lit(False))
    too_long = too_long | F.exists("emails", lambda e: F.coalesce(F.length(e["email"]) > MAX_TEXT,
                                                                  F.lit(False)))
    null_email = F.exists("emails", lambda e: ~filled(e["email"]))
    reason = (F.when(~filled("title"), "null_title").when(~filled("company"), "null_company")
              .when(too_long, "too_long").when(null_email, "null_email")
              .when(F.col("url_taken"), "url_taken"))
    return b.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .withColumn("contacts", F.size("emails").cast("int"))


def repair_url_collisions(records: DataFrame, stored: DataFrame, as_of) -> DataFrame:
    """Make taken urls unique with a ``t=<epoch ms + k - 1>`` marker."""
    from pyspark.sql import Window
    b = first_url_flags(batch_records(records), stored)
    m = F.unix_millis(F.lit(as_of).cast("timestamp"))
    # Only taken urls need numbers; the others, null ones too, skip the window.
    taken, free = b.where("url_taken"), b.where(~F.col("url_taken"))
    k = F.row_number().over(Window.partitionBy("url").orderBy("file_name", "position"))
    sep = F.when(F.col("url").contains("?"), "&").otherwise("?")
    new_url = F.concat(F.col("url"), sep, F.lit("t="), (m + k - 1).cast("string"))
    return taken.withColumn("new_url", new_url).unionByName(free.withColumn("new_url", F.col("url")))


def assign_ids(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Stable job ids (stored id when the exact key exists) passed to each contact."""
    b = records.where(filled("title") & filled("company"))
    keys = b.select(F.col("title").alias("_bt"), F.col("company").alias("_bc"))
    existing = (stored.select(F.col("title").alias("_t"), F.col("company").alias("_c"), "id")
                .join(keys, (F.col("_t") == F.col("_bt")) & (F.col("_c") == F.col("_bc")),
                      "left_semi")
                .groupBy("_t", "_c").agg(F.min("id").alias("_id")))
    j = b.join(existing, (b["title"] == existing["_t"]) & (b["company"] == existing["_c"]), "left")
    j = j.withColumn("existing", F.col("_id").isNotNull()).withColumn(
        "job_id", F.coalesce(F.col("_id"), stable_id("j", "title", "company")))
    return j.select("file_name", "position", "job_id", "existing",
                    F.explode_outer(F.transform("emails", lambda e: e["email"])).alias("email"))


def backfill(records: DataFrame, stored: DataFrame, as_of=None) -> DataFrame:
    """Insert-only load: one status row per record, with its filled contacts."""
    b = records.withColumn("title", F.when(filled("title"), F.col("title"))
                           .otherwise("Unknown Title")) \
        .withColumn("company", F.when(filled("company"), F.col("company"))
                    .otherwise("Unknown Company"))
    b = first_url_flags(batch_records(b), stored)
    too_long = (F.length("title") > MAX_TEXT) | (F.length("company") > MAX_TEXT)
    status = F.when(too_long | F.col("url_taken"), "rejected").otherwise("inserted")
    n = F.size(F.filter("emails", lambda e: filled(e["email"])))
    return b.withColumn("status", status).withColumn(
        "contacts", F.when(F.col("status") == "inserted", n).otherwise(0).cast("int"))


def backfill_rows(checked: DataFrame) -> DataFrame:
    """The rows that a backfill adds: ``pos`` 0 is the job of an inserted record,
    the others are its contacts at their places in the record, each address once."""
    pay = F.when((F.col("salary_min") != 0) & (F.col("salary_max") != 0), F.concat_ws(
        " ", blank_to_null("salary_currency"), plain_number("salary_min"), F.lit("-"), plain_number("salary_max"),
        blank_to_null("salary_period")))
    ins = checked.where(F.col("status") == "inserted").select(
        "file_name", "position", stable_id("j", "file_name", "position").alias("job_id"), "title", "company",
        first_filled("location", default="Unknown Location").alias("location"), "url",
        first_filled("description", default="No description available").alias("details"), pay.alias("salary"),
        blank_to_null("company_domain").alias("domain"), blank_to_null("company_website").alias("website"), "emails")

    addresses = F.transform("emails", lambda e: e["email"])
    people = F.filter(F.transform("emails", lambda e, i: F.struct((i + 1).alias("pos"), e.alias("e"))), lambda p: (
        filled(p["e"]["email"]) & (F.array_position(addresses, p["e"]["email"]) == p["pos"])))
    contacts = ins.select("file_name", "position", "job_id", "company", "domain", F.explode(people).alias("p")).select(
        "file_name", "position", "p.pos", "job_id", "company", "domain", F.col("p.e.email").alias("email"),
        blank_to_null(strip_ws(F.concat_ws(" ", "p.e.first_name", "p.e.last_name"))).alias("name"),
        F.col("p.e.position").alias("contact_title"))
    rows = ins.drop("emails").withColumn("pos", F.lit(0)).unionByName(contacts, allowMissingColumns=True)
    return rows.select("file_name", "position", "pos", "job_id", "title", "company", "location", "url", "details",
                       "salary", "domain", "website", "email", "name", "contact_title")


def backfill_tables(rows: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """(new job rows, new contact rows) in the tables' own columns."""
    added = [F.lit(as_of).cast("timestamp").alias(c) for c in ("date_added", "last_updated")]
    jobs = rows.where(F.col("pos") == 0).select(
        F.col("job_id").alias("id"), "title", "company", "location", "salary", "url", F.col("details").alias("job_details"),
        "domain", F.col("website").alias("parent_url"), *added)
    contacts = rows.where(F.col("pos") > 0).select(
        stable_id("c", "job_id", "email").alias("id"), "job_id", "name", F.col("contact_title").alias("title"), "email",
        *added, "company", "domain")
    return jobs, contacts


def upsert_contacts(candidates: DataFrame, jobs: DataFrame, contacts: DataFrame,
                    as_of) -> DataFrame:
    """Merge contacts found for jobs on (job_id, email); the next contacts table."""
    as_of = F.lit(as_of).cast("timestamp")
    c = candidates.where(filled("email") & filled("domain")).withColumn("_d", F.lower("domain"))
    j = jobs.where(filled("domain")).select(F.col("id").alias("job_id"),
                                            F.lower("domain").alias("_d"))
    pairs = c.join(j, "_d", "inner")
    # The address leads the key: sorted by it, the like rows of an employer's jobs compress well.
    # Rows without a job get keys of one or three parts, which match nothing and spread over the tasks.
    key = key_of("email", "job_id")
    pairs = pairs.select(F.coalesce(key, key_of(F.lit("no"), F.lit("job"), "email")).alias("k"), F.struct(
        "email", "job_id", "company", "first_name", "last_name", F.col("position").alias("title"), "domain").alias("r"))
    last = pairs.groupBy("k").agg(F.max("r").alias("r")).select(
        "k", F.col("r.email").alias("k_email"), F.when(F.col("r.job_id").isNotNull(), F.col("r")).alias("r"))
    m = pair_with_batch(contacts, last, F.coalesce(key, key_of("id")), F.col("k"),
                        {"job_id": F.col("r.job_id"), "email": F.col("k_email")}, large_batch=True)
    matched, new = F.col("_matched"), F.col("_new")
    take = matched | new
    name = F.nullif(strip_ws(F.concat_ws(" ", F.col("r.first_name"), F.col("r.last_name"))), F.lit(""))
    out = {
        "id": F.when(new, stable_id("c", "r.job_id", "r.email")).otherwise(F.col("id")),
        "job_id": F.col("job_id"),
        "email": F.col("email"),
        "name": F.when(take, name).otherwise(F.col("name")),
        "title": F.when(take, F.col("r.title")).otherwise(F.col("title")),
        "date_added": F.when(new, as_of).otherwise(F.col("date_added")),
        "last_updated": F.when(take, as_of).otherwise(F.col("last_updated")),
        "company": F.when(new, F.col("r.company")).otherwise(F.col("company")),
        "domain": F.when(new, F.col("r.domain")).otherwise(F.col("domain")),
        "action": F.when(new, "inserted").when(matched, "updated").otherwise("unchanged"),
    }
    return m.select(*[e.alias(k) for k, e in out.items()])


def delete_jobs(jobs: DataFrame, contacts: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(jobs, contacts) without the jobs in ``ids`` (column ``id``) and their contacts."""
    d = ids.select(F.col("id").alias("_del")).dropDuplicates()
    kept_jobs = jobs.join(d, jobs["id"] == d["_del"], "left_anti")
    kept_contacts = contacts.join(d, contacts["job_id"] == d["_del"], "left_anti")
    return kept_jobs, kept_contacts


def excluded_job_ids(jobs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Jobs whose lower, trimmed employer equals an active exclusion's name."""
    names = exclusions.where(F.coalesce(F.col("is_active"), F.lit(False))).select(
        lower_strip("company_name").alias("_n")).dropDuplicates()
    return jobs.join(names, lower_strip(jobs["company"]) == names["_n"], "left_semi").select("id")


def purge_orphans(contacts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Contacts whose job exists; null job links stay unless there are no jobs."""
    ids = jobs.select(F.col("id").alias("_id"))
    linked = contacts.where(F.col("job_id").isNotNull()).join(
        ids, F.col("job_id") == F.col("_id"), "left_semi")
    unlinked = contacts.where(F.col("job_id").isNull())
    if jobs.limit(1).count() == 0:
        unlinked = unlinked.limit(0)
    return linked.unionByName(unlinked)


def link_contacts(contacts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Job of each unlinked contact: the employer's earliest-added job."""
    ids = jobs.select(F.col("id").alias("_id"))
    orphans = contacts.join(ids, contacts["job_id"] == ids["_id"], "left_anti")
    first = jobs.groupBy(F.col("company").alias("_c")).agg(F.min(F.struct("date_added", "id"))
                                                           .alias("_j"))
    j = orphans.join(first, orphans["company"] == first["_c"], "left")
    return j.select("id", "company", F.col("_j.id").alias("job_id"))


def exclusion_key(name="company_name", parent="parent_company", trim_name: bool = False):
    n = lower_strip(name) if trim_name else F.lower(name)
    return n, F.coalesce(F.lower(parent), F.lit(""))


def add_exclusions(exclusions: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the first change per (name, parent) key unless an active row covers it."""
    kn, kp = exclusion_key()
    first = changes.groupBy(kn.alias("_kn"), kp.alias("_kp")).agg(
        F.min(F.struct("changed_at", "change_id", "company_name", "parent_company", "reason"))
        .alias("c"))
    active = exclusions.where(F.coalesce(F.col("is_active"), F.lit(False))).select(
        kn.alias("_kn"), kp.alias("_kp")).dropDuplicates()
    added = first.join(active, ["_kn", "_kp"], "left_anti")
    new_rows = added.select(
        stable_id("x", "_kn", "_kp").alias("id"), F.col("c.company_name").alias("company_name"),
        F.col("c.parent_company").alias("parent_company"), F.lit(None).cast("string").alias("domain"),
        F.lit("user").alias("excluded_by"), F.col("c.changed_at").alias("excluded_at"),
        F.col("c.reason").alias("reason"), F.lit(True).alias("is_active"),
        F.col("c.changed_at").alias("created_at"), F.col("c.changed_at").alias("updated_at"),
        F.lit(True).alias("added"))
    return exclusions.withColumn("added", F.lit(False)).unionByName(new_rows)


def update_exclusions(exclusions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply edits in (changed_at, change_id) order; the last non-null value wins."""
    kn, kp = exclusion_key(trim_name=True)
    order = F.struct("changed_at", "change_id")
    edits = changes.groupBy(kn.alias("_kn"), kp.alias("_kp")).agg(
        F.max(F.when(F.col("is_active").isNotNull(), F.struct(order.alias("o"), "is_active")))
        .alias("a"),
        F.max(F.when(F.col("reason").isNotNull(), F.struct(order.alias("o"), "reason"))).alias("r"),
        F.max("changed_at").alias("last_change"))
    e = exclusions.withColumn("_kn", kn).withColumn("_kp", kp)
    j = e.join(edits, ["_kn", "_kp"], "left")
    return j.select(*[c for c in exclusions.columns if c not in ("is_active", "reason", "updated_at")],
                    F.when(F.col("a").isNotNull(), F.col("a.is_active")).otherwise(F.col("is_active"))
                    .alias("is_active"),
                    F.when(F.col("r").isNotNull(), F.col("r.reason")).otherwise(F.col("reason"))
                    .alias("reason"),
                    F.coalesce(F.col("last_change"), F.col("updated_at")).alias("updated_at"))


def exclusion_cover(exclusions: DataFrame) -> list[R.Rule]:
    """Names and parents of active exclusions as rules, smallest exclusion id first.

    People maintain the table, so its names fit the driver.
    """
    rows = exclusions.where("is_active").select(
        "id", F.explode(F.array(lower_strip("company_name"), lower_strip("parent_company"))).alias("name")).where(
        filled("name")).distinct().collect()
    return [R.Rule(i, row.name, "substring", False, row.id) for i, row in enumerate(sorted(rows))]


def exclusion_effects(jobs: DataFrame, contacts: DataFrame, exclusions: DataFrame, edited: DataFrame) -> DataFrame:
    """Per stored job: excluded before and after the edits, by which exclusion, and
    its number of contacts. An exclusion covers an employer whose name contains its
    name or parent, whatever the case."""
    name, now = F.lower("company"), exclusion_cover(edited)
    covered = R.match_index(name, now)
    counts = contacts.where(F.col("job_id").isNotNull()).groupBy(F.col("job_id").alias("_job")).agg(
        F.count(F.lit(1)).alias("_contacts"))
    return jobs.join(counts, F.col("id") == F.col("_job"), "left").select(
        "id", "company", R.any_match(name, exclusion_cover(exclusions)).alias("before"),
        covered.isNotNull().alias("after"), R.pick(covered, [r.reason for r in now]).alias("exclusion_id"),
        F.coalesce("_contacts", F.lit(0)).alias("contacts"))


def write_snapshot(df: DataFrame, base: str, snapshot: str, source_paths: list[str] = ()) -> str:
    """Write a table snapshot below ``base`` and return its path.

    Refuses to write over a path the plan reads, so the current snapshot
    stays readable until the new one is complete. Re-running the same
    snapshot name replaces that snapshot only.
    """
    path = f"{base.rstrip('/')}/snapshot={snapshot}"
    if any(path.rstrip("/") == p.rstrip("/") for p in source_paths):
        raise ValueError("refusing to overwrite the snapshot being read")
    df.write.mode("overwrite").parquet(path)
    return path
