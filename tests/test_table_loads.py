"""Table changes and board records on made-up rows."""

import json
from datetime import datetime

from jobsieve.operators import merge as MG
from jobsieve.plans.curate import board_job_records
from jobsieve.sources.exports import export_records
from jobsieve.sources.tables import Tables

AT = datetime(2024, 3, 1)


def test_backfill_adds_jobs_and_each_address_once(spark, odd):
    records = [
        {"title": "Chef", "company": "Inn", "apply_link": "u1", "salary_min": 50000, "salary_max": 60000.5, "salary_period": "year",
         "company_domain": "inn.example", "company_website": "",
         "emails": [{"email": ""}, {"email": "a@inn.example", "firstName": "Ann", "position": "Chef", "confidence": "high"},
                    {"email": "a@inn.example", "first_name": "Bob"}, "b@inn.example", {"email": "A@inn.example"}]},
        {"title": "Cook", "apply_link": "u1", "emails": [{"email": "c@inn.example"}]},
        {"title": "", "salary_min": 0, "salary_max": 9}]
    files = spark.createDataFrame([("f1", json.dumps(records)), ("f2", "[{")], "file_name string, body string")
    stored = Tables(spark, odd).stored_jobs.limit(0)
    rows = MG.backfill_rows(MG.backfill(export_records(files), stored)).orderBy("position", "pos").collect()
    assert len({r.job_id for r in rows if r.position == 0}) == 1
    assert [(r.position, r.pos, r.title, r.company, r.url, r.salary, r.domain, r.website, r.email, r.name) for r in rows] == [
        (0, 0, "Chef", "Inn", "u1", "50000 - 60000.5 year", "inn.example", None, None, None),
        (0, 2, None, "Inn", None, None, "inn.example", None, "a@inn.example", "Ann"),
        (0, 5, None, "Inn", None, None, "inn.example", None, "A@inn.example", None),
        (2, 0, "Unknown Title", "Unknown Company", None, None, None, None, None, None)]


def test_exclusion_edits_show_what_changes(spark):
    jobs = spark.createDataFrame([("1", "The BLUE Inn"), ("2", "Red Bar"), ("3", None), ("4", "Big Group Cafe")], "id string, company string")
    contacts = spark.createDataFrame([("1",), ("1",), (None,), ("9",)], "job_id string")
    fields = "id string, company_name string, parent_company string, is_active boolean"
    before = spark.createDataFrame([("b", "blue inn", None, True), ("r", "Red", "", False), ("n", " ", None, True)], fields)
    after = spark.createDataFrame([("b", "blue inn", None, False), ("r", "\tRed ", "", True), ("q", "Bar", "big group", True),
                                   ("n", " ", None, True), ("z", "inn", None, None)], fields)
    out = MG.exclusion_effects(jobs, contacts, before, after).orderBy("id")
    assert [tuple(r) for r in out.collect()] == [
        ("1", "The BLUE Inn", True, False, None, 2), ("2", "Red Bar", False, True, "q", 0),
        ("3", None, False, False, None, 0), ("4", "Big Group Cafe", False, True, "q", 0)]


def test_merges_take_the_records_own_columns(spark, odd):
    table = Tables(spark, odd).stored_jobs
    old = {"id": "1", "title": "Chef", "company": "Inn", "location": "Bend", "linkedin": "old", "parent_url": "old", "job_board_date_added": "old"}
    stored = spark.createDataFrame([tuple(old.get(c) for c in table.columns)], table.schema)
    body = json.dumps([{"title": "Chef", "company": "Inn", "location": "Bend", "apply_link": "u", "company_website": "w", "job_board_date_added": "new"}])
    records = export_records(spark.createDataFrame([("f", body)], "file_name string, body string"))
    one = MG.upsert_jobs_by_location(stored, records, AT).first()
    assert (one.id, one.linkedin, one.parent_url, one.job_board_date_added) == ("1", None, "old", "new")
    one = MG.upsert_jobs_replace(stored, records, AT).first()
    assert (one.id, one.linkedin, one.parent_url, one.job_board_date_added) == ("1", None, "w", "new")
    added = MG.upsert_jobs_by_url(stored, records, AT).where("action = 'inserted'").first()
    assert (added.url, added.parent_url) == ("u", "w")


def contact_merge(spark):
    """The next contacts table for a few made-up jobs, candidates and stored contacts."""
    found = spark.createDataFrame([
        ("Inn", "INN.example", "a@inn.example", "Ann", " Lee ", "Chef"), ("Inn", "inn.example", "a@inn.example", "Ann", "Fox", "Cook"),
        ("Inn", "inn.example", "b@inn.example", None, None, None), ("Bar", "bar.example", "a@inn.example", "Zed", None, "Host"),
        ("Inn", "inn.example", "", "No", "Mail", None), ("Inn", None, "c@inn.example", "No", "Site", None)],
        "company string, domain string, email string, first_name string, last_name string, position string")
    jobs = spark.createDataFrame([
        ("1", "inn.example"), ("1", "Inn.example"), ("2", "inn.example"), ("2", "bar.example"), (None, "inn.example"), ("3", ""), ("4", None)],
        "id string, domain string")
    stored = spark.createDataFrame([
        ("s1", "1", "a@inn.example", "Old", "old"), ("s2", "1", "a@inn.example", None, None), ("s3", None, "a@inn.example", "Loose", "old"),
        ("b@inn.example", None, "b@inn.example", "Loose", "old"), ("s4", "9", "a@inn.example", "Other", "old"), ("s5", "2", None, "Blank", "old"),
        (None, "2", "b@inn.example", "Unnumbered", "old"), (None, "8", "b@inn.example", "Unnumbered", "old")],
        "id string, job_id string, email string, name string, title string").selectExpr(
        "*", "timestamp'2024-01-01' date_added", "timestamp'2024-01-01' last_updated", "'Kept' company", "'kept.example' domain")
    return MG.upsert_contacts(found, jobs, stored, AT)


def test_contact_merge_keeps_every_stored_row_and_adds_each_pair_once(spark):
    out = contact_merge(spark).collect()
    a, b, then = "a@inn.example", "b@inn.example", datetime(2024, 1, 1)
    kept, inn, none = ("Kept", "kept.example"), ("Inn", "inn.example"), (None, None)
    expected = [
        ("s1", "1", a, "Ann Fox", "Cook", then, AT, *kept, "updated"), ("s2", "1", a, "Ann Fox", "Cook", then, AT, *kept, "updated"),
        ("s3", None, a, "Loose", "old", then, then, *kept, "unchanged"), (b, None, b, "Loose", "old", then, then, *kept, "unchanged"),
        ("s4", "9", a, "Other", "old", then, then, *kept, "unchanged"), ("s5", "2", None, "Blank", "old", then, then, *kept, "unchanged"),
        ("cdfdf5e058844c4df4dc2133cd973d61a", "1", b, None, None, AT, AT, *inn, "inserted"),
        ("ceb0fef60cc91e46525a94eadf3d44e55", "2", a, "Ann Fox", "Cook", AT, AT, *inn, "inserted"),
        # A stored contact without an id counts as new, and so does a pair whose job has no id; neither takes values without a match.
        ("cd56080073ce90c8665138d0c5276df19", "2", b, None, None, AT, AT, *inn, "inserted"),
        *[("c40454cd4a6472d0098d380c7f1672cd8", job, email, None, None, AT, AT, *none, "inserted") for job, email in (("8", b), (None, a), (None, b))]]
    assert sorted(map(tuple, out), key=str) == sorted(expected, key=str)


def test_contact_merge_shuffles_pairs_and_stored_contacts_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = contact_merge(spark)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange each for the candidates, the jobs, their pairs and the stored contacts.
    assert plan.count("Exchange hashpartitioning") == 4


def test_board_records_take_the_first_filled_source(spark, odd):
    t = Tables(spark, odd)
    items = [
        {"title": "Chef", "companyName": "Inn", "location": {"formattedAddressShort": "Bend, OR", "fullAddress": "x"}, "applyUrl": "",
         "jobUrl": "j", "descriptionHtml": "", "description": "Write to a@inn.example or help@inn.example", "datePublished": "2024-01-02",
         "jobType": ["Full", "Part"], "companyLinks": {"corporateWebsite": "https://www.inn.example/jobs"}},
        {"title": "Chef", "companyName": " inn"},
        {"title": "Cook", "jobType": '["Full","Part"]', "companyRevenue": " $1M ", "companyNumEmployees": "5"}]
    page = dict(run_id="r", response_seq=1, feed="board", page=1, page_size=100, status=201, fetched_at=AT,
                body=json.dumps({"returnvalue": {"data": items}}))
    row = tuple(page.get(c) for c in t.feed_responses.columns)
    out = board_job_records(spark.createDataFrame([row, row], t.feed_responses.schema), t.screen_rules.limit(0)).orderBy("seq")
    assert [tuple(r) for r in out.collect()] == [
        (100000, "Chef", "Inn", "Bend, OR", "OR", "j", "Write to a@inn.example or help@inn.example", "2024-01-02", "Full, Part",
         "https://www.inn.example/jobs", "inn.example", "", "", "", ["a@inn.example"]),
        (100002, "Cook", "Company not specified", "Location not specified", "", None, "", "", '["Full","Part"]', None, None, "", "$1M 5", "", [])]
