"""What a scheduled run stores, on made-up postings."""

from datetime import datetime

from jobsieve.plans import run_outputs as RO
from jobsieve.sources.tables import Tables

AT = datetime(2024, 3, 1)
RULES = [("contact_priority", 1, "chef", "substring", False, "1"), ("generic_mailboxes", 1, "info", "exact", False, "x")]


def accepted_jobs(spark, stored):
    rows = [("r1", 1, "Chef", "Inn", "u1", "inn.example"), ("r1", 2, "Cook", "Inn", "u1", None), ("r2", 3, "Cook", "Inn", "u1", None),
            ("r2", 4, "x" * 256, "Inn", "", None), ("r2", 5, "Baker", "Bar", "taken", None), ("r2", 6, "Host", "Bar", "", "bar.example")]
    records = spark.createDataFrame(
        [row + ("Bend", None, "text", None, "2024-02-01", AT) for row in rows],
        "run_id string, seq long, title string, company string, apply_link string, domain string, location string, salary string, "
        "description string, website string, job_board_date_added string, run_start timestamp")
    return RO.checked_records(records, stored)


def test_runs_store_their_jobs_and_contacts_once(spark, odd):
    t = Tables(spark, odd)
    old = {"id": "old", "title": "Baker", "company": "Else", "url": "taken"}
    stored = spark.createDataFrame([tuple(old.get(c) for c in t.stored_jobs.columns)], t.stored_jobs.schema)
    checked = accepted_jobs(spark, stored)
    assert [(r.seq, r.reason) for r in checked.orderBy("seq").collect()] == [
        (1, None), (2, "url_taken"), (3, None), (4, "too_long"), (5, "url_taken"), (6, None)]

    rules = spark.createDataFrame(RULES, "ruleset string, priority int, term string, mode string, normalize boolean, reason string")
    people = spark.createDataFrame([
        ("domain", None, "INN.example", "Zoe@inn.example", "Zoe", None, "Head Chef", 5),
        ("domain", None, "inn.example", "zoe@inn.example", "Amy", None, "Chef", 5),
        ("domain", None, "inn.example", "info@inn.example", None, None, None, None),
        ("company", "Bar", None, "b@bar.example", " Bo", "Li ", None, 1), ("company", "Inn", None, "no@inn.example", None, None, None, 1)],
        "lookup string, company string, domain string, email string, first_name string, last_name string, position string, confidence int")
    accepted = checked.where("accepted")
    contacts = RO.run_contacts(accepted, people, rules)
    assert sorted(map(tuple, contacts.collect())) == [
        ("r1", 1, 1, "zoe@inn.example", "Amy", "Chef"), ("r1", 1, 2, "info@inn.example", None, None), ("r2", 6, 1, "b@bar.example", "Bo Li", None)]

    jobs, linked = RO.next_tables(accepted, contacts, stored, t.stored_contacts.limit(0))
    rows = {r.title: r for r in jobs.collect()}
    assert sorted(rows) == ["Baker", "Chef", "Cook", "Host"] and rows["Baker"].id == "old"
    assert (rows["Chef"].contact_name, rows["Chef"].email, rows["Cook"].email, rows["Host"].url) == ("Amy", "zoe@inn.example", None, None)
    assert {r.job_id for r in linked.collect()} == {rows["Chef"].id, rows["Host"].id}
    again = RO.next_tables(accepted, contacts, jobs, linked)
    assert (again[0].count(), again[1].count()) == (4, 3)
