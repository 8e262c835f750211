"""Employer leads and posting versions on made-up rows."""

from datetime import datetime

from jobsieve.plans.history import posting_history
from jobsieve.plans.jobs_tables import employer_leads

RULES = [("blocked_titles", 1, "dishwasher", "substring", False, "x"), ("contact_priority", 1, "chef", "substring", False, "1"),
         ("generic_mailboxes", 1, "info", "exact", False, "x")]


def test_leads_show_the_best_contact_of_each_employer(spark):
    day = lambda n: datetime(2024, 3, n)
    jobs = spark.createDataFrame([
        ("1", "Chef", "Blue Inn", "b.example", day(1)), ("2", " chef", "BLUE INN", "A.example", day(3)),
        ("3", "Cook", "Blue Inn", "b.example", day(2)), ("4", "Dishwasher", "Blue Inn", None, day(9)),
        ("5", "Chef", "Unknown Company", None, day(1)), ("6", "Chef", "Closed Bar", None, day(1)), ("7", "Chef", "Solo", "", day(1))],
        "id string, title string, company string, domain string, date_added timestamp")
    contacts = spark.createDataFrame([
        ("a", "1", "Info@b.example", " ", "Chef"), ("b", "2", "zoe@b.example", " Zoe ", "Head Chef"), ("c", "3", "amy@b.example", "Amy", "Clerk"),
        ("d", "4", "bob@b.example", "Bob", "Chef"), ("e", "1", "", "No", "Chef"), ("f", None, "x@x.example", "X", "Chef")],
        "id string, job_id string, email string, name string, title string")
    exclusions = spark.createDataFrame([("Closed", None, True)], "company_name string, parent_company string, is_active boolean")
    rules = spark.createDataFrame(RULES, "ruleset string, priority int, term string, mode string, normalize boolean, reason string")
    rows = sorted(map(tuple, employer_leads(jobs, contacts, exclusions, rules).collect()), key=lambda row: -row[1])
    assert [row[1:] for row in rows] == [
        (3, 2, day(3), "b.example", 3, "zoe@b.example", "Zoe", "Head Chef"), (1, 1, day(1), None, 0, None, None, None)]


def test_versions_follow_real_changes_only(spark):
    at = lambda hour: datetime(2024, 3, 1, hour)
    rows = [("j", at(1), 5, "Chef", "Unknown Company", "Rome", None, 10.0), ("j", at(2), 1, " CHEF ", "Inn", "rome", None, 10.0),
            ("j", at(2), 2, "No title", "Inn", "Location not specified", None, None), ("j", at(4), 0, "Cook", "Inn", "Rome", 5.0, 10.0),
            ("", at(1), 9, "Chef", "Inn", "Rome", None, None)]
    postings = spark.createDataFrame(rows, "job_id string, fetched_at timestamp, seq long, title string, company string, "
                                           "location string, salary_min double, salary_max double")
    assert [tuple(row) for row in posting_history(postings).orderBy("version").collect()] == [
        ("j", 1, at(1), at(2), 1, "Chef", None, "Rome", None, 10.0, []),
        ("j", 2, at(2), at(4), 2, " CHEF ", "Inn", "rome", None, 10.0, ["company"]),
        ("j", 3, at(4), None, 1, "Cook", "Inn", "Rome", 5.0, 10.0, ["salary_min", "title"])]
