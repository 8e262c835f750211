"""Every value that made-up items of the job and web feeds turn into."""

import json
from datetime import UTC, datetime

import pytest

from jobsieve.operators.canonical import CANONICAL, canonical_postings
from jobsieve.plans.curate import city_table, curate_web_serp
from jobsieve.sources.tables import SCHEMAS

AT = datetime(2024, 3, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def made_up(spark):
    def responses(*pages):
        rows = [(f"run-{seq}", seq, feed, "chef", "Denver, CO", 1, 100, 200, AT, json.dumps(body)) for seq, (feed, body) in enumerate(pages, 1)]
        names = ["run_id", "response_seq", "feed", "search_term", "search_location", "page", "page_size", "status", "fetched_at", "body"]
        types = ", ".join(f"{name} {SCHEMAS['feed_responses'][name].dataType.simpleString()}" for name in names)
        return spark.createDataFrame(rows, types)
    return responses


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame([("Cook", "blue door", "Austin, TX")], "title string, company string, location string")


def _values(row):
    return {name: value for name, value in row.asDict().items() if value is not None and name not in CANONICAL[:6]}


def test_canonical_values_of_three_feeds(made_up, stored):
    multiboard = {"jobs": [{"title": "Cook", "company": "", "location": "Reno, NV", "salary": "$50,000 - $60,000",
                            "company_url": "https://www.inn.example/x", "job_url": " https://a.example/1 ", "description": "d", "id": "7"}]}
    jobs_serp = {"jobs": [{"title": "Blue Door - Cook", "via": "via Board", "description": "Pays $25 per hour",
                           "detected_extensions": {"posted_at": "2 days ago"}}]}
    web_serp = {"organic_results": [{"title": "Cook | Inn", "link": "https://inn.example/jobs", "snippet": "A kitchen, austin.",
                                     "source": "Inn", "domain": "inn.example"}]}
    responses = made_up(("multiboard", multiboard), ("jobs_serp", jobs_serp), ("web_serp", web_serp))
    found = {row.feed: _values(row) for row in canonical_postings(responses, city_table(stored), ["hourly"]).collect()}
    assert found == {
        "multiboard": {
            "title": "Cook", "company": "No company", "location": "Reno, NV", "apply_link": "https://a.example/1",
            "company_website": "https://www.inn.example/x", "company_domain": "inn.example", "salary": "$50,000 - $60,000",
            "salary_min": 50000.0, "salary_max": 60000.0, "salary_period": "year", "description": "d", "job_id": "7", "source": "Unknown"},
        "jobs_serp": {
            "title": "Blue Door - Cook", "company": "Blue Door", "location": "Unknown Location", "apply_link": "",
            "salary_min": 25.0, "salary_max": 25.0, "salary_period": "hourly", "description": "Pays $25 per hour",
            "posted_at": "2 days ago", "schedule": "Unknown", "source": "Board"},
        "web_serp": {
            "title": "Cook", "company": "inn", "location": "austin", "apply_link": "https://inn.example/jobs",
            "company_website": "https://inn.example/jobs", "company_domain": "inn.example",
            "description": "A kitchen, austin.", "source": "Inn"}}


def test_web_results_are_screened_in_order(spark, made_up, stored):
    result = lambda title, link, snippet="", source="": {"title": title, "link": link, "snippet": snippet, "source": source}
    body = {"organic_results": [
        result("Cook | x", "https://board.example/1", "$20 per hour"), result("Cook | x", "https://inn.example/2", "$20 per hour"),
        result("Cook | x", "https://big.example/3", source="Big Staffing"), result("Cook | x", "https://pay.example/4", source="Hourly"),
        result("Cook | x", "https://door.example/5", source="Blue Door"), result("Host | x", "https://inn.example/6", source="Inn")]}
    rules = spark.createDataFrame(
        [("blocked_domains", 1, "board.example", "substring", False, "x"), ("blocked_employers", 1, "staffing", "substring", False, "x"),
         ("pay_words", 1, "hourly", "exact", False, "x")],
        "ruleset string, priority int, term string, mode string, normalize boolean, reason string")
    found = curate_web_serp(made_up(("web_serp", body)), stored, rules).orderBy("rank").collect()
    assert [(row.outcome, row.reason, row.title, row.company, row.location, row.known) for row in found] == [
        ("blocked_site", "board.example", "Cook", "board.example", "Denver, CO", False),
        ("hourly", None, "Cook", "inn.example", "Denver, CO", False),
        ("excluded_employer", "staffing", "Cook", "big staffing", "Denver, CO", False),
        ("kept", None, "Cook", "pay.example", "Denver, CO", False),
        ("known", None, "Cook", "blue door", "Denver, CO", True),
        ("kept", None, "Host", "inn", "Denver, CO", False)]
