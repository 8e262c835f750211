"""Written-out cases of texts and orders that can be read in more than one way."""

import pytest
from pyspark.sql import functions as F

from jobsieve.functions.derive import headline_title, inferred_employer
from jobsieve.functions.salary import mined_salary
from jobsieve.operators.enrich import enrich_contacts, rank_contacts


def _value(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(("headline", "title"), [
    ("Cook for hire at Blue Door", "Cook"), ("Cook AT Blue Door with pay", "Cook"), ("Sous-Chef at Blue Door", "Sous"),
    (" at Blue Door", "Unknown Position"), ("Cook", "Cook")])
def test_headlines_split_at_the_first_word(spark, headline, title):
    assert _value(spark, headline_title(F.lit(headline))) == title


@pytest.mark.parametrize(("text", "employer"), [
    ("Work at Café Rouge in Austin.", "Café Rouge"), ("Join Ñandú 7, now", "Ñandú 7"), ("Work at hourly.", "Unknown Company")])
def test_employer_names_hold_any_letters(spark, text, employer):
    assert _value(spark, inferred_employer(F.lit(""), F.lit("Cook"), F.lit(text), ["hourly"])) == employer


@pytest.mark.parametrize(("text", "found"), [
    ("$25 hour", (25.0, 25.0, "hourly")), ("$25/hr", (25.0, 25.0, "hourly")), ("$25 hourly", (25.0, 25.0, "yearly")),
    ("$1,000.50 - $2,000 a week", (1000.5, 2000.0, "weekly")), ("$900 daybreak", (900.0, 900.0, "yearly"))])
def test_pay_units_are_whole_words(spark, text, found):
    none = F.array().cast("array<struct<title: string, items: array<string>>>")
    assert tuple(_value(spark, mined_salary(none, F.lit(text))))[:3] == found


def test_order_of_equally_ranked_addresses(spark):
    candidates = spark.createDataFrame(
        [("domain", "Inn", "inn.example", email, None, None, None, 5) for email in ("chef@inn.example", "chef2@inn.example")],
        "lookup string, company string, domain string, email string, first_name string, last_name string, position string, confidence int")
    jobs = spark.createDataFrame([("1", "Inn", "inn.example")], "id string, company string, domain string")
    rules = spark.createDataFrame([], "ruleset string, priority int, term string, mode string, normalize boolean, reason string")
    order = lambda df: [row.email for row in df.orderBy("rank").collect()]
    assert order(rank_contacts(candidates, rules)) == ["chef@inn.example", "chef2@inn.example"]
    assert order(enrich_contacts(jobs, candidates, rules)) == ["chef2@inn.example", "chef@inn.example"]
