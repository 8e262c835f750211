"""Long rule lists give what short ones give."""

import random

from pyspark.sql import functions as F

from jobsieve.functions.text import employer_key
from jobsieve.operators import rules as R
from jobsieve.operators.screens import history_rescreen
from jobsieve.operators.term_index import indexed, term_hits


def test_long_lists_match_like_chains(spark, monkeypatch):
    rules = [R.Rule(i, term, mode, i % 2 == 0, f"r{i}") for i, (term, mode) in enumerate(
        [("spa", "word"), ("hotel", "exact"), ("inn", "substring"), ("bar \"x\"", "substring")])]
    df = spark.createDataFrame([("the spa",), (" hotel\t",), ("dinner",), ("a bar \"x\"",), ("spain",), (None,), ("",)], "t string")
    index = lambda: df.select(R.match_index("t", rules, key="t"), R.first_term("t", rules, key="t")).collect()
    short = index()
    monkeypatch.setattr(R, "LONGEST_CHAIN", 1)
    assert [tuple(row) for row in index()] == [tuple(row) for row in short]


def test_indexed_lists_match_like_chains(spark, monkeypatch):
    rng = random.Random(7)
    letters = ["a", "b", "c", " ", "'", "é", "\t"]
    rules = [R.Rule(i, "".join(rng.choices(letters, k=rng.randrange(1, 20) if i % 3 else rng.randrange(1, 4))),
                    rng.choice(["substring", "word", "exact"]), rng.random() < 0.5, f"r{i}") for i in range(300)]
    texts = ["".join(rng.choices(letters, k=rng.randrange(12))) for _ in range(400)] + [f"x {rule.term} y" for rule in rules[::9]]
    df = spark.createDataFrame([(text,) for text in [*texts, *texts[:50], None, "", rules[1].term]], "t string")

    def found(**options):
        return sorted(df.select("t").transform(lambda d: R.with_match_index(d, "place", "t", rules, **options)).collect(), key=str)

    chains = [found(), found(key=employer_key("t")), found(mode="substring")]
    monkeypatch.setattr(R, "LONGEST_CHAIN", 1)
    assert [found(), found(key=employer_key("t")), found(mode="substring")] == chains
    empty = [R.Rule(0, "", "substring", False, ""), R.Rule(1, "b", "exact", False, "")]
    assert {row.t: row.place for row in R.with_match_index(df, "place", "t", empty).collect()}[""] == 0


def test_a_text_meets_few_terms(spark):
    """Terms are filed under what tells them apart, not under what they share."""
    terms = indexed(spark, [(f"restaurant group no. {i:05d}",) for i in range(20_000)], "term string")
    texts = spark.range(0, 20_000, 10).select(F.format_string("the restaurant group no. %05d llc", "id").alias("text"))
    near = term_hits(texts, ["text"], terms)
    assert near.where(F.instr("text", F.col("term")) > 0).count() == 2000
    assert near.count() < 10 * 2000


def test_fifty_thousand_exclusions(spark):
    names = spark.range(50_000).select(
        F.concat(F.lit("Employer No. "), F.col("id") + 100_000).alias("company_name"),
        F.lit(None).cast("string").alias("parent_company"), F.lit(True).alias("is_active"))
    jobs = spark.createDataFrame([("1", "Cook", "The EMPLOYER no. 149999 Ltd"), ("2", "Cook", "Other")],
                                 "id string, title string, company string")
    none = spark.createDataFrame([], "ruleset string, priority int, term string, mode string, normalize boolean, reason string")
    found = {row.id: (row.reason, row.matched) for row in history_rescreen(jobs, names, none).collect()}
    assert found == {"1": ("excluded_company", "employer no. 149999"), "2": (None, None)}
