"""Approximate reports against exact figures computed in DuckDB."""

import math
from pathlib import Path

import pytest

import jobsieve.plans.sql as S
from jobsieve.plans import jobs_feeds as JF

from compare import duck

POSTINGS = "WITH p AS ({structured_postings}) "


def _exact(root, sql):
    con = duck(root)
    body = POSTINGS.replace("{structured_postings}", _fragment()) + sql
    return con.execute(body).fetchall()


def _fragment():
    return (Path(S.__file__).parent / "_structured_postings.sql").read_text()


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_distinct_employers_within_five_percent(spark, folder):
    from conftest import data_root
    root = str(data_root() / folder)
    exact = {d: (n, e) for d, n, e in _exact(root, """
        SELECT CAST(fetched_at AS DATE), count(*),
               count(DISTINCT lower(regexp_replace(company, '^[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}\\x0B]+|[\\s\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}\\x0B]+$', '', 'g')))
        FROM p GROUP BY 1""")}
    got = {r.day: (r.postings, r.employers) for r in JF.distinct_employers_approx_job(spark, root).collect()}
    assert set(got) == set(exact)
    for day, (n, e) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - e) <= 0.05 * e, (day, got[day], e)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_pay_quantiles_within_one_percent_of_rank(spark, folder):
    from conftest import data_root
    root = str(data_root() / folder)
    groups = {}
    for term, v in _exact(root, "SELECT search_term, salary_min FROM p WHERE salary_min IS NOT NULL"):
        groups.setdefault(term, []).append(v)
    got = {r.search_term: r for r in JF.pay_quantiles_approx_job(spark, root).collect()}
    assert set(got) == set(groups)
    for term, values in groups.items():
        values.sort()
        n = len(values)
        assert got[term].n == n
        for q, est in [(0.5, got[term].p50), (0.9, got[term].p90)]:
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (term, q, est)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (term, q, est)
