"""Employer groups against a union-find over the same links."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from jobsieve.plans.jobs_tables import employer_groups_job
from jobsieve.sources.tables import SCHEMAS

PLACEHOLDERS = {"Unknown Company", "Company not specified", "No company", "Confidential"}
WS = " \t "


def union_find_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for company, domain, parent_company in rows:
        if company is None:
            continue
        parent.setdefault(company, company)
        if company in PLACEHOLDERS:
            continue
        keys = []
        if domain is not None and domain.lower() != "":
            keys.append(("d", domain.lower()))
        if parent_company is not None and parent_company.strip(WS).lower() != "":
            keys.append(("p", parent_company.strip(WS).lower()))
        for k in keys:
            if k in owners:
                union(owners[k], company)
            else:
                owners[k] = company
    groups = {c: find(c) for c in parent}
    sizes = {}
    for g in groups.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {c: (g, sizes[g]) for c, g in groups.items()}


def test_groups_match_union_find_on_made_up_rows(spark):
    # Made-up employers: a chain linked through domains and parents, a
    # placeholder sharing a domain (it must stay alone), case and space variants.
    rows = [
        ("Alpha Grill", "alpha.example", None),
        ("Beta Bistro", "ALPHA.example", "Gamma Holdings"),
        ("Delta Diner", None, " gamma holdings\t"),
        ("Epsilon Eatery", "epsilon.example", ""),
        ("Unknown Company", "alpha.example", "Gamma Holdings"),
        ("Zeta Cafe", "", None),
        ("Eta Inn", "eta.example", "Theta Group"),
        ("Iota Inn", "iota.example", "theta group"),
        ("Alpha Grill", "other.example", None),
    ]
    names = [f.name for f in SCHEMAS["stored_jobs"].fields]
    data = {n: [None] * len(rows) for n in names}
    data["id"] = [f"j{i}" for i in range(len(rows))]
    data["company"] = [r[0] for r in rows]
    data["domain"] = [r[1] for r in rows]
    data["parent_company"] = [r[2] for r in rows]
    data["title"] = ["Chef"] * len(rows)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pa.schema([(f.name, pa.timestamp("us", tz="UTC")
                         if f.dataType.simpleString() == "timestamp" else pa.string())
                        for f in SCHEMAS["stored_jobs"].fields])
    pq.write_table(pa.table(data, schema=schema), f"{folder}/stored_jobs.parquet")
    got = {r.company: (r.group_name, r.size) for r in employer_groups_job(spark, folder).collect()}
    assert got == union_find_groups(rows)


def test_groups_match_union_find_on_stored_jobs(spark, sf001):
    from jobsieve.sources.tables import read_table
    rows = [(r.company, r.domain, r.parent_company) for r in
            read_table(spark, sf001, "stored_jobs").select("company", "domain", "parent_company")
            .collect()]
    got = {r.company: (r.group_name, r.size) for r in employer_groups_job(spark, sf001).collect()}
    assert got == union_find_groups(rows)
