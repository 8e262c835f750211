"""Structured items carry their JSON unchanged in content."""

import json

import pytest

from jobsieve.plans import jobs_feeds as JF

from compare import duck

ITEMS = """
WITH r AS (
  SELECT DISTINCT run_id, response_seq, search_term, body FROM feed_responses
  WHERE feed = 'structured' AND status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'),
a AS (
  SELECT *, CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data')
                 WHEN json_type(body, '$.jobs') = 'ARRAY' THEN json_extract(body, '$.jobs') END AS a
  FROM r)
SELECT run_id, response_seq, response_seq * 100000 + pos AS seq, search_term,
       CAST(json_extract(a, '$[' || pos || ']') AS VARCHAR) AS item
FROM (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos FROM a WHERE a IS NOT NULL)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_items_equal_as_json(spark, folder):
    """Items compare as parsed JSON: a number may be written 114000.0 in the
    body and 114000 in the item, which is the same JSON value."""
    from conftest import data_root
    root = str(data_root() / folder)
    want = {r[2]: (r[0], r[1], r[3], json.loads(r[4])) for r in duck(root).execute(ITEMS).fetchall()}
    got = {r.seq: (r.run_id, r.response_seq, r.search_term, json.loads(r.item))
           for r in JF.read_structured_job(spark, root).collect()}
    assert got == want
