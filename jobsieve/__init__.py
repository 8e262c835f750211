"""jobsieve: curate and analyse landed job postings with Spark.

The package turns landed feed responses, web pages and job tables into
screened, de-duplicated and enriched postings, merges them into job and
contact tables, and reports on every collection run, in batch or with
Structured Streaming.

Layout:

* ``sources``    -- declared-schema readers for landed tables, feed bodies,
                    HTML pages and export files.
* ``functions``  -- column expressions (pay parsing, domains, keys, ...).
* ``operators``  -- DataFrame -> DataFrame jobs: screens, de-duplication,
                    enrichment, merges and reports.
* ``plans``      -- end-to-end jobs wired over a folder of tables.
* ``streaming``  -- Structured Streaming forms of the incremental jobs.
"""

__all__ = ["session"]
