"""DataFrame -> DataFrame jobs: screens, de-duplication, enrichment, merges, reports."""
