"""End-to-end jobs: pipelines that chain sources, screens, merges and reports."""
