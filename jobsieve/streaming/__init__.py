"""Structured Streaming forms of the incremental jobs.

Every stream reads landed files with a declared schema, keeps its progress
in a checkpoint and writes results through ``foreachBatch`` as versioned
snapshots keyed by batch id, so a replayed batch rewrites the same version
and a restart neither loses nor repeats rows.
"""
