"""Batch jobs that write tables.

Each module has a `run` function that takes input and output locations and returns the rows read back from storage.
Jobs are idempotent: a rerun produces the same tables, even after an interrupted run. A convenience wrapper runs
the job in a new directory under `spark.checkpoint.dir`, for callers that only need the result.
"""
