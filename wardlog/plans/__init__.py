"""Named queries: each is a function that takes a SparkSession and a directory of recorded tables.

The directory holds one ``<name>.parquet`` per feed in :mod:`wardlog.sources.feeds`. It can also be
the root of a store, in which case investigations, reports and models read the store's events and alerts.

A query that wraps a job runs it against a new store in scratch space and returns the job's output.
Queries that can be expressed in SQL have an equivalent in ``sql/<query>.sql``, and the tests compare the two.
"""
