"""Runnable queries and jobs: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the ledger tables as ``<name>.parquet``.
"""
