"""tally: a Spark-native engine for bank-transaction ledgers.

It validates transaction records, routes fraud-flagged rows apart from the
others, computes current, running and net balances per customer, and
publishes the results as changelogs and upserted serving tables, in batch and
as Structured Streaming jobs.  Every operator is a DataFrame transformation,
so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["schema", "session"]
