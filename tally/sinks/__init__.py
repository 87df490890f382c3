"""Writers for the ledger's outputs: logs, changelogs, bucketed folders and serving tables."""
