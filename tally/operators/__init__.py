"""DataFrame -> DataFrame operators of the ledger; batch and streaming alike."""
