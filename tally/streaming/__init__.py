"""Structured Streaming jobs of the ledger.

Every job reads its log as a stream from the earliest record when no
checkpoint exists, keeps position and state in its checkpoint, and writes
through an idempotent sink, so a restart neither loses nor repeats a record.
"""
