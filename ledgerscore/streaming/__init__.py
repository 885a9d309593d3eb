"""Structured Streaming jobs: ledger landing and feature upkeep."""
