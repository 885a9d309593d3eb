"""Readers and writers: landed Parquet tables, versioned tables, JSON ledgers
and CSV score exports."""
