"""Readers and writers for Parquet tables, CSV exports, keyed tables and scratch space."""
