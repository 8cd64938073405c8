"""Readers, writers, the warehouse catalog and incremental extraction."""
