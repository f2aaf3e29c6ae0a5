"""Keyed incremental refresh of batch queries from file streams."""
