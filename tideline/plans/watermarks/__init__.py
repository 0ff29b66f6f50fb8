"""Queries on watermarks, late events and idle partitions in stored logs."""
