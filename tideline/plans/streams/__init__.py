"""Queries that run a streaming job over the stored events and return its output table."""
