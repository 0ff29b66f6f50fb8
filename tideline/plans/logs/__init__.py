"""Queries that read, write and inspect logs of raw records."""
