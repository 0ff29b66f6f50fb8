"""Lightweight models of the event streams, fitted with aggregations and applied with joins."""
