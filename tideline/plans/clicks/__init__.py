"""Batch queries over clickstream data."""
