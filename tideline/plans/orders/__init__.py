"""Queries over stored orders."""
