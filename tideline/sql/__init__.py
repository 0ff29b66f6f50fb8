"""Spark SQL interface to the library: window table functions, views and streaming queries."""
