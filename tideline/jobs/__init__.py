"""Idempotent jobs that read tables or streams and write to an output directory."""
