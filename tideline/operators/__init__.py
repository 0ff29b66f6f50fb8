"""Reusable ``DataFrame -> DataFrame`` transformations. Streaming support is documented per operator."""
