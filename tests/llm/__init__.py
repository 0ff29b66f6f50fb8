"""Tests for the corpus operators. All texts, toxic examples and malformed bytes are synthetic."""
