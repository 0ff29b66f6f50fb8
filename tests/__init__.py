"""Test suite for tideline."""

import pytest

pytest.register_assert_rewrite("tests.support")
