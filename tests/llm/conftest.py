"""Autouse fixture that cleans up scratch tables after each test."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from tideline.sources.scratch import scratch_scope


@pytest.fixture(autouse=True)
def own_scratch_space() -> Iterator[None]:
    with scratch_scope():
        yield
