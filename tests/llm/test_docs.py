"""Test the code example in the corpus operators guide."""

from __future__ import annotations

import re
from pathlib import Path

from tests.support import data_dir, values

GUIDE_PATH = Path(__file__).resolve().parents[2] / "docs" / "corpus.md"


def test_guide_example_runs(spark):
    [example] = re.findall(
        r"```python\n(.*?)```", GUIDE_PATH.read_text(encoding="utf-8"), re.DOTALL
    )
    namespace = {"spark": spark, "data_dir": data_dir("sf0.001")}
    exec(example, namespace)
    assert (
        0
        < namespace["cleaned"].count()
        == namespace["unique"].count()
        < namespace["docs"].count()
    )
    assert values(namespace["order"].selectExpr("sum(length)")) == [(10_000,)]
