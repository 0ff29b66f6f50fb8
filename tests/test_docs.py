"""Tests that the README's examples and package layout match the code."""

from __future__ import annotations

import re
import shlex
from pathlib import Path

import pytest

from tideline.cli import build_parser
from tideline.sources.scratch import scratch_scope

ROOT = Path(__file__).resolve().parents[1]


@pytest.fixture
def readme() -> str:
    return (ROOT / "README.md").read_text(encoding="utf-8")


def test_python_example_runs(readme, spark, awkward_dir, tmp_path):
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "data_dir": awkward_dir, "job_folder": str(tmp_path)}
    with scratch_scope():
        exec(example, namespace)
        assert not any(
            namespace[df_name].isEmpty()
            for df_name in ("revenue", "changes", "late", "advice", "in_order")
        )


def test_example_commands_are_valid(readme):
    commands = re.findall(r"^tideline (.*)", readme.replace("\\\n", " "), re.MULTILINE)
    assert commands
    for command in commands:
        build_parser().parse_args(shlex.split(command.partition(" # ")[0]))


def test_package_imports_follow_documented_layering(readme):
    packages = re.findall(
        r"^\| `(\w+)` \|", readme.partition("## Layout")[2], re.MULTILINE
    )
    installed_packages = {
        path.parent.name for path in (ROOT / "tideline").glob("*/__init__.py")
    }
    # Nothing imports the last package, so an installation may leave it out.
    assert installed_packages in (set(packages), set(packages[:-1]))
    for index, package in enumerate(packages):
        for path in (ROOT / "tideline" / package).rglob("*.py"):
            imported = set(
                re.findall(
                    r"^from tideline\.(\w+)",
                    path.read_text(encoding="utf-8"),
                    re.MULTILINE,
                )
            )
            assert imported <= {"session", *packages[: index + 1]}, path
