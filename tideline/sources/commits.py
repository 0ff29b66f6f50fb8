"""File-based commit log that records which versions of a result table are complete."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from itertools import islice
from typing import Any

from tideline.sources.files import Files, OwnFolder

COMMITS_DIR = "_commits"
VERSION_DIR_PATTERN = re.compile(r"v(-?\d+)-[0-9a-f]{32}")

# Number of commits retained per table, and the maximum number of entries per commit directory.
_MAX_RECENT_COMMITS = 100


def parse_version(version_dir: str) -> int:
    """Parse the version number from a version directory name."""
    return int(VERSION_DIR_PATTERN.fullmatch(version_dir)[1])


class CommitLog:
    """Tracks the latest 100 commits of the table at the root of ``fs``.

    Commits are stored in numbered directories of 100, which are themselves grouped by 100. Opening the log lists
    only the newest directories, so its cost is roughly independent of the number of batches. A writer deletes a
    directory it created once all of its commits have expired.
    """

    def __init__(self, fs: Files):
        self._files = fs
        self._own: dict[str, OwnFolder] = {}
        recent_paths = list(
            islice(self._newest_first(COMMITS_DIR), _MAX_RECENT_COMMITS)
        )
        self._paths = {
            parse_version(self._folder_in(path)): path
            for path in reversed(recent_paths)
        }
        dir_names = [
            posixpath.basename(posixpath.dirname(path)) for path in recent_paths
        ]
        full_dir_count = (
            int(dir_names[0]) if dir_names and dir_names[0].isdigit() else 0
        )
        self._count = full_dir_count * _MAX_RECENT_COMMITS + (
            dir_names.count(dir_names[0]) if dir_names else 0
        )

    @property
    def versions(self) -> list[int]:
        """The retained versions, oldest first."""
        return sorted(self._paths)

    @property
    def are_all_remembered(self) -> bool:
        """Whether ``versions`` covers the table's full history."""
        return self._count <= _MAX_RECENT_COMMITS

    def folder(self, version: int) -> str:
        """Return the name of the data directory for ``version``."""
        return self._folder_in(self._paths[version])

    def content(self, version: int) -> dict[str, Any]:
        """Read the commit metadata for ``version``."""
        return self._files.read_json(self._paths[version])

    def add(self, version_dir: str, metadata: dict[str, Any]) -> None:
        """Commit the version written to ``version_dir``."""
        dir_index = self._count // _MAX_RECENT_COMMITS
        commit_dir = f"{COMMITS_DIR}/{dir_index // _MAX_RECENT_COMMITS}/{dir_index}"
        if managed_dir := self._files.claim_folder(commit_dir):
            self._own[commit_dir] = managed_dir
        self._files.write_json(f"{commit_dir}/{version_dir}.json", metadata)
        self._paths[parse_version(version_dir)] = f"{commit_dir}/{version_dir}.json"
        self._paths = {
            version: self._paths[version]
            for version in self.versions[-_MAX_RECENT_COMMITS:]
        }
        self._count += 1
        for expired_dir in self._own.keys() - map(
            posixpath.dirname, self._paths.values()
        ):
            self._own.pop(expired_dir).remove()

    def _newest_first(self, directory: str) -> Iterator[str]:
        names = self._files.names(directory)
        for name in sorted(filter(str.isdigit, names), key=int, reverse=True):
            yield from self._newest_first(f"{directory}/{name}")
        commit_paths = [f"{directory}/{name}" for name in names if not name.isdigit()]
        yield from sorted(
            commit_paths,
            key=lambda path: parse_version(self._folder_in(path)),
            reverse=True,
        )

    @staticmethod
    def _folder_in(path: str) -> str:
        return posixpath.basename(path).removesuffix(".json")
