"""A versioned commit log of small JSON documents, optimized for reading the latest commit."""

import json
import textwrap

from tapeworks.sources.folders import Folder

_COMMITS_DIR = "_commits"
_COMMIT_NUMBER_DIGITS = 10


class CommitLog:
    """Commit 1234 is the file ``_commits/00/00/00/12/34``.

    No folder has over a hundred entries, so the newest commit is found with five short listings,
    however many came before it and whether or not those have been expired.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def newest(self) -> tuple[int, list]:
        """Return the version and content of the latest commit, or ``(0, [])`` if there is none."""
        path = self._last_below(_COMMITS_DIR, _COMMIT_NUMBER_DIGITS // 2)
        if path is None:
            return 0, []
        return int(path.removeprefix(_COMMITS_DIR).replace("/", "")), json.loads(
            self._folder.read(path)
        )

    def commit(self, version: int, content: list) -> None:
        """Write a commit atomically, failing if ``version`` already exists."""
        self._folder.write_new(
            "/".join([_COMMITS_DIR, *_to_path_segments(version)]), json.dumps(content)
        )

    def before(self, version: int) -> list[str]:
        """List the files and directories that contain only commits older than ``version``."""
        older_paths, parent = [], _COMMITS_DIR
        for segment in _to_path_segments(version):
            names = filter(str.isdigit, self._folder.names(parent))
            older_paths += [f"{parent}/{name}" for name in names if name < segment]
            parent = f"{parent}/{segment}"
        return older_paths

    def _last_below(self, parent: str, depth: int) -> str | None:
        if depth == 0:
            return parent
        # A failed commit may have left an empty directory.
        names = filter(str.isdigit, reversed(self._folder.names(parent)))
        candidates = (self._last_below(f"{parent}/{name}", depth - 1) for name in names)
        return next(filter(None, candidates), None)


def _to_path_segments(version: int) -> list[str]:
    return textwrap.wrap(f"{version:0{_COMMIT_NUMBER_DIGITS}d}", 2)
