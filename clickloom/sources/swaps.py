"""Atomically replace table files with a new subfolder on file systems without multi-file transactions.

Two marker files in the table's ``_swaps`` folder tell readers what to exclude. While only ``<subfolder>.begun`` exists,
they exclude the new subfolder. Once ``<subfolder>.done`` exists, they exclude the replaced paths that it lists. After
those paths are deleted, the markers are removed and the table can be read as a plain folder again.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from clickloom.sources import files, ownership

_BEGUN, _DONE = ".begun", ".done"


@dataclass(frozen=True)
class FileSwapLog:
    """A log of a table's file swaps that await commit or cleanup. Data file paths are relative to ``folder``."""

    spark: SparkSession
    folder: str

    @contextmanager
    def swap(self, added: str, replaced: Collection[str]) -> Iterator[None]:
        """Wrap a write to the ``added`` subfolder and, on success, commit it in place of the ``replaced`` paths."""
        files.create_text(
            self.spark,
            ownership.claim_path(self.spark, self._notes, added + _BEGUN),
            "",
        )
        yield
        files.create_text(
            self.spark,
            ownership.claim_path(self.spark, self._notes, added + _DONE),
            "\n".join(replaced),
        )
        self._clear(added + _BEGUN, [])
        self._clear(added + _DONE, replaced)

    def skipped(self) -> set[str]:
        """Return the files and subfolders that readers must exclude, whether or not they still exist."""
        return {path for paths in self._skipped_by_note().values() for path in paths}

    def clear_out(self) -> list[str]:
        """Delete the excluded paths and obsolete markers owned by this process, and return the full paths of the rest.

        The returned paths are safe to delete in any order. A marker is only included once nothing depends on it.
        """
        paths_by_marker = self._skipped_by_note()
        orphans = []
        for marker, paths in sorted(paths_by_marker.items()):
            # Keep the .done marker while the .begun marker exists, or the swap would appear uncommitted.
            keep_marker = (
                f"{self._notes}/{marker.removesuffix(_DONE)}{_BEGUN}" in orphans
            )
            orphans += (
                self._remove(paths) if keep_marker else self._clear(marker, paths)
            )
        return orphans

    @property
    def _notes(self) -> str:
        return f"{self.folder}/_swaps"

    def _skipped_by_note(self) -> dict[str, list[str]]:
        markers = set(files.child_names(self.spark, self._notes))
        paths_by_marker = {}
        for marker in markers:
            if marker.endswith(_DONE):
                paths_by_marker[marker] = files.read_text(
                    self.spark, f"{self._notes}/{marker}"
                ).splitlines()
            elif marker.endswith(_BEGUN):
                added = marker.removesuffix(_BEGUN)
                paths_by_marker[marker] = [] if added + _DONE in markers else [added]
        return paths_by_marker

    def _clear(self, marker: str, paths: Collection[str]) -> list[str]:
        """Delete a marker's paths, then the marker, if owned by this process. Returns the paths to delete next."""
        if orphans := self._remove(paths):
            return orphans
        return (
            []
            if ownership.remove_own(self.spark, self._notes, marker)
            else [f"{self._notes}/{marker}"]
        )

    def _remove(self, paths: Collection[str]) -> list[str]:
        unowned = [
            f"{self.folder}/{path}"
            for path in paths
            if not ownership.remove_own(self.spark, self.folder, path)
        ]
        return [path for path in unowned if files.exists(self.spark, path)]
