"""Helpers for simulating a process crash during writes and the subsequent restart."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from clickloom.sources import files, ownership
from clickloom.sources.keyed import KeyedTable


def simulate_restart(directory):
    """Clear the in-memory file ownership records under a directory, as a process restart would."""
    for owned_dir in [
        path
        for path in list(ownership._owned_names_by_dir)
        if Path(path).is_relative_to(directory)
    ]:
        ownership._owned_names_by_dir[owned_dir].clear()


def get_file_mtimes(directory):
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def list_data_files(directory):
    return set(Path(directory).rglob("part-*"))


def delete(paths):
    """Simulate manual cleanup by deleting the paths a job reported within the test's own directory."""
    for path in map(Path, paths):
        shutil.rmtree(path) if path.is_dir() else path.unlink()


class FaultInjector:
    """Allows a set number of writes and deletes under a directory, then fails all subsequent ones."""

    def __init__(self, monkeypatch):
        self._allowed, self.changes = {}, {}
        self._guard(monkeypatch, files, "create_text", lambda _, path, text: path)
        self._guard(
            monkeypatch, ownership, "remove_own", lambda _, directory, path: directory
        )
        self._guard(
            monkeypatch, KeyedTable, "_write", lambda table, df, load: table.path
        )

    def allow(self, directory, max_changes=float("inf")):
        self._allowed[directory], self.changes[directory] = max_changes, 0

    def _guard(self, monkeypatch, target, name, get_path):
        def wrapper(*args):
            for directory in filter(
                Path(get_path(*args)).is_relative_to, list(self._allowed)
            ):
                if self.changes[directory] >= self._allowed[directory]:
                    raise InterruptedError("stopped")
                self.changes[directory] += 1
            return original(*args)

        original = getattr(target, name)
        monkeypatch.setattr(target, name, wrapper)


def check_concurrently(check, cases):
    """Check independent cases concurrently, since a single case on small data leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check, cases))
