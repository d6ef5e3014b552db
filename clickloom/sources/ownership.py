"""Path ownership tracking. All file deletion goes through this module and is limited to paths this process created.

A path is claimed before it is created. Other obsolete paths, such as files from an earlier run, are reported
to the caller and left in place.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession

from clickloom.sources import files

# Names claimed by this process, keyed by parent folder.
_owned_names_by_dir: dict[str, set[str]] = {}
_lock = Lock()


def claim_path(spark: SparkSession, folder: str, name: str) -> str:
    """Register a new file or folder as owned by this process, allowing later deletion, and return its path."""
    path = f"{folder}/{name}"
    if files.exists(spark, path):
        raise FileExistsError(path)
    with _lock:
        _owned_names_by_dir.setdefault(folder, set()).add(name)
    return path


def get_owned_names(folder: str) -> set[str]:
    """Return the names directly under ``folder`` that this process has claimed and not yet deleted."""
    with _lock:
        return set(_owned_names_by_dir.get(folder, ()))


def remove_own(spark: SparkSession, folder: str, relative_path: str) -> bool:
    """Delete a path owned by this process, or a path under it. Returns False without deleting for any other path."""
    name, *subpath_parts = relative_path.split("/")
    if name not in _owned_names_by_dir.get(folder, ()) or ".." in subpath_parts:
        return False
    fs, hadoop_path = files.resolve_hadoop_path(spark, f"{folder}/{relative_path}")
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"Could not remove {folder}/{relative_path}.")
    if not subpath_parts:
        with _lock:
            _owned_names_by_dir[folder].discard(name)
    return True
