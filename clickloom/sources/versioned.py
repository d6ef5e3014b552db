"""Versioned datasets with atomic commits.

A dataset is stored in numbered subdirectories: ``v000001``, ``v000002`` and so on. A version is committed once
its ``_committed`` file exists, and the highest committed version is the current one. Readers never see
partial writes, and a failed run leaves the previous version in place. Only one writer may run at a time.

The ``_current`` file points to the last committed version to avoid a directory listing. It is only a hint: readers
scan forward from a stale pointer and ignore an invalid one. A writer deletes its own versions once three newer
ones exist, which gives readers a grace period of two commits. Versions from previous runs are retained, and
:func:`vacuum_versions` lists those that are no longer referenced.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.sources import files, ownership

RETAINED_VERSIONS = 3

_COMMIT_FILE = "_committed"
_POINTER_FILE = "_current"
_PART = "part"


def _name(number: int) -> str:
    return f"v{number:06d}"


def _parse_version_numbers(names: Collection[str]) -> list[int]:
    """Parse version numbers from directory names and return them in descending order."""
    return sorted(
        (int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name)),
        reverse=True,
    )


def _list_recent_version_numbers(spark: SparkSession, root: str) -> list[int]:
    """List the current and later version numbers, committed or not, in descending order. May include older ones."""
    pointer_path = f"{root}/{_POINTER_FILE}"
    numbers = []
    with suppress(Py4JJavaError):
        numbers = (
            _parse_version_numbers(
                files.read_text(spark, pointer_path).split("\n")[:-1]
            )
            if files.exists(spark, pointer_path)
            else []
        )
    if not numbers or not files.exists(
        spark, f"{root}/{_name(numbers[0])}/{_COMMIT_FILE}"
    ):
        return _parse_version_numbers(files.child_names(spark, root))
    while files.exists(spark, f"{root}/{_name(numbers[0] + 1)}"):
        numbers.insert(0, numbers[0] + 1)
    return numbers


def _claim_version(spark: SparkSession, root: str) -> str:
    version = _name(max(_list_recent_version_numbers(spark, root), default=0) + 1)
    ownership.claim_path(spark, root, version)
    return version


def _commit(
    spark: SparkSession,
    root: str,
    version: str,
    state: dict,
    in_use: Collection[str] = (),
) -> None:
    """Commit a version and delete this process's expired versions, except those still ``in_use``."""
    files.create_text(spark, f"{root}/{version}/{_COMMIT_FILE}", json.dumps(state))
    files.write_hint_file(spark, f"{root}/{_POINTER_FILE}", f"{version}\n")
    for name in map(
        _name,
        _parse_version_numbers(ownership.get_owned_names(root))[RETAINED_VERSIONS:],
    ):
        if name not in in_use:
            ownership.remove_own(spark, root, name)


def get_current_version(spark: SparkSession, root: str) -> str | None:
    """Return the current version's directory, or None if no version has been committed."""
    version_dirs = (
        f"{root}/{_name(number)}"
        for number in _list_recent_version_numbers(spark, root)
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if files.exists(spark, f"{version_dir}/{_COMMIT_FILE}")
        ),
        None,
    )


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is the root of a dataset with a committed version."""
    return files.is_folder(spark, path) and get_current_version(spark, path) is not None


def vacuum_versions(
    spark: SparkSession, root: str, kept: int = RETAINED_VERSIONS
) -> list[str]:
    """Delete obsolete directories owned by this process and return the paths of those left by previous runs.

    A directory is obsolete if none of the last ``kept`` commits references it: older versions, aborted writes, and
    superseded partitions of a version that still holds live ones. Later commits cannot reference them or reuse their
    names, so any process may delete them, in any order. No writer may be active during this call.
    """
    if kept < 1:
        raise ValueError("The current version must be kept.")
    names = list(map(_name, _parse_version_numbers(files.child_names(spark, root))))
    commits = list(
        islice(
            (
                name
                for name in names
                if files.exists(spark, f"{root}/{name}/{_COMMIT_FILE}")
            ),
            kept,
        )
    )
    if not commits:
        return []
    states = [
        json.loads(files.read_text(spark, f"{root}/{name}/{_COMMIT_FILE}") or "{}")
        for name in commits
    ]
    referenced_paths = {
        f"{version}/{_PART}={value}"
        for state in states
        for value, version in state.get("partitions", {}).items()
    }
    in_use, unused = {
        *commits,
        *(path.partition("/")[0] for path in referenced_paths),
    }, []
    for name in names[names.index(commits[0]) :]:
        if name not in in_use:
            unused.append(name)
        elif name not in commits:
            child_paths = (
                f"{name}/{child}"
                for child in files.child_names(spark, f"{root}/{name}")
            )
            unused += [
                path
                for path in child_paths
                if path.startswith(f"{name}/{_PART}=") and path not in referenced_paths
            ]
    if unused:
        # Refresh the pointer first: a forward scan from a stale one would stop at the gaps left by deleted versions.
        files.write_hint_file(spark, f"{root}/{_POINTER_FILE}", f"{commits[0]}\n")
    return [
        f"{root}/{path}"
        for path in unused
        if not ownership.remove_own(spark, root, path)
    ]


def require_version(spark: SparkSession, root: str) -> str:
    """Return the current version's directory, raising ``FileNotFoundError`` if there is none."""
    version_dir = get_current_version(spark, root)
    if version_dir is None:
        raise FileNotFoundError(f"Nothing has been written to {root} yet.")
    return version_dir


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block succeeds."""
    version = _claim_version(spark, root)
    yield f"{root}/{version}"
    _commit(spark, root, version, {}, [version])


def write_snapshot(df: DataFrame, root: str) -> DataFrame:
    """Atomically replace the Parquet table at ``root`` and return a DataFrame backed by the new snapshot."""
    spark = df.sparkSession
    with new_version(spark, root) as version_dir:
        df.write.parquet(version_dir)
    return spark.read.schema(df.schema).parquet(version_dir)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest snapshot written to ``root`` by :func:`write_snapshot`."""
    return spark.read.parquet(require_version(spark, root))


@dataclass(frozen=True)
class Delivery:
    """Idempotency key for a merge: a load name, or a stream name and micro-batch number."""

    source: str
    number: int = 0


class PartitionedTable:
    """A versioned table in which a merge rewrites only the affected partitions.

    The commit file maps each partition to its version and records the applied merges, so
    data and merge metadata are updated atomically. ``partition_expr`` is a
    non-null date or integer expression over the table's columns.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, partition_expr: Column
    ) -> None:
        self._spark = spark
        self._root = root
        self._schema: StructType = StructType.fromDDL(schema)
        self._partition = partition_expr.cast("string").alias(_PART)

    def _state(self) -> dict:
        version_dir = get_current_version(self._spark, self._root)
        if version_dir is None:
            return {"partitions": {}, "deliveries": {}}
        return json.loads(files.read_text(self._spark, f"{version_dir}/{_COMMIT_FILE}"))

    def includes(self, merge_id: Delivery) -> bool:
        """Return whether the merge has already been applied."""
        latest = self.latest_number(merge_id.source)
        return latest is not None and latest >= merge_id.number

    def latest_number(self, source: str) -> int | None:
        """Return the number of the last merge applied from ``source``, or None if there is none."""
        return self._state()["deliveries"].get(source)

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings."""
        return set(self._state()["partitions"])

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df`` as strings, one per output directory."""
        return {value for (value,) in df.select(self._partition).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        partition_dirs = [
            f"{self._root}/{version}/{_PART}={value}"
            for value, version in self._state()["partitions"].items()
            if partitions is None or value in partitions
        ]
        return self._spark.read.schema(self._schema).parquet(*partition_dirs)

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        merge_id: Delivery | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, which may also add new partitions."""
        state, version = self._state(), _claim_version(self._spark, self._root)
        version_dir = f"{self._root}/{version}"
        # Rebalance to write few files per partition while still splitting skewed partitions across tasks.
        df.select(*self._schema.names, self._partition).hint(
            "rebalance", _PART
        ).write.parquet(version_dir, partitionBy=_PART)
        names = files.child_names(self._spark, version_dir)
        written = {
            name.removeprefix(f"{_PART}="): version
            for name in names
            if name.startswith(f"{_PART}=")
        }
        retained = {
            value: stored_version
            for value, stored_version in state["partitions"].items()
            if value not in partitions
        }
        if conflicts := sorted(written.keys() & retained.keys()):
            raise ValueError(
                f"The rows fall into stored partitions that are not being replaced: {conflicts}"
            )
        dropped = [
            f"{stored_version}/{_PART}={value}"
            for value, stored_version in state["partitions"].items()
            if value in partitions
        ]
        # Superseded partitions are retained for the same number of commits as superseded versions.
        expired, *superseded = [
            *state.get("superseded", [[]] * (RETAINED_VERSIONS - 1)),
            dropped,
        ]
        applied_merges = state["deliveries"] | (
            {merge_id.source: merge_id.number} if merge_id else {}
        )
        state = {
            "partitions": retained | written,
            "deliveries": applied_merges,
            "superseded": superseded,
        }
        in_use = {
            version,
            *retained.values(),
            *(path.partition("/")[0] for paths in superseded for path in paths),
        }
        _commit(self._spark, self._root, version, state, in_use)
        for path in expired:
            ownership.remove_own(self._spark, self._root, path)

    def upsert(self, df: DataFrame, key_columns: list[str], merge_id: Delivery) -> None:
        """Upsert ``df`` on the non-null ``key_columns``, unless the merge has already been applied."""
        if not self.includes(merge_id):
            affected_partitions = self.partitions_of(df)
            self.replace(
                affected_partitions,
                df.unionByName(
                    self.read(affected_partitions).join(df, key_columns, "left_anti")
                ),
                merge_id,
            )

    def erase(self, keys_df: DataFrame) -> list[str]:
        """Delete rows that match ``keys_df`` on all of its columns, and return the paths that still need deleting.

        Only the affected partitions are rewritten, and earlier commits get no grace period. Once the returned paths
        are deleted, no file contains a matching row.
        """
        spark, root = self._spark, self._root
        affected_partitions = self.partitions_of(
            self.read().join(keys_df, keys_df.columns, "left_semi")
        )
        latest_dir = next(
            (
                f"{root}/{_name(number)}"
                for number in _list_recent_version_numbers(spark, root)
            ),
            None,
        )
        # An aborted write may also contain matching rows, and can only be vacuumed once a later commit exists.
        if affected_partitions or latest_dir != get_current_version(spark, root):
            self.replace(
                affected_partitions,
                self.read(affected_partitions).join(
                    keys_df, keys_df.columns, "left_anti"
                ),
            )
        return vacuum_versions(spark, root, kept=1)

    def unused_versions(self) -> list[str]:
        """List older version directories with no live partitions, so a retention policy can clean up previous runs."""
        in_use = {
            f"{self._root}/{version}"
            for version in self._state()["partitions"].values()
        }
        version_dirs = [
            f"{self._root}/{_name(number)}"
            for number in _parse_version_numbers(
                files.child_names(self._spark, self._root)
            )
        ]
        current_dir = get_current_version(self._spark, self._root)
        return (
            [
                path
                for path in version_dirs[version_dirs.index(current_dir) + 1 :]
                if path not in in_use
            ]
            if current_dir
            else []
        )
