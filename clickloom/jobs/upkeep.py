"""Table maintenance jobs: log retention, IP address erasure and small-file compaction.

Each job rewrites only the affected files, in atomic steps, and determines the remaining work from the tables
themselves. A rerun therefore resumes an interrupted run and is a no-op after a successful one. Concurrent writers
are not supported.

Replaced files are deleted only if this process wrote them. Files from earlier runs are removed from the table but
stay on disk; every job returns their paths so that an authorized caller can delete them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import hide_partitioning
from clickloom.scratch import materialize, short_lived
from clickloom.session import run_concurrently
from clickloom.sources.keyed import STORED_IN, KeyedTable, collect_source_files
from clickloom.sources.versioned import PartitionedTable

# Broadcast threshold for the address list. Each entry's size is its string length plus hash table overhead.
_SHORT_LIST_BYTES = 10 * 2**20
_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class RetentionResult:
    """Archive tables keyed by log name, and the ``unused_paths`` pending deletion."""

    archives: dict[str, KeyedTable]
    unused_paths: list[str]


def get_archive_table(log: KeyedTable, folder: str) -> KeyedTable:
    """Return the archive table in ``folder`` for a log's expired rows, with the same schema and layout."""
    return replace(log, path=folder, sorted_by=("request_time",))


def apply_log_retention(
    logs: Mapping[str, KeyedTable], archive_root: str, cutoff: datetime
) -> RetentionResult:
    """Move rows with ``request_time`` before the cutoff to ``<archive_root>/<name>`` and compact small files.

    A naive cutoff is treated as UTC. Rows are archived before they are deleted from the log, so an interrupted run
    may leave them in both tables until the next run, but never loses them. Retained rows are rewritten in time
    order so that the next cutoff touches few files.
    """
    cutoff = cutoff.astimezone(UTC).replace(tzinfo=None) if cutoff.tzinfo else cutoff
    is_expired = F.col("request_time") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    archives = {
        name: get_archive_table(log, f"{archive_root}/{name}")
        for name, log in logs.items()
    }
    if any(
        archive.overlaps(log) for archive in archives.values() for log in logs.values()
    ):
        raise ValueError(
            f"The archives in {archive_root} would share a folder with the live logs."
        )
    jobs = [
        partial(
            _archive_expired_rows,
            get_archive_table(log, log.path),
            archives[name],
            is_expired,
        )
        for name, log in logs.items()
    ]
    unused_paths = (
        run_concurrently(next(iter(logs.values())).spark, *jobs) if logs else []
    )
    return RetentionResult(archives, [path for paths in unused_paths for path in paths])


def erase_addresses(
    to_erase: DataFrame,
    tables: Sequence[KeyedTable],
    dimension: KeyedTable,
    derived: Sequence[PartitionedTable] = (),
) -> list[str]:
    """Delete rows whose ``client_ip`` exactly matches one in ``to_erase`` and return the paths pending deletion.

    ``tables`` are the log and fact tables. The address ``dimension`` is processed last to preserve referential
    integrity. Rows in ``derived`` tables, such as the address history periods, are deleted from every version.
    ``to_erase`` can be any size; null and empty entries are ignored. Erased rows are fully purged from disk once the
    returned paths are deleted.
    """
    with short_lived():
        addresses = materialize(
            to_erase.filter("client_ip != ''").select("client_ip").distinct(),
            "erased-addresses",
        )
        list_bytes = addresses.agg(
            F.zeroifnull(F.sum(F.octet_length("client_ip") + _BYTES_PER_ENTRY))
        ).first()[0]
        erase = partial(
            _erase_from_table,
            addresses=addresses,
            is_short=list_bytes <= _SHORT_LIST_BYTES,
        )
        jobs = [partial(erase, table) for table in tables]
        unused_paths = run_concurrently(
            dimension.spark,
            *jobs,
            *(partial(table.erase, addresses) for table in derived),
        )
        return [path for paths in (*unused_paths, erase(dimension)) for path in paths]


def compact(table: KeyedTable) -> list[str]:
    """Compact a table's small files and return the paths pending deletion."""
    table.merge_small_files()
    return table.clear_out()


def _archive_expired_rows(
    log: KeyedTable, archive: KeyedTable, is_expired: Column
) -> list[str]:
    expired = log.read_with_loads().filter(is_expired)
    archive.create()
    if affected_files := collect_source_files(expired):
        archive.insert_missing(expired)
        log.rewrite(
            affected_files | log.mergeable_files(),
            lambda df: df.filter(~is_expired.eqNullSafe(True)),
        )
    return compact(log) + compact(archive)


def _erase_from_table(
    table: KeyedTable, addresses: DataFrame, is_short: bool
) -> list[str]:
    # Deduplicate to one row per address and file so that hot keys do not skew the join.
    address_files = hide_partitioning(
        table.read_with_loads().select("client_ip", STORED_IN).distinct(), "client_ip"
    )
    affected_files = collect_source_files(
        address_files.join(addresses, "client_ip", "left_semi")
    )
    # A broadcast join preserves the stored row order. A large list needs a shuffle, so the rows are re-sorted.
    to_erase, layout = (
        (F.broadcast(addresses), "as_read") if is_short else (addresses, "sorted")
    )
    table.rewrite(
        affected_files,
        lambda df: df.join(to_erase, "client_ip", "left_anti"),
        layout=layout,
    )
    return table.clear_out()
