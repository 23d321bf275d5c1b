"""Partition-level change tracking, so that incremental runs process only changed inputs instead of the full history."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from strata.sources import files
from strata.sources.tables import Table
from strata.sources.warehouse import Warehouse


def get_partition_fingerprints(
    warehouse: Warehouse, table: Table, among: Collection | None = None
) -> dict[str, int]:
    """Return a checksum of the file names in each partition, or those in `among`. Spark never reuses a file name."""
    fingerprints = Counter()
    for path in warehouse.read(table, among).inputFiles():
        partition_dir, file_name = path.rsplit("/", 2)[1:]
        fingerprints[partition_dir.partition("=")[2]] += (
            zlib.crc32(file_name.encode()) + 1
        )
    return dict(fingerprints)


@contextmanager
def changed_partitions(
    warehouse: Warehouse, source: Table, target: Table, among: Collection | None = None
) -> Iterator[list[str]]:
    """Yield the `source` partitions changed or deleted since `target` was last refreshed, optionally within `among`.

    The checkpoint is saved only if the block succeeds, so failed partitions are retried. It is stored in the target's
    folder and published with it, so a table rebuilt in a new location treats every partition as changed.
    """

    def get_checkpoint_path() -> str:
        return f"{warehouse.table_folder(target)}/_reflects_{source}.json"

    def read_checkpoint() -> dict[str, int]:
        lines = (
            files.read_json_lines(warehouse.spark, get_checkpoint_path())
            if warehouse.exists(target)
            else []
        )
        return lines[0] if lines else {}

    current = get_partition_fingerprints(warehouse, source, among)
    previous = read_checkpoint()
    candidates = {*current, *previous} if among is None else set(map(str, among))
    changed = sorted(
        partition
        for partition in candidates
        if current.get(partition) != previous.get(partition)
    )
    yield changed
    checkpoint = {
        partition: fingerprint
        for partition, fingerprint in previous.items()
        if partition not in candidates
    } | current
    if (
        checkpoint != read_checkpoint()
        and warehouse.exists(target)
        and warehouse.owns(target)
    ):
        files.write_json_lines(warehouse.spark, get_checkpoint_path(), [checkpoint])
