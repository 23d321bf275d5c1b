"""The raw zone: API payloads stored unchanged, one file per object key.

Keys look like `shop/<domain>/snapshot_date=<day>/ingestion_ts=<epoch ms>/<name>.json`. Spark's sinks
cannot control file names, and its scans skip empty files and index all others on the driver. Loads
therefore write, list and read files in tasks, using Arrow file systems. The task functions are
self-contained: executors need PyArrow, but not this package.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strata.scratch import materialize_with_count, scratch_scope
from strata.sources import files
from strata.sources.schemas import SOURCE_SYSTEM

_KEY_FORMAT = f"{SOURCE_SYSTEM}/%s/snapshot_date=%s/ingestion_ts=%s/%s.json"
# Percent-encoded when converting a key to a path: characters that are invalid in Hadoop paths, and
# leading characters that would hide a file from Spark or allow path traversal out of the zone.
_UNSAFE_PATH_PATTERN = r"[^ -~]|[%:*?\[\]{}\\]|(?<![^/])[._/]|/\Z"
_GLOB_CHAR_PATTERN = r"[*?\[\]{}\\]"
_JSON_READ_OPTIONS = {
    "wholetext": "true",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.json",
}
# Depth of the snapshot directories. Anything deeper is listed by tasks.
_SNAPSHOT_DEPTH = 3
# Names that other tools use for metadata and temporary files. Spark's scans skip the same names.
_HIDDEN_NAME_PATTERN = r"/(\.[^/]*|_[^/=]*)"
_HIDDEN_FILE = rf"{_HIDDEN_NAME_PATTERN}\z"
_HIDDEN_FOLDER = f"{_HIDDEN_NAME_PATTERN}/"
# Bytes read per task, bytes buffered per batch, and the estimated cost in bytes of opening a file.
_TASK_BYTES = 64 << 20
_BATCH_BYTES = 4 << 20
_OPEN_BYTES = 16 << 10
_OBJECT_SCHEMA = pa.schema({"object_key": "string", "body": "binary"})
_LISTING_SCHEMA = pa.schema(
    {
        "object_key": "string",
        "last_modified": pa.timestamp("us", "UTC"),
        "n_bytes": "int64",
        "path": "string",
    }
)


def get_key_prefix(domain: str | None = None) -> str:
    """Return the object key prefix for one domain, or for all domains."""
    return f"{SOURCE_SYSTEM}/" if domain is None else f"{SOURCE_SYSTEM}/{domain}/"


def is_json_object(domain: str | None = None) -> Column:
    """Return whether `object_key` refers to a JSON file in the given domain, or in any domain."""
    return F.col("object_key").startswith(get_key_prefix(domain)) & F.col(
        "object_key"
    ).endswith(".json")


def object_key(
    domain: Column,
    snapshot_date: Column,
    fetched_at: Column,
    page: Column | None = None,
) -> Column:
    """Build the object key for a payload, or for one numbered page of it."""
    epoch_ms = F.unix_millis(fetched_at)
    file_stem = F.concat_ws(
        "_", domain, snapshot_date, epoch_ms, *([] if page is None else [page])
    )
    return F.format_string(_KEY_FORMAT, domain, snapshot_date, epoch_ms, file_stem)


def build_listing_metrics() -> dict[str, Column]:
    """Build the `n_files` and `n_bytes` aggregates over a listing, as required by `RawZone.read_listed`."""
    return {"n_files": F.count("*"), "n_bytes": F.zeroifnull(F.sum("n_bytes"))}


def get_empty_objects(listing_df: DataFrame) -> DataFrame:
    """Return `object_key` and an empty `body` for the listed zero-byte JSON files, which Spark's scans skip."""
    return listing_df.where(is_json_object() & (F.col("n_bytes") == 0)).selectExpr(
        "object_key", "'' AS body"
    )


@dataclass(frozen=True)
class RawZone:
    """Reads and writes the raw payload files under `root`."""

    spark: SparkSession
    root: str

    def put(self, objects_df: DataFrame) -> int:
        """Store each `body` under its unique `object_key` and return the number of files written.

        Each file is written atomically, and a retried task writes the same bytes again.
        """
        file_system, root = self._arrow_location()
        uploads_are_atomic = file_system.type_name in ("s3", "gcs")

        def percent_encode(match: re.Match) -> str:
            return "".join(f"%{byte:02X}" for byte in match.group().encode())

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, body in zip(batch["object_key"].to_pylist(), batch["body"]):
                    path = write_path = (
                        f"{root}/{re.sub(_UNSAFE_PATH_PATTERN, percent_encode, key)}"
                    )
                    if not uploads_are_atomic:
                        file_system.create_dir(posixpath.dirname(path))
                        write_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
                    with file_system.open_output_stream(
                        write_path, compression=None
                    ) as stream:
                        stream.write(body.as_buffer())
                    if write_path != path:
                        file_system.move(write_path, path)
                yield pa.record_batch({"n_files": [batch.num_rows]})

        file_counts_df = objects_df.select("object_key", "body").mapInArrow(
            write_files, "n_files bigint"
        )
        return file_counts_df.agg(F.sum("n_files")).first()[0] or 0

    def listing(self, domain: str | None = None) -> DataFrame:
        """List the files of one or all domains: `object_key`, `last_modified`, `n_bytes` and root-relative `path`.

        The first stage finds each snapshot's subdirectories, and the second lists their files in parallel.
        """
        file_system, root = self._arrow_location()
        prefix = get_key_prefix(domain)

        def list_dir(folder: str, recursive: bool = False) -> list[arrow_fs.FileInfo]:
            return file_system.get_file_info(
                arrow_fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
            )

        parent_dirs, snapshot_dirs = [], [f"{root}/{prefix.rstrip('/')}"]
        for _ in range(prefix.count("/"), _SNAPSHOT_DEPTH):
            parent_dirs += snapshot_dirs
            snapshot_dirs = [
                entry.path
                for folder in snapshot_dirs
                for entry in list_dir(folder)
                if not entry.is_file
            ]
        dirs = [*snapshot_dirs, *parent_dirs]

        def find_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                subdirs = [
                    entry.path
                    for entry in list_dir(dirs[index])
                    if not entry.is_file and index < len(snapshot_dirs)
                ]
                yield pa.record_batch(
                    {
                        "folder": [dirs[index], *subdirs],
                        "recursive": [False] + [True] * len(subdirs),
                    }
                )

        def to_listing_row(entry: arrow_fs.FileInfo) -> dict:
            path = entry.path[len(root) + 1 :]
            return {
                "object_key": unquote(path),
                "last_modified": entry.mtime,
                "n_bytes": entry.size,
                "path": path,
            }

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_rows = (
                    to_listing_row(entry)
                    for row in batch.to_pylist()
                    for entry in list_dir(**row)
                    if entry.is_file
                )
                while chunk := list(islice(file_rows, 10_000)):
                    yield pa.RecordBatch.from_pylist(chunk, _LISTING_SCHEMA)

        dirs_df = self.spark.range(len(dirs)).mapInArrow(
            find_dirs, "folder string, recursive boolean"
        )
        repartitioned_df = dirs_df.repartition(
            self.spark.sparkContext.defaultParallelism, "folder"
        )
        return repartitioned_df.mapInArrow(
            list_files, from_arrow_schema(_LISTING_SCHEMA)
        )

    def read(self, domain: str | None = None) -> DataFrame:
        """Read the JSON files of one or all domains as `object_key` and `body`. A missing directory yields no rows."""
        empty_objects_df = get_empty_objects(self.listing(domain))
        if not files.exists(self.spark, self._folder(domain)):
            return empty_objects_df
        return self.read_paths([get_key_prefix(domain)]).unionByName(empty_objects_df)

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Like `read`, for specific files or directories under the root. Skips empty files; see `get_empty_objects`."""
        escaped_paths = [
            re.sub(_GLOB_CHAR_PATTERN, r"\\\g<0>", f"{self.root}/{path}")
            for path in paths
        ]
        return self._keyed(
            self.spark.read.format("text").load(escaped_paths, **_JSON_READ_OPTIONS)
        )

    def read_listed(
        self,
        listing_df: DataFrame,
        n_files: int,
        n_bytes: int,
        missing_ok: bool = False,
    ) -> DataFrame:
        """Like `read`, for a subset of the `listing`. `n_files` and `n_bytes` only determine the number of tasks.

        Each task reads files from only a few snapshots. Range partitioning collects a sample of its keys on the
        driver, so it uses path hashes and the file names never leave the executors.
        A file deleted since it was listed raises an error, unless `missing_ok` is set.
        """
        file_system, root = self._arrow_location()

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for file in (file for batch in batches for file in batch.to_pylist()):
                try:
                    with file_system.open_input_stream(
                        f"{root}/{file['path']}", compression=None
                    ) as stream:
                        body = stream.read()
                except FileNotFoundError:
                    if missing_ok:
                        continue
                    raise
                buffer.append({"object_key": file["object_key"], "body": body})
                buffered_bytes += len(body)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _OBJECT_SCHEMA)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield pa.RecordBatch.from_pylist(buffer, _OBJECT_SCHEMA)

        cost_bytes = n_bytes + n_files * _OPEN_BYTES
        n_tasks = max(
            cost_bytes // _TASK_BYTES + 1,
            min(cost_bytes // _BATCH_BYTES, self.spark.sparkContext.defaultParallelism),
        )
        visible_df = listing_df.where(
            ~F.col("path").rlike(_HIDDEN_FILE) | (F.col("n_bytes") == 0)
        )
        partition_keys = F.hash(
            F.substring_index("path", "/", _SNAPSHOT_DEPTH)
        ), F.hash("path")
        repartitioned_df = visible_df.select("object_key", "path").repartitionByRange(
            n_tasks, *partition_keys
        )
        objects_df = repartitioned_df.sortWithinPartitions("path").mapInArrow(
            read_files, from_arrow_schema(_OBJECT_SCHEMA)
        )
        return objects_df.withColumn("body", F.col("body").cast("string"))

    def announce(
        self, manifest_dir: str, max_files_per_manifest: int | None = None
    ) -> None:
        """Append Parquet manifests to `manifest_dir` with the `listing` rows of JSON files not yet recorded there."""
        files.make_dirs(self.spark, manifest_dir)
        known_df = self.spark.read.schema(from_arrow_schema(_LISTING_SCHEMA)).parquet(
            manifest_dir
        )
        is_visible = ~F.col("path").rlike(_HIDDEN_FOLDER) | (F.col("n_bytes") == 0)
        new_df = (
            self.listing()
            .where(is_json_object() & is_visible)
            .join(known_df.hint("merge"), "path", "left_anti")
        )
        with scratch_scope(self.spark):
            new_df, n_new_files = materialize_with_count(new_df)
            if n_new_files:
                writer = new_df.orderBy("last_modified").write.option(
                    "maxRecordsPerFile", max_files_per_manifest or 0
                )
                writer.parquet(manifest_dir, mode="append")

    def stream(
        self, manifest_dir: str, max_manifests_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the `listing`, emitting each file once after `announce` records it in `manifest_dir`.

        Spark tracks every input file of a stream on the driver. Here it tracks only the few manifests, not the raw files.
        """
        reader = self.spark.readStream.schema(from_arrow_schema(_LISTING_SCHEMA))
        if max_manifests_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_manifests_per_batch)
        return reader.parquet(manifest_dir)

    def _folder(self, domain: str | None) -> str:
        return f"{self.root}/{get_key_prefix(domain)}"

    def _keyed(self, text_df: DataFrame) -> DataFrame:
        depth = (
            urlparse(files.get_qualified_uri(self.spark, self.root))
            .path.rstrip("/")
            .count("/")
        )
        relative_path = F.regexp_replace(
            "_metadata.file_path", rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
        )
        # Decode twice: once for the URI that Spark reports, once for the encoding applied by `put`.
        return text_df.select(
            _percent_decode(_percent_decode(relative_path)).alias("object_key"),
            F.col("value").alias("body"),
        )

    def _arrow_location(self) -> tuple[arrow_fs.FileSystem, str]:
        uri = re.sub(
            r"\As3[an]:", "s3:", files.get_qualified_uri(self.spark, self.root)
        )
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        return file_system, root.rstrip("/")


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
