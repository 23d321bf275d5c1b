"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of text."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from strata.scratch import get_shared_dir
from strata.sources import files

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table)
# Return type of a task function: one list, NumPy array or Arrow array per output column.
Columns = Sequence

# Limits memory use, since intermediate arrays take dozens of bytes per byte of text.
SLICE_BYTES = 1 << 20

_contexts_with_package = weakref.WeakSet()


def iter_text_slices(batch: Rows, max_bytes: int = SLICE_BYTES) -> Iterator[Rows]:
    """Yield consecutive slices, each with less than `max_bytes` of `text` excluding its last row."""
    sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0), np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return the batches it yields as a DataFrame."""
    schema = _prepare_arrow_udf(df.sparkSession, schema_ddl)
    return df.mapInArrow(
        lambda batches: (_to_record_batch(result, schema) for result in func(batches)),
        schema_ddl,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema_ddl: str
) -> DataFrame:
    """Apply `func` to slices of rows, each bounded by the size of its `text` column."""
    return map_partitions(
        df,
        lambda batches: (
            func(chunk) for batch in batches for chunk in iter_text_slices(batch)
        ),
        schema_ddl,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Group by `keys` and apply `func` to each group's Arrow batches, as in `map_partitions`."""
    schema = _prepare_arrow_udf(df.sparkSession, schema_ddl)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(result, schema) for result in func(batches))

    return df.groupBy(*keys).applyInArrow(process_group, schema_ddl)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on size-bounded slices of texts. `func` must return one value per text."""
    ship_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            chunk["text"]
            for chunk in iter_text_slices(pa.record_batch({"text": texts}))
        ]
        return pa.concat_arrays([func(chunk) for chunk in chunks or [texts]])

    return F.arrow_udf(process_batch, return_type)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    context.addPyFile(files.get_qualified_uri(spark, path))
    _contexts_with_package.add(context)


def _prepare_arrow_udf(spark: SparkSession, schema_ddl: str) -> pa.Schema:
    ship_package(spark)
    return to_arrow_schema(DataType.fromDDL(schema_ddl))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
