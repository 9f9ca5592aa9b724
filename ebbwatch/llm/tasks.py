"""Run vectorized Arrow functions on executors in bounded-size chunks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbwatch.llm.arrays import iter_chunk_slices
from ebbwatch.llm.rows import get_unused_column_name
from ebbwatch.runtime.files import Folder
from ebbwatch.runtime.scratch import scratch_path

# Intermediate arrays are many times larger than the input text, so Arrow batches are chunked.
CHUNK_BYTES = 1 << 21
_ROW_OVERHEAD_BYTES = 64

BatchFunction = Callable[..., Sequence]

_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    with _lock:
        _ship_once(spark)


@cache
def _ship_once(spark: SparkSession) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(spark, scratch_path(spark, "code"))
    name = f"{folder.new_name(package_dir.name)}.zip"
    folder.create_bytes(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def spark_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _apply_in_chunks(
    func: BatchFunction, columns: Sequence[pa.Array], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    length_func = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    row_sizes = (
        pc.fill_null(length_func(columns[0]), 0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    for chunk in iter_chunk_slices(row_sizes, CHUNK_BYTES):
        yield build_record_batch(func(*(column[chunk] for column in columns)), schema)


def batch_udf(func: BatchFunction, schema: str) -> Callable[..., Column]:
    """Create a struct-valued UDF from a function that maps Arrow arrays to one array per field.

    Chunking is based on the UDF's first argument, which should be the large text or list column.
    Each task gets its own copy of ``func``, so it can safely keep a cache.
    """
    ship_library(SparkSession.active())
    arrow_schema = spark_to_arrow_schema(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [
            chunk.to_struct_array()
            for chunk in _apply_in_chunks(func, columns, arrow_schema)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()


def with_udf_columns(
    df: DataFrame, func: BatchFunction, schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the output fields of ``batch_udf`` as columns. Only ``inputs`` leave the JVM."""
    struct_col = get_unused_column_name(df, "result")
    output_cols = {
        name: col(struct_col)[name] for name in StructType.fromDDL(schema).names
    }
    df = df.withColumn(struct_col, batch_udf(func, schema)(*inputs))
    return df.withColumns(output_cols).drop(struct_col)


def flat_map(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply a batch function that takes all columns of ``df`` and returns any number of rows."""
    ship_library(df.sparkSession)
    arrow_schema = spark_to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_in_chunks(func, batch.columns, arrow_schema)

    return df.mapInArrow(apply, schema)
