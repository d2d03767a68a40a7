"""Helpers for running Arrow and numpy code in Spark tasks on batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.ragged import CHUNK_BYTES, chunk_texts
from tillhouse.sources.files import Files
from tillhouse.sources.scratch import scratch_folder

# Maps column names to Arrow arrays, numpy arrays or lists of equal length.
Columns = Mapping[str, Any]

_ARCHIVE = "tillhouse-code.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000
_MAX_BUFFERED_COUNTS = 1_000_000
_ROWS_PER_BATCH = 4096
_distribution_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is configured.

    Each batch is held several times off-heap, where executors have little memory to spare.
    """
    _distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors via shared storage."""
    sc = spark.sparkContext
    with _distribution_lock:
        if any(name.endswith(_ARCHIVE) for name in sc.listFiles):
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{scratch_folder(spark, 'code')}/{_ARCHIVE}"
        fs, hadoop_path = Files(spark).locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(Files(spark).absolute(path))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns in ``schema``, cast to their declared types."""
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def map_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``map_fn``, which yields columns of ``schema``."""
    prepare_session(df.sparkSession)
    pa_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (to_record_batch(c, pa_schema) for c in map_fn(batches)), schema
    )


def per_text(
    spark: SparkSession, batch_fn: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Wrap ``batch_fn`` in an Arrow UDF that returns a struct of ``schema``.

    The first column must be non-null text; ``batch_fn`` receives a few megabytes of it at a time.
    """
    prepare_session(spark)
    pa_schema = arrow_schema(schema)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            batch_fn(*(c[chunk] for c in columns)) for chunk in chunk_texts(columns[0])
        )
        return pa.concat_arrays(
            [to_record_batch(result, pa_schema).to_struct_array() for result in results]
        )

    return F.arrow_udf(apply_in_chunks, StructType.fromDDL(schema))


def map_to_rows(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but ``map_fn`` yields individual rows with binary columns."""
    binary_cols = [
        field.name for field in arrow_schema(schema) if pa.types.is_binary(field.type)
    ]

    def batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for row in map_fn(batches):
            buffer.append(row)
            buffered_bytes += sum(len(row[name] or b"") for name in binary_cols)
            if buffered_bytes >= CHUNK_BYTES or len(buffer) >= _ROWS_PER_BATCH:
                yield _rows_to_columns(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _rows_to_columns(buffer)

    return map_batches(df, batch_rows, schema)


def aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[Columns]],
    key_schema: str,
) -> DataFrame:
    """Sum the ``count`` column yielded by ``count_fn``, grouped by the columns in ``key_schema``.

    Each task pre-aggregates its counts in a bounded buffer (a map-side combine), so a frequent key
    is shuffled about once per task.
    """
    schema = f"{key_schema}, count long"
    pa_schema = arrow_schema(schema)
    key_cols = pa_schema.names[:-1]

    def merge_counts(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches, pa_schema).group_by(
            key_cols, use_threads=False
        )
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns(pa_schema.names)
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        for columns in (columns for batch in batches for columns in count_fn(batch)):
            buffer.append(to_record_batch(columns, pa_schema))
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = merge_counts(buffer)
                if sum(map(len, buffer)) > 0.7 * _MAX_BUFFERED_COUNTS:
                    yield from buffer
                    buffer = []
        yield from merge_counts(buffer)

    return (
        map_batches(df, count_partition, schema)
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("count"))
    )


def _rows_to_columns(rows: Sequence[Mapping[str, Any]]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
