"""Helpers for adding columns computed in Python from Arrow batches, regardless of the input schema."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugebook.operators.frames import with_column_no_inline, unique_column_name

# Target size of a slice processed in Python, in bytes or list elements. Values are never split.
SLICE_SIZE = 2 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_ROWS = 512


def sanitize_text(col_name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def text_bytes(col_name: str) -> Column:
    """Return the result of :func:`sanitize_text` cast to binary."""
    return sanitize_text(col_name).cast("binary")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`SLICE_SIZE` bytes, unless the session already sets a limit.

    By default a batch of text can reach tens of megabytes, and each task holds several copies of it
    outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_SIZE)


def slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches of non-null binary or list values into slices of about :data:`SLICE_SIZE`."""
    for values in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        sizes = length_fn(values).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // SLICE_SIZE, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(values)]):
            yield values[start:end]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting them to Python objects in small chunks to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield from batch.slice(start, _MAX_BATCH_ROWS).to_pylist()


def iter_bounded_batches(
    rows: Iterable[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches bounded by row count and by the byte size of ``payload_col``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[payload_col] or b"")
        if buffered_bytes >= SLICE_SIZE or len(buffer) == _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    compute_fn: Callable[[pa.Array], dict[str, pa.Array]],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute_fn`` to each slice of ``source``.

    ``compute_fn`` returns arrays keyed by column name. Only ``source`` is serialized to Python, and
    only once, regardless of any downstream filters on the results.
    """
    schema = StructType.fromDDL(schema_ddl)
    use_small_batches(df.sparkSession)

    @F.arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in map(compute_fn, slices(batches)):
            yield pa.StructArray.from_arrays(
                [columns[name] for name in schema.names], schema.names
            )

    struct_col = unique_column_name(df, "computed")
    return (
        with_column_no_inline(df, struct_col, compute_udf(source))
        .withColumns({name: F.col(struct_col)[name] for name in schema.names})
        .drop(struct_col)
    )


def with_text_measures(
    df: DataFrame, text: str, schema_ddl: str, metrics_fn: Callable[[bytes], tuple]
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``metrics_fn`` to each row's UTF-8 encoded text."""
    row_type = to_arrow_type(StructType.fromDDL(schema_ddl))

    def compute_metrics(texts: pa.Array) -> dict[str, pa.Array]:
        metrics = pa.array([metrics_fn(value) for value in texts.to_pylist()], row_type)
        return {
            field.name: values for field, values in zip(row_type, metrics.flatten())
        }

    return with_computed_columns(df, text_bytes(text), schema_ddl, compute_metrics)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
