"""Shared DataFrame helpers: running Arrow kernels on batch slices, sampling, and joining by document id."""

import gc
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.operators.joins import MeasuredTable, left_lookup_join, stage_and_measure
from claimflow.sources.shipping import ship_package

# Kernels use tens of bytes of memory per input byte, so limit the input size of each call.
SLICE_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes one Arrow array per input column and returns one array or list per output column.
Kernel = Callable[..., Sequence]


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap Arrow batches at two slices, unless a limit is already configured.

    By default a batch of documents can reach 64 MB, and each task holds several copies of it off-heap.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, SLICE_BYTES * 7 // 4)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_bytes() -> Column:
    """Return ``sanitized_text`` as UTF-8 bytes."""
    return sanitized_text().cast("binary").alias("text")


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid4().hex[:12]}"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _slices(batch.slice(0, len(batch) // 2))
        yield from _slices(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


@lru_cache(maxsize=2)
def _release_worker_memory(step: str) -> None:
    """Free the models, caches and buffers left by earlier steps. Runs once per step in each Python worker."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _run_kernel(
    step: str, kernel: Kernel, batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    _release_worker_memory(step)
    for batch in batches:
        for batch_slice in _slices(batch):
            columns = zip(kernel(*batch_slice.columns), schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, data_type) for values, data_type in columns],
                schema=schema,
            )


def map_slices(df: DataFrame, schema: str, kernel: Kernel) -> DataFrame:
    """Apply a kernel to consecutive, non-empty slices of each partition and return its output rows."""
    prepare_session(df.sparkSession)
    step = temp_column_name()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _run_kernel(step, kernel, batches, arrow_schema), schema
    )


def with_computed_columns(
    df: DataFrame, schema: str, kernel: Kernel, *input_cols: Column
) -> DataFrame:
    """Add the columns that a kernel computes for each row, replacing existing columns with the same names."""
    prepare_session(df.sparkSession)
    temp_name = temp_column_name()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _run_kernel(
            temp_name,
            kernel,
            map(pa.RecordBatch.from_struct_array, batches),
            arrow_schema,
        ):
            yield batch.to_struct_array()

    # Mark the UDF as nondeterministic, or Spark re-evaluates the kernel for every filter on its result.
    result_col = compute.asNondeterministic()(F.struct(*input_cols))
    return (
        df.select("*", result_col.alias(temp_name))
        .drop(*arrow_schema.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def _hash_to_unit_interval(keys: Sequence[str]) -> Column:
    """Hash the key columns to a value in [0, 1), so that sampling is independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def approximate_sample(df: DataFrame, size: float, *keys: str) -> DataFrame:
    """Sample approximately ``size`` rows by key hash, without shuffling them."""
    return df.where(_hash_to_unit_interval(keys) < size / max(df.count(), 1))


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample at most ``limit`` rows, selected and ordered by key hash."""
    return (
        approximate_sample(df, 1.25 * limit + 100, *keys)
        .orderBy(_hash_to_unit_interval(keys))
        .limit(limit)
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside its id, so that its columns cannot collide with temporary ones."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )


def join_by_doc_id(docs: DataFrame, lookup: MeasuredTable) -> DataFrame:
    """Left join a lookup table that is unique on ``doc_id``, replacing existing columns with the same names."""
    added_cols = [name for name in lookup.rows.columns if name != "doc_id"]
    return left_lookup_join(
        _pack_rows(docs.drop(*added_cols)), lookup, ["doc_id"]
    ).select("row.*", *added_cols)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, preferring the text that sorts last. All rows with a null id are kept."""
    counts = docs.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count()
    duplicate_ids = stage_and_measure(counts.where("count > 1 AND doc_id IS NOT NULL"))
    if duplicate_ids.is_empty:
        return docs
    joined_df = left_lookup_join(_pack_rows(docs), duplicate_ids, ["doc_id"])
    sort_key = F.struct("row.text", F.xxhash64(F.col("row").cast("string")))
    deduplicated_df = (
        joined_df.where("count IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return (
        joined_df.where("count IS NULL")
        .select("row")
        .union(deduplicated_df.select("row"))
        .select("row.*")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text_bytes`` for rows with a non-null id."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes()
    ).where("doc_id IS NOT NULL")


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator's row filtering and text changes, returning exactly the columns of ``docs``.

    Only ``text`` and, if present, ``n_chars`` are exposed to the operator. Other columns are temporarily
    renamed so that it cannot overwrite them.
    """
    aliases = [
        name if name in ("text", "n_chars") else temp_column_name()
        for name in docs.columns
    ]
    return operator(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
