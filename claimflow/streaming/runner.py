"""Streaming sources with declared schemas, and a ``foreachBatch`` runner for micro-batch jobs."""

import re
from collections import defaultdict
from collections.abc import Callable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from claimflow.defaults import utc_now
from claimflow.sources import files
from claimflow.sources.schemas import SCHEMAS
from claimflow.sources.scratch import Counts, scratch_scope
from claimflow.sources.text_files import with_file_metadata, number_lines
from claimflow.sources.versions import APPEND
from claimflow.sources.warehouse import Warehouse


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using a table's declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(path)
    )


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a folder. Each batch contains whole files, and large files are split across tasks."""
    return with_file_metadata(_create_stream_reader(spark, files_per_batch).text(path))


def read_source_table_stream(warehouse: Warehouse, table: str) -> DataFrame:
    """Stream the current rows of a warehouse table: its latest snapshot plus later appends."""
    paths_by_filesystem = defaultdict(list)
    for part in warehouse.parts(table):
        filesystem, path = re.fullmatch(
            r"([^/]+(?://[^/]*)?)/(.*)", files.qualify_path(warehouse.spark, part)
        ).groups()
        paths_by_filesystem[filesystem].append(path)
    # A file stream source accepts a single path, which can be a glob but not a plain file.
    globs = [
        f"{filesystem}/{{{','.join(paths)}}}"
        for filesystem, paths in paths_by_filesystem.items()
    ]
    return reduce(
        DataFrame.union,
        (read_parquet_stream(warehouse.spark, glob, table) for glob in globs),
    )


def read_inbox_stream(warehouse: Warehouse, folder: str) -> DataFrame:
    """Stream the lines of an inbox folder."""
    return (
        read_source_table_stream(warehouse, "inbox_lines")
        .filter(F.col("folder") == folder)
        .drop("folder")
    )


def to_numbered_lines(batch: DataFrame) -> DataFrame:
    """Add line numbers, if missing, to a batch from ``read_text_stream`` or ``read_inbox_stream``."""
    return batch if "line_no" in batch.columns else number_lines(batch)


def get_batch_time(warehouse: Warehouse, run: str) -> datetime:
    """Return the UTC time of a batch's first attempt, so that a replay on a later day uses the same timestamp."""
    clock_history = warehouse.history("streams/clock")
    version = clock_history.add(
        APPEND, lambda _: {"seconds": utc_now().replace(tzinfo=UTC).timestamp()}, run
    )
    return datetime.fromtimestamp(
        clock_history.counts(version)["seconds"], UTC
    ).replace(tzinfo=None)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> Counts:
    """Call ``batch_handler(batch, run)`` for each micro-batch, where ``run`` is an ID that is stable across replays.

    Without an interval, this returns once all available data is processed; with one, such as
    ``"5 minutes"``, it keeps polling. The checkpoint is stored in the warehouse's output folder alongside
    the stream's tables, so calling this again resumes where the previous call stopped.
    """
    counts = {"batches": 0}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch, f"{name}_{batch_id}")
        counts["batches"] += 1

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{warehouse.output}/streams/{name}/checkpoint"
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    writer.start().awaitTermination()
    return counts
