"""Materialize intermediate results in shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimflow.sources.files import TemporaryFolder

Counters = Mapping[str, Column]
Counts = dict[str, int | float | None]

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


@dataclass(frozen=True)
class Result:
    """The output rows and metrics of a job or write."""

    rows: DataFrame
    counts: Counts = field(default_factory=dict)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimflow-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return a subdirectory of the checkpoint directory that is deleted on application exit."""
    parent = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, parent)
    return _application_folders[cache_key].path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, cleaned up when the active ``scratch_scope`` or the application exits."""
    scoped_folder = _scoped_folder.get()
    return f"{scoped_folder.path if scoped_folder else get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that a long-running stream doesn't fill the disk."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def write_with_counters(
    df: DataFrame, path: str, counters: Counters, columns: Sequence[str] = ("*",)
) -> Counts:
    """Write the selected columns to a new Parquet directory, computing aggregate metrics in the same pass."""
    if not counters:
        df.selectExpr(*columns).write.parquet(path)
        return {}
    observation = Observation()
    observed = df.observe(
        observation, *(counter.alias(name) for name, counter in counters.items())
    )
    observed.selectExpr(*columns).write.parquet(path)
    return observation.get


def stage_with_counters(df: DataFrame, counters: Counters) -> Result:
    """Materialize the DataFrame like ``stage``, computing aggregate metrics in the same pass."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    counts = write_with_counters(df, path, counters)
    return Result(spark.read.schema(df.schema).parquet(path), counts)


def stage(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as scratch Parquet that downstream steps can reuse with column pruning."""
    return stage_with_counters(df, {}).rows


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame. Unlike ``stage``, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
