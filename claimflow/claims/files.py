"""Extract claims from JSON Lines files and export outgoing claims exactly once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName
from claimflow.functions.documents import encode
from claimflow.operators.joins import (
    left_lookup_join,
    stage_and_measure,
    inner_lookup_join,
)
from claimflow.sources import files
from claimflow.sources.parallelism import repartition_if_small
from claimflow.sources.schemas import LONG, STRING, layout
from claimflow.sources.scratch import Counters, Result, stage_with_counters
from claimflow.sources.text_files import LINE_ORDER, json_lines_writer
from claimflow.sources.warehouse import Warehouse, read_parquet

# The hash distinguishes lines when a later file reuses the same file name.
EXPORT_MANIFEST_SCHEMA = layout(file_name=STRING, line_no=LONG, line_hash=LONG)


def is_claim_line() -> Column:
    """Return a predicate that matches claim lines and excludes headers, footers and blank lines."""
    return F.col("line").rlike(r"\A\s{0,6}\{")


def claim_lines(lines: DataFrame) -> DataFrame:
    """Filter to the lines that contain a claim."""
    return repartition_if_small(lines, LINE_ORDER).filter(is_claim_line())


def stage_lines(
    df: DataFrame,
    should_export: Column,
    columns: Sequence[ColumnOrName],
    counters: Counters,
) -> Result:
    """Stage ``columns``, plus ``doc`` as JSON for lines to export and the raw text for lines with a ``reason``."""
    projected = df.select(
        *LINE_ORDER,
        *columns,
        "reason",
        F.xxhash64("line").alias("line_hash"),
        F.when(F.isnotnull("reason"), F.col("line")).alias("line"),
        F.when(should_export, encode("doc")).alias("content"),
    )
    return stage_with_counters(projected, counters)


def export_lines(
    warehouse: Warehouse, staged: DataFrame, name: str, run_date: date
) -> None:
    """Write the outgoing claims from ``stage_lines`` as JSON Lines, skipping any exported by an earlier run.

    Each export stores a manifest of its source lines under ``keys``, so data and manifest are committed together.
    """
    outgoing = staged.filter("content IS NOT NULL")
    manifest_paths = set(
        files.glob(warehouse.spark, f"{warehouse.output}/{name}/*/*/keys")
    )
    committed_paths = sorted(
        manifest_paths
        & {
            f"{version.path}/keys"
            for version in warehouse.history(f"{name}/*").complete()
        }
    )
    if committed_paths:
        exported_keys = inner_lookup_join(
            read_parquet(warehouse.spark, committed_paths, EXPORT_MANIFEST_SCHEMA),
            stage_and_measure(outgoing.select(EXPORT_MANIFEST_SCHEMA.names)),
            EXPORT_MANIFEST_SCHEMA.names,
        )
        flagged = left_lookup_join(
            outgoing,
            stage_and_measure(exported_keys.withColumn("is_sent", F.lit(True))),
            EXPORT_MANIFEST_SCHEMA.names,
        )
        outgoing = flagged.filter("is_sent IS NULL")

    def write_export(output_dir: str) -> None:
        json_lines_writer(outgoing)(output_dir)
        outgoing.select(EXPORT_MANIFEST_SCHEMA.names).write.parquet(
            f"{output_dir}/keys"
        )

    warehouse.export(f"{name}/{run_date}", write_export)
