"""Delivery of completed masked exports to their destination.

Deliveries read from the stored exports rather than the ledger, so a failed delivery is safe to retry.
"""

from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import date_literal
from claimflow.masking.export import EXPORT_NAME, read_exported_claims
from claimflow.operators.joins import broadcast_if_small
from claimflow.sources.schemas import LONG, STRING, layout
from claimflow.sources.scratch import Result, stage
from claimflow.sources.text_files import json_lines_writer, read_lines
from claimflow.sources.versions import REPLACE, VersionHistory
from claimflow.sources.warehouse import Warehouse, read_parquet

DELIVERY_SCHEMA = layout(file_name=STRING, line_no=LONG, line=STRING, cohort=STRING)


def _renumber_lines_by_cohort(lines: DataFrame) -> DataFrame:
    """Renumber lines consecutively across each cohort's files, ordered by file name."""
    offset = F.sum("count").over(
        Window.partitionBy("cohort").orderBy("file_name")
    ) - F.col("count")
    offsets = stage(lines.groupBy("cohort", "file_name").count()).select(
        "file_name", offset.alias("before")
    )
    with_offsets = lines.join(broadcast_if_small(offsets), "file_name")
    return with_offsets.selectExpr("cohort", "before + line_no AS line_no", "line")


def run_delivery(warehouse: Warehouse, run_date: date, destination: str) -> Result:
    """Deliver each cohort's masked claims for a run date as JSON lines, ordered by creation time.

    Each cohort is written to a version under ``<cohort>_<date>``, whose files are ordered by name and marked
    complete together. Rerunning is a no-op unless more claims have been exported for that date.
    Returns the lines read back from the destination and the line count per cohort.
    """
    spark = warehouse.spark
    export_paths = (
        version.path for version in warehouse.history(EXPORT_NAME).complete()
    )
    claims = read_exported_claims(spark, *export_paths).filter(
        F.col("run_date") == date_literal(run_date)
    )
    counts = dict(sorted(claims.groupBy("cohort").count().collect()))
    delivered = read_parquet(spark, [], DELIVERY_SCHEMA)
    for cohort, count in counts.items():
        sorted_claims = claims.filter(F.col("cohort") == cohort).orderBy(
            "created_at", "pm_sk"
        )
        target = VersionHistory(
            spark, f"{destination}/{quote(cohort, safe='')}_{run_date}"
        )
        version = target.add(
            REPLACE, json_lines_writer(sorted_claims), run=f"{count}_claims"
        )
        delivered = delivered.union(
            read_lines(spark, version.path).withColumn("cohort", F.lit(cohort))
        )
    return Result(_renumber_lines_by_cohort(delivered), counts)
