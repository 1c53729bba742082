"""Incremental export of masked claims.

Each export is a directory holding the masked claims as text under ``lines`` and as keyed rows under ``keys``.
It is marked complete only after its files are verified, and only then are its claims added to the ledger.
A run that fails before completion exports nothing. If it fails between completion and the ledger update,
the next run records its claims.
"""

import hashlib
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.dates import date_literal, is_after_day
from claimflow.functions.documents import encode
from claimflow.masking.ledger import (
    BUSINESS_TIMEZONE,
    LEDGER_KEY,
    claim_ledger_keys,
    build_ledger_entries,
)
from claimflow.masking.policy import DEFAULT_POLICY, MaskPolicy
from claimflow.operators.documents import with_document
from claimflow.operators.joins import stage_and_measure, inner_lookup_join, anti_join
from claimflow.sources.schemas import DATE, LONG, STRING, TIMESTAMP, layout
from claimflow.sources.scratch import Result
from claimflow.sources.text_files import json_lines_writer
from claimflow.sources.versions import Version
from claimflow.sources.warehouse import Warehouse, read_parquet

EXPORT_NAME = "masked_claims"
EXPORT_SCHEMA = layout(
    pm_sk=LONG, cohort=STRING, run_date=DATE, created_at=TIMESTAMP, content=STRING
)
CUTOFF_DATE = date(2021, 8, 1)


class ExportError(RuntimeError):
    """Raised when an export has the wrong claim count or contains a key that the policy should have dropped."""


def filter_claims_in_scope(
    claims: DataFrame,
    customers: DataFrame,
    cut_off: date = CUTOFF_DATE,
    cohorts: Sequence[str] | None = None,
) -> DataFrame:
    """Return claims created after the cutoff date for customers in the given cohorts (default: any cohort)."""
    members = customers.selectExpr("cust_id", "export_cohort AS cohort").dropna()
    if cohorts is not None:
        members = members.filter(F.col("cohort").isin(*cohorts))
    return inner_lookup_join(
        claims.filter(is_after_day("created_at", cut_off)),
        stage_and_measure(members),
        ["cust_id"],
    )


def find_unrecorded_claims(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return pm_sk and cohort for in-scope claims that have a document but no ledger entry."""
    return anti_join(
        claim_ledger_keys(claims, ["pm_sk", "cohort"]), ledger, LEDGER_KEY
    ).select("pm_sk", "cohort")


def find_due_claims(
    in_scope: DataFrame, billing: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the claims from ``find_unrecorded_claims`` that have been billed."""
    return find_unrecorded_claims(in_scope, ledger).join(
        billing.select("pm_sk").distinct(), "pm_sk"
    )


def masked_claims(
    claims: DataFrame,
    due: DataFrame,
    cut_off: date,
    policy: MaskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the due claims with masked ``content``, filtering by cutoff date and due keys before any shuffle."""
    recent = claims.filter(is_after_day("created_at", cut_off)).select(
        "pm_sk", "created_at", "content"
    )
    decoded = with_document(
        inner_lookup_join(recent, stage_and_measure(due), ["pm_sk"])
    )
    return decoded.withColumn("content", encode(policy.mask(F.col("doc")))).drop("doc")


def read_exported_claims(spark: SparkSession, *export_dirs: str) -> DataFrame:
    """Read the masked claim rows from zero or more exports."""
    return read_parquet(
        spark, [f"{export_dir}/keys" for export_dir in export_dirs], EXPORT_SCHEMA
    )


def with_masked_documents(exported: DataFrame) -> DataFrame:
    """Return cohort, pm_sk and the decoded ``masked`` document for each exported claim."""
    return with_document(exported).selectExpr("cohort", "pm_sk", "doc AS masked")


def read_exported_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export's JSON lines for all cohorts into a ``content`` column."""
    return spark.read.text(f"{export_dir}/lines", recursiveFileLookup=True).toDF(
        "content"
    )


def verify_export(exported: DataFrame, expected_count: int, policy: MaskPolicy) -> None:
    """Raise ``ExportError`` if any line contains a key that must be dropped or the line count is wrong."""
    has_leaked_key = F.exists(F.json_object_keys("content"), policy.drops)
    line_counts = dict(exported.groupBy(has_leaked_key).count().collect())
    if True in line_counts:
        raise ExportError(
            f"{line_counts[True]} masked claims still have a key that must be dropped"
        )
    if line_counts.get(False, 0) != expected_count:
        raise ExportError(
            f"The export has {line_counts.get(False, 0)} claims instead of {expected_count}"
        )


def record_last_export(warehouse: Warehouse, run_time: datetime) -> None:
    """Idempotently append the claims from the latest complete export to the ledger."""
    if exports := warehouse.history(EXPORT_NAME).complete():
        latest = exports[-1]
        entries = build_ledger_entries(
            read_exported_lines(warehouse.spark, latest.path), run_time
        )
        warehouse.append("mask_ledger", entries, run=latest.run)


def to_business_date(run_time: datetime) -> date:
    """Convert a UTC run time to a date in the business time zone."""
    return run_time.replace(tzinfo=UTC).astimezone(ZoneInfo(BUSINESS_TIMEZONE)).date()


def export_claims(
    warehouse: Warehouse,
    masked: DataFrame,
    run_time: datetime,
    run_name: str,
    policy: MaskPolicy = DEFAULT_POLICY,
) -> Version:
    """Write masked claims partitioned by local run date and cohort, verify the files, then update the ledger."""
    spark = warehouse.spark

    def write_and_verify(export_dir: str) -> dict[str, int]:
        masked.withColumn(
            "run_date", date_literal(to_business_date(run_time))
        ).write.parquet(f"{export_dir}/keys")
        exported = read_exported_claims(spark, export_dir)
        write_lines = json_lines_writer(exported, folders=["run_date", "cohort"])
        write_lines(f"{export_dir}/lines")
        cohort_counts = dict(exported.groupBy("cohort").count().collect())
        verify_export(
            read_exported_lines(spark, export_dir), sum(cohort_counts.values()), policy
        )
        return cohort_counts

    version = warehouse.export(EXPORT_NAME, write_and_verify, run_name)
    record_last_export(warehouse, run_time)
    return version


def build_run_name(
    run_time: datetime,
    cut_off: date = CUTOFF_DATE,
    cohorts: Sequence[str] | None = None,
) -> str:
    """Build the run name for an export and its ledger batch. Runs share a name only if their parameters match."""
    scope = json.dumps([cut_off.isoformat(), cohorts and sorted(cohorts)])
    return f"export_{run_time:%Y%m%d_%H%M%S}_{hashlib.sha256(scope.encode()).hexdigest()[:8]}"


def run_export(
    warehouse: Warehouse,
    run_time: datetime,
    cut_off: date = CUTOFF_DATE,
    cohorts: Sequence[str] | None = None,
    policy: MaskPolicy = DEFAULT_POLICY,
) -> Result:
    """Mask and export newly billed claims, and record them in the ledger. ``run_time`` is in UTC."""
    record_last_export(warehouse, run_time)
    claims, billing, ledger, customers = map(
        warehouse.table, ["pre_billing", "billing", "mask_ledger", "customers"]
    )
    due = find_due_claims(
        filter_claims_in_scope(claims, customers, cut_off, cohorts), billing, ledger
    )
    masked = masked_claims(claims, due, cut_off, policy)
    version = export_claims(
        warehouse, masked, run_time, build_run_name(run_time, cut_off, cohorts), policy
    )
    exported = with_masked_documents(
        read_exported_claims(warehouse.spark, version.path)
    )
    return Result(exported, warehouse.history(EXPORT_NAME).counts(version))
