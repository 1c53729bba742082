"""Named queries for the masked export and its ledger."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimflow.defaults import RUN_TIME
from claimflow.masking import delivery, export, ledger
from claimflow.operators.documents import with_document
from claimflow.sources.warehouse import Warehouse


def claims_due_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims the next masked export would include, with their cohorts, without exporting them."""
    read_table = Warehouse(spark, data_dir).table
    in_scope = export.filter_claims_in_scope(
        read_table("pre_billing"), read_table("customers")
    )
    return export.find_due_claims(
        in_scope, read_table("billing"), read_table("mask_ledger")
    )


def export_masked_claims(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export newly billed claims and return one row per key-value pair of each masked document."""
    exported = export.run_export(Warehouse(spark, data_dir), run_time).rows
    return exported.selectExpr("cohort", "pm_sk", "explode(masked) AS (field, value)")


def deliver_masked_export(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run and deliver an export, returning one row per delivered line with its line number within the cohort."""
    warehouse = Warehouse(spark, data_dir)
    export.run_export(warehouse, run_time)
    delivered = delivery.run_delivery(
        warehouse, export.to_business_date(run_time), f"{warehouse.output}/destination"
    ).rows
    keys = ["vx_pm_sk", "pat_acct", "vx_carrier_claim_number", "total_charges"]
    return with_document(delivered, text="line").selectExpr(
        "cohort", "line_no", *(f"doc.{key}" for key in keys), "size(doc) AS key_count"
    )


def record_masked_claims(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run an export and return the updated ledger, with ``added`` flagging that export's entries."""
    warehouse = Warehouse(spark, data_dir)
    existing = warehouse.table("mask_ledger")
    export.run_export(warehouse, run_time)
    added = warehouse.finished("mask_ledger", export.build_run_name(run_time)).rows
    return existing.selectExpr("*", "false AS added").unionByName(
        added.selectExpr("*", "true AS added")
    )


def mask_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger keys that contain a null (so can't prevent a re-export), match no claim, or have excess entries."""
    read_table = Warehouse(spark, data_dir).table
    return ledger.audit_ledger(read_table("mask_ledger"), read_table("pre_billing"))


def masking_activity(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the latest daily counts of masked claims per customer."""
    read_table = Warehouse(spark, data_dir).table
    return ledger.recent_activity(
        read_table("mask_ledger"), read_table("customers"), top
    )


def exports_by_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger entries by cohort and local run date, for reconciliation with the export files."""
    read_table = Warehouse(spark, data_dir).table
    return ledger.totals_by_run_date(read_table("mask_ledger"), read_table("customers"))
