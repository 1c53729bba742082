"""Named queries that stream a source table, process all available data and return the result."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimflow.alerts.feed import ALERT_KEY
from claimflow.defaults import RUN_DATE, RUN_TIME
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming import alerts, bills, claims
from claimflow.streaming.runner import read_inbox_stream, read_source_table_stream


def stream_clean_claims(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Clean claim files as they arrive and return the claims that pass."""
    warehouse = Warehouse(spark, data_dir)
    return claims.stream_cleaning(
        warehouse, read_inbox_stream(warehouse, "claims"), run_date
    ).rows


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge edit files as they arrive and return each edited field with its winning line."""
    warehouse = Warehouse(spark, data_dir)
    return claims.stream_edits(warehouse, read_inbox_stream(warehouse, "changes")).rows


def stream_alert_feed(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Ingest feed files as they arrive and return the updated alerts table."""
    warehouse = Warehouse(spark, data_dir)
    return alerts.stream_feed(
        warehouse, read_inbox_stream(warehouse, "alerts"), run_time
    ).rows


def stream_close_rebilled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close open alerts as matching bills arrive and return the closed alerts."""
    warehouse = Warehouse(spark, data_dir)
    closed = alerts.stream_rebilling(
        warehouse, read_source_table_stream(warehouse, "billing")
    ).rows
    return closed.select(*ALERT_KEY, "effective_date", "processed_at")


def stream_daily_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running daily counts and totals of bills sent per customer and channel."""
    warehouse = Warehouse(spark, data_dir)
    return bills.stream_totals(
        warehouse, read_source_table_stream(warehouse, "billing")
    ).rows


def stream_masked_export(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Mask and export each eligible claim when its first bill arrives, and return the exported claims."""
    warehouse = Warehouse(spark, data_dir)
    exported = bills.stream_export(
        warehouse, read_source_table_stream(warehouse, "billing"), run_time
    ).rows
    return exported.selectExpr(
        "pm_sk",
        "cohort",
        "size(masked) AS key_count",
        "masked.pat_acct",
        "masked.vx_carrier_claim_number",
        "masked.vx_carrier_name",
        "masked.edi_payer_id",
        "masked.LX01_charge AS first_line_charge",
    )


def stream_reconcile_queues(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Close pending and rejected bills as their accounts are accepted, and return the closed bills."""
    warehouse = Warehouse(spark, data_dir)
    return bills.stream_queues(
        warehouse, read_source_table_stream(warehouse, "raw_bills"), run_date
    ).rows
