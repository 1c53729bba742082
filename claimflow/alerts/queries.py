"""Named queries for claim-status alerts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimflow.alerts import (
    aging,
    closing,
    feed,
    ingest,
    reassignment,
    summaries,
    upkeep,
)
from claimflow.alerts.feed import ALERT_KEY
from claimflow.defaults import RUN_DATE, RUN_TIME, TEAM
from claimflow.sources.text_files import parse_key_list
from claimflow.sources.warehouse import Warehouse

_STATE_COLUMNS = ["effective_date", "processed", "processed_at"]


def parse_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into one row per alert line, with its section's team and its file's date."""
    warehouse = Warehouse(spark, data_dir)
    parsed = feed.load_feed(warehouse, warehouse.inbox("alerts")).rows
    return parsed.select(
        "file_name", "line_no", "valid", "effective_date", "assigned", *ALERT_KEY
    )


def ingest_alerts(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge the feed into the alerts table, enrich the day's alerts, and return the updated table."""
    warehouse = Warehouse(spark, data_dir)
    return ingest.run_ingest(warehouse, warehouse.inbox("alerts"), run_time).rows


def open_alert_report(
    spark: SparkSession,
    data_dir: str,
    *,
    team: str = TEAM,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report a team's open alerts with each note's frequency and the days since the claim was last billed."""
    return aging.run_open_alert_report(Warehouse(spark, data_dir), team, run_time).rows


def resolve_alerts(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Close rebilled alerts, then those listed as resolved, and return all alerts."""
    warehouse = Warehouse(spark, data_dir)
    resolved = closing.run_resolve(
        warehouse, warehouse.inbox("resolved"), run_time
    ).rows
    return resolved.select(*ALERT_KEY, *_STATE_COLUMNS, "closed_by")


def close_billed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and return the alerts of claims that staff confirm were billed correctly."""
    warehouse = Warehouse(spark, data_dir)
    closed = closing.run_close_confirmed(warehouse, warehouse.inbox("resolved")).rows
    return closed.select(*ALERT_KEY, *_STATE_COLUMNS)


def reassign_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reassignment edits in order and return the affected alerts with their final values."""
    warehouse = Warehouse(spark, data_dir)
    reassigned = reassignment.run_reassignment(
        warehouse, warehouse.inbox("reassign")
    ).rows
    return reassigned.select(*ALERT_KEY, "old_assigned", "assigned", "edits")


def backfill_alert_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing line of business and workers' compensation flag values, and return all alerts."""
    backfilled = upkeep.run_backfill(Warehouse(spark, data_dir)).rows
    return backfilled.select(*ALERT_KEY, "vx_carrier_lob", "work_comp_flag", "filled")


def undo_alert_load(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Delete the alerts created on ``run_date`` and return the remaining alerts."""
    return upkeep.run_undo_load(Warehouse(spark, data_dir), run_date).rows


def find_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert history of the claims listed for resending, newest first."""
    warehouse = Warehouse(spark, data_dir)
    return summaries.get_alerts_for_claims(
        warehouse.table("alerts"), parse_key_list(warehouse.inbox("resend"))
    )


def alert_status_summary(
    spark: SparkSession, data_dir: str, *, team: str = TEAM
) -> DataFrame:
    """Summarize alert counts and notes by date and status, for one team versus all others."""
    return summaries.summarize_by_status(
        Warehouse(spark, data_dir).table("alerts"), team
    )


def alert_aging_buckets(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize each team's open alerts and their charges by aging bucket."""
    return summaries.compute_aging_buckets(
        Warehouse(spark, data_dir).table("alerts"), run_date
    )


def alert_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert resolution times by team and status code."""
    return summaries.compute_resolution_times(
        Warehouse(spark, data_dir).table("alerts")
    )


def carrier_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of billed claims with an alert and the most frequent code, by carrier and month."""
    read_table = Warehouse(spark, data_dir).table
    return summaries.compute_rejection_rates(
        read_table("pre_billing"), read_table("billing"), read_table("alerts")
    )
