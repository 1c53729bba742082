"""Rules for closing alerts. Only open alerts are closed; unenriched alerts are left unchanged."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.alerts.aging import run_open_alert_report
from claimflow.alerts.upkeep import run_backup
from claimflow.billing.history import get_last_bill_dates
from claimflow.functions.dates import start_of_day, timestamp
from claimflow.operators.joins import lookup_join
from claimflow.operators.updates import update_where
from claimflow.sources.scratch import Result
from claimflow.sources.text_files import parse_key_list
from claimflow.sources.warehouse import Warehouse


def _close_alerts(
    alerts: DataFrame, condition: Column, closed_at: Column, close_reason: str
) -> DataFrame:
    if "closed_by" not in alerts.columns:
        alerts = alerts.withColumn("closed_by", F.lit(None).cast("string"))
    updates = {
        "processed": F.lit(True),
        "processed_at": closed_at,
        "closed_by": F.lit(close_reason),
    }
    return update_where(alerts, ~F.col("processed") & condition, updates)


def count_closed(close_reason: str) -> Column:
    """Count the alerts closed in this run for the given reason."""
    return F.count_if(F.col("closed_by") == close_reason)


def close_rebilled_alerts(alerts: DataFrame, billing: DataFrame) -> DataFrame:
    """Close alerts whose claim was rebilled on or after their effective date, as of the last bill date."""
    with_bill_dates = lookup_join(alerts, get_last_bill_dates(billing), ["pm_sk"])
    is_rebilled = F.expr("bill_date >= effective_date")
    return _close_alerts(
        with_bill_dates, is_rebilled, start_of_day("bill_date"), "rebilled"
    ).drop("bill_date")


def close_resolved_alerts(
    alerts: DataFrame, claim_keys: DataFrame, closed_date: date
) -> DataFrame:
    """Close the alerts of claims that staff list as resolved, as of ``closed_date``."""
    flagged_alerts = lookup_join(
        alerts, claim_keys.withColumn("is_listed", F.lit(True)), ["pm_sk"]
    )
    return _close_alerts(
        flagged_alerts, F.col("is_listed"), timestamp(closed_date), "listed"
    ).drop("is_listed")


def close_confirmed_alerts(
    alerts: DataFrame, billing: DataFrame, claim_keys: DataFrame
) -> DataFrame:
    """Close the alerts of the given claims as of their last bill date, even if it predates the alert."""
    confirmed_claims = (
        get_last_bill_dates(billing)
        .join(claim_keys, "pm_sk")
        .withColumn("is_confirmed", F.lit(True))
    )
    flagged_alerts = lookup_join(alerts, confirmed_claims, ["pm_sk"])
    updated_alerts = _close_alerts(
        flagged_alerts, F.col("is_confirmed"), start_of_day("bill_date"), "confirmed"
    )
    return updated_alerts.drop("is_confirmed", "bill_date")


def run_resolve(
    warehouse: Warehouse,
    lines: DataFrame,
    run_time: datetime,
    refresh_for_team: str | None = None,
) -> Result:
    """Close rebilled alerts, then alerts for claims in the key lists, and publish a single table version.

    If ``refresh_for_team`` is set, also refresh the backup and that team's open-alert report.
    """
    rebilled = close_rebilled_alerts(
        warehouse.table("alerts"), warehouse.table("billing")
    )
    resolved = close_resolved_alerts(rebilled, parse_key_list(lines), run_time.date())
    counters = {"rebilled": count_closed("rebilled"), "listed": count_closed("listed")}
    counts = warehouse.publish("alerts", resolved, counters).counts
    if refresh_for_team:
        run_backup(warehouse)
        run_open_alert_report(warehouse, refresh_for_team, run_time)
    return Result(resolved, counts)


def run_close_confirmed(warehouse: Warehouse, lines: DataFrame) -> Result:
    """Close and return the alerts of claims that staff confirm were billed correctly."""
    alerts = close_confirmed_alerts(
        warehouse.table("alerts"), warehouse.table("billing"), parse_key_list(lines)
    )
    published = warehouse.publish(
        "alerts", alerts, {"closed": count_closed("confirmed")}
    )
    return Result(alerts.filter("closed_by IS NOT NULL"), published.counts)
