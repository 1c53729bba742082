"""Daily alert pipeline: load the feed, close rebilled alerts, back up the table, and report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.alerts.aging import run_open_alert_report
from claimflow.alerts.closing import close_rebilled_alerts, count_closed
from claimflow.alerts.feed import load_feed
from claimflow.alerts.ingest import ingest_alerts
from claimflow.alerts.upkeep import run_backup
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse


def refresh_alerts(warehouse: Warehouse, feed: DataFrame, run_time: datetime) -> Result:
    """Ingest a parsed feed and close rebilled alerts, existing or new, publishing a single new table version."""
    alerts, billing, claims = map(warehouse.table, ["alerts", "billing", "pre_billing"])
    refreshed = close_rebilled_alerts(
        ingest_alerts(alerts, feed, billing, claims, run_time), billing
    )
    counters = {"inserted": F.count_if("inserted"), "closed": count_closed("rebilled")}
    return warehouse.publish("alerts", refreshed, counters)


def run_daily_alerts(
    warehouse: Warehouse, lines: DataFrame, team: str, run_time: datetime
) -> Result:
    """Load the alert feed, close rebilled alerts, back up the table and report a team's open alerts.

    Every step is idempotent, so an interrupted run can be recovered by rerunning it.
    """
    feed = load_feed(warehouse, lines)
    counts = feed.counts | refresh_alerts(warehouse, feed.rows, run_time).counts
    run_backup(warehouse)
    return Result(run_open_alert_report(warehouse, team, run_time).rows, counts)
