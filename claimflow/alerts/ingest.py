"""Merge the feed into the alerts table.

The feed contains duplicates within and across days, so alerts are deduplicated against the full history.
Incoming alerts carry only their keys and status message, and are enriched from bills and claims.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.alerts.feed import ALERT_KEY, load_feed
from claimflow.functions.dates import is_on_day, timestamp
from claimflow.functions.text import empty_to_null
from claimflow.operators.documents import lookup_documents
from claimflow.operators.joins import (
    MeasuredTable,
    lookup_join,
    stage_and_measure,
    anti_join,
)
from claimflow.operators.sequences import first_per_key, last_per_key
from claimflow.operators.updates import delete_where, update_from, update_where
from claimflow.sources.scratch import Result
from claimflow.sources.text_files import LINE_ORDER
from claimflow.sources.warehouse import Warehouse

FEED_COLUMNS = ["effective_date", "assigned"]
BILLING_COLUMNS = [
    "cust_id",
    "claim_num",
    "charges",
    "patient_name",
    "policy_number",
    "insurance_name",
]
CLAIM_COLUMNS = ["claim_type", "vx_carrier_lob", "work_comp_flag"]


def get_claim_details(claims: DataFrame, claim_keys: MeasuredTable) -> DataFrame:
    """Look up the document fields used to enrich alerts for the given claims."""
    details = lookup_documents(claims, claim_keys, CLAIM_COLUMNS)
    return details.withColumn("work_comp_flag", empty_to_null("work_comp_flag"))


def _get_daily_claims(feed: DataFrame, stored_today: DataFrame) -> MeasuredTable:
    """Return one row per claim in today's alerts, with the date and team of its first feed line.

    Claims absent from the feed are flagged ``is_only_stored`` and have a null date and team.
    """
    feed_claims = feed.selectExpr(
        "pm_sk", "false AS is_only_stored", *LINE_ORDER, *FEED_COLUMNS
    )
    stored_claims = stored_today.selectExpr("pm_sk", "true AS is_only_stored")
    all_claims = feed_claims.unionByName(stored_claims, allowMissingColumns=True)
    return stage_and_measure(
        first_per_key(all_claims, ["pm_sk"], ["is_only_stored", *LINE_ORDER]).drop(
            *LINE_ORDER
        )
    )


def _find_new_alerts(
    feed: DataFrame, existing_alerts: DataFrame, run_time: datetime
) -> DataFrame:
    deduplicated_feed = first_per_key(feed, ALERT_KEY, LINE_ORDER)
    return anti_join(deduplicated_feed, existing_alerts, ALERT_KEY).select(
        *ALERT_KEY,
        timestamp(run_time).alias("created_at"),
        F.struct(*FEED_COLUMNS).alias("own_line"),
    )


def _enrich_billed_alerts(
    alerts: DataFrame, billing: DataFrame, feed_claims: DataFrame
) -> DataFrame:
    """Fill in unenriched alerts of billed feed claims from their latest bill, and mark them open."""
    bill_order = ["created_at", "bill_id"]
    bills = lookup_join(
        billing.select("pm_sk", *bill_order, *BILLING_COLUMNS),
        feed_claims,
        ["pm_sk"],
        "inner",
    )
    latest_bills = last_per_key(bills, ["pm_sk"], bill_order).drop(*bill_order)
    enriched = update_from(
        alerts,
        latest_bills.withColumn("processed", F.lit(False)),
        ["pm_sk"],
        only_if=F.isnull("processed"),
    )
    # Existing alerts take the date and team from their claim's first feed line; new alerts use their own line.
    is_new_and_open = F.isnotnull("own_line") & F.isnotnull("processed")
    return update_where(
        enriched,
        is_new_and_open,
        {name: F.col(f"own_line.{name}") for name in FEED_COLUMNS},
    )


def ingest_alerts(
    alerts: DataFrame,
    feed: DataFrame,
    billing: DataFrame,
    claims: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Merge a parsed feed into the alerts table, flagging new rows as ``inserted``.

    Alerts for claims that were never billed are stored unenriched. Only today's alerts go through
    the enrichment joins; older alerts pass through unchanged.
    """
    feed = feed.filter("valid").select(*LINE_ORDER, *ALERT_KEY, *FEED_COLUMNS)
    is_from_today = is_on_day("created_at", run_time.date())
    stored_today = alerts.filter(is_from_today)
    todays_claims = _get_daily_claims(feed, stored_today)
    feed_claims = (
        todays_claims.for_join().filter("NOT is_only_stored").drop("is_only_stored")
    )

    new_alerts = _find_new_alerts(
        feed, lookup_join(alerts, feed_claims, ["pm_sk"], "left_semi"), run_time
    )
    todays_alerts = stored_today.unionByName(new_alerts, allowMissingColumns=True)
    todays_alerts = _enrich_billed_alerts(todays_alerts, billing, feed_claims)
    todays_alerts = update_from(
        todays_alerts, get_claim_details(claims, todays_claims), ["pm_sk"]
    )

    merged = delete_where(alerts, is_from_today).unionByName(
        todays_alerts, allowMissingColumns=True
    )
    return merged.withColumn("inserted", F.isnotnull("own_line")).drop("own_line")


def run_ingest(warehouse: Warehouse, lines: DataFrame, run_time: datetime) -> Result:
    """Load feed files into a new version of the alerts table. The load is idempotent."""
    feed = load_feed(warehouse, lines)
    alerts, billing, claims = map(warehouse.table, ["alerts", "billing", "pre_billing"])
    merged = ingest_alerts(alerts, feed.rows, billing, claims, run_time)
    published = warehouse.publish(
        "alerts", merged, {"inserted": F.count_if("inserted")}
    )
    return Result(published.rows, feed.counts | published.counts)
