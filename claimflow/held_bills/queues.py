"""Close pending and rejected bills whose account has moved to another queue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.held_bills.worklist import is_open
from claimflow.operators.documents import with_document
from claimflow.operators.joins import left_lookup_join, lookup_join, stage_and_measure
from claimflow.operators.updates import update_where
from claimflow.sources.schemas import ACCOUNT_KEY
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.text_files import csv_writer
from claimflow.sources.warehouse import Warehouse

BILL_KEY = ["queue", "id"]


def can_close(as_of: date) -> Column:
    """Check whether a bill is open and in the pending or rejected queue."""
    return F.col("queue").isin("pending", "rejected") & is_open(as_of)


def derive_processed_at(first_arrival_sql: str) -> Column:
    """Return ``processed_at`` as one hour before the bill's account first reached the next queue."""
    return F.expr(f"{first_arrival_sql} - INTERVAL 1 HOUR").alias("processed_at")


def find_bills_to_close(raw_bills: DataFrame, as_of: date) -> DataFrame:
    """Return the bills to close, each with the ``matched_queue`` that its account has reached.

    Pending and rejected bills are closed if their account was accepted. Otherwise, a pending bill is closed
    if its account has a rejection whose reason equals the bill's hold reason.
    """
    account_status = (
        raw_bills.filter("queue IN ('accepted', 'rejected')")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.expr("any(queue = 'accepted')").alias("is_accepted"),
            F.expr("min(created_at) FILTER (WHERE queue = 'accepted')").alias(
                "accepted_at"
            ),
            F.expr("min(created_at) FILTER (WHERE queue = 'rejected')").alias(
                "rejected_at"
            ),
        )
    )
    rejections = (
        with_document(
            raw_bills.filter("queue = 'rejected'"), ["holding_info", "reject_info"]
        )
        .selectExpr(
            *ACCOUNT_KEY,
            "coalesce(doc.holding_info, doc.reject_info) AS holding_info",
            "true AS same_reason",
        )
        .distinct()
    )
    candidates = lookup_join(
        raw_bills.filter(can_close(as_of)), account_status, ACCOUNT_KEY, "inner"
    )
    return (
        lookup_join(candidates, rejections, [*ACCOUNT_KEY, "holding_info"])
        .filter("is_accepted OR queue = 'pending' AND same_reason")
        .select(
            *BILL_KEY,
            *ACCOUNT_KEY,
            F.expr("if(is_accepted, 'accepted', 'rejected')").alias("matched_queue"),
            derive_processed_at("if(is_accepted, accepted_at, rejected_at)"),
        )
    )


def mark_processed(
    raw_bills: DataFrame, closed_bills: DataFrame, as_of: date
) -> DataFrame:
    """Return ``raw_bills`` with the closed bills marked as processed."""
    updates = closed_bills.selectExpr(
        *BILL_KEY, "true AS is_closed", "processed_at AS closed_at"
    )
    joined = left_lookup_join(
        raw_bills, stage_and_measure(updates), BILL_KEY, scope=can_close(as_of)
    )
    assignments = {"processed": F.lit(True), "processed_at": F.col("closed_at")}
    return update_where(joined, F.col("is_closed"), assignments).selectExpr(
        *raw_bills.columns
    )


def run_reconciliation(warehouse: Warehouse, run_date: date) -> Result:
    """Close the bills whose account has moved to another queue, and export a dated change list per queue."""
    transitions = [
        ("pending", "accepted"),
        ("pending", "rejected"),
        ("rejected", "accepted"),
    ]
    counters = {
        f"{queue}_{matched_queue}": F.expr(
            f"count_if(queue = '{queue}' AND matched_queue = '{matched_queue}')"
        )
        for queue, matched_queue in transitions
    }
    raw_bills = warehouse.table("raw_bills")
    closed = stage_with_counters(find_bills_to_close(raw_bills, run_date), counters)
    warehouse.export(
        f"queue_changes/{run_date}", csv_writer(closed.rows, folders=["queue"])
    )
    warehouse.publish("raw_bills", mark_processed(raw_bills, closed.rows, run_date))
    return closed
