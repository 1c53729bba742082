"""The export ledger, which prevents duplicate claim exports, and its audit queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import to_local_date, timestamp
from claimflow.functions.values import read_amount, read_key, sum_money
from claimflow.operators.documents import with_document
from claimflow.operators.joins import lookup_join

LEDGER_KEY = ["pat_acct", "vx_carrier_claim_number"]

# Ledger timestamps are UTC, but export dates use the office's local time zone.
BUSINESS_TIMEZONE = "America/New_York"


def claim_ledger_keys(claims: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return ``columns`` and the ledger key (account and claim number) for each claim that has a document."""
    decoded = with_document(claims, ["vx_carrier_claim_number"]).filter(
        "doc IS NOT NULL"
    )
    return decoded.select(*columns, "pat_acct", "doc.vx_carrier_claim_number")


def build_ledger_entries(exported: DataFrame, run_time: datetime) -> DataFrame:
    """Build one ledger row per exported JSON line, so the ledger reflects what was actually exported."""
    return with_document(exported, ["cust_id", "total_charges", *LEDGER_KEY]).select(
        read_key("doc.cust_id").alias("cust_id"),
        "doc.pat_acct",
        read_amount("doc.total_charges").alias("total_charges"),
        "doc.vx_carrier_claim_number",
        timestamp(run_time).alias("created_at"),
    )


def audit_ledger(ledger: DataFrame, claims: DataFrame) -> DataFrame:
    """Find ledger keys that contain a null (so can't prevent a re-export), match no claim, or have excess entries."""
    entry_counts = ledger.groupBy(*LEDGER_KEY).agg(F.count("*").alias("entries"))
    claim_counts = (
        claim_ledger_keys(claims).groupBy(*LEDGER_KEY).agg(F.count("*").alias("claims"))
    )
    return (
        entry_counts.join(claim_counts, LEDGER_KEY, "left")
        .selectExpr(
            *LEDGER_KEY,
            "CASE WHEN pat_acct IS NULL OR vx_carrier_claim_number IS NULL THEN 'null_key'"
            " WHEN claims IS NULL THEN 'no_claim' WHEN entries > claims THEN 'repeated' END AS finding",
            "entries",
            "coalesce(claims, 0) AS claims",
        )
        .filter("finding IS NOT NULL")
    )


def recent_activity(ledger: DataFrame, customers: DataFrame, limit: int) -> DataFrame:
    """Return the latest daily counts of exported claims per customer, for customers in an export cohort."""
    daily = ledger.groupBy(F.to_date("created_at").alias("export_date"), "cust_id").agg(
        F.count("*").alias("claims")
    )
    in_cohort = daily.join(
        customers.filter("export_cohort IS NOT NULL"), "cust_id", "left_semi"
    )
    return (
        in_cohort.select(*daily.columns)
        .orderBy(F.desc_nulls_first("export_date"), "cust_id")
        .limit(limit)
    )


def totals_by_run_date(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate entries and charges by local run date and cohort, for reconciliation with the export files."""
    dated = ledger.filter("created_at IS NOT NULL").withColumn(
        "run_date", to_local_date("created_at", BUSINESS_TIMEZONE)
    )
    return (
        lookup_join(
            dated,
            customers.selectExpr("cust_id", "export_cohort AS cohort"),
            ["cust_id"],
        )
        .groupBy("run_date", "cohort")
        .agg(
            F.count("*").alias("entries"),
            sum_money("total_charges").alias("total_charges"),
        )
    )
