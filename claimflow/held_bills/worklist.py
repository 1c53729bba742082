"""Build the worklist of held bills eligible for repair, and the reports derived from it."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import age_in_days, is_recent
from claimflow.functions.text import (
    format_template,
    contains_ignoring_case,
    digits_only,
    list_items,
)
from claimflow.functions.values import MONEY_TYPE, read_amount
from claimflow.operators.documents import compute_once, doc, with_document
from claimflow.operators.joins import lookup_join, anti_join
from claimflow.sources.schemas import ACCOUNT_KEY
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse

WORK_TABLE = "held_bills"
LOOKBACK_DAYS = 30

# Notes with this marker are system-generated and do not explain the hold.
AUTO_HOLD_NOTE = "autohold"


@dataclass(frozen=True)
class ForeignAddressRules:
    """Rules for unbillable patient addresses. Streets match as case-insensitive substrings, other fields exactly."""

    states: tuple[str, ...] = ("PR",)
    cities: tuple[str, ...] = ("PORTO VELMAR", "SAN ORVEL")
    streets: tuple[str, ...] = ("calle lumera",)


DEFAULT_FOREIGN_ADDRESS_RULES = ForeignAddressRules()


def is_open(as_of: date) -> Column:
    """Check whether an incoming bill is unprocessed and within the lookback window."""
    return ~F.col("processed") & is_recent("created_at", LOOKBACK_DAYS, as_of)


def build_worklist(
    raw_bills: DataFrame,
    as_of: date,
    foreign_rules: ForeignAddressRules = DEFAULT_FOREIGN_ADDRESS_RULES,
) -> DataFrame:
    """Return open pending bills with a complete domestic address whose account was neither accepted nor rejected."""
    pending = with_document(
        raw_bills.filter("queue = 'pending'").filter(is_open(as_of)),
        ["patient_zip", "patient_state", "patient_city", "patient_addr1"],
    )
    eligible = pending.filter(
        F.length(digits_only(doc("patient_zip"))).isin(5, 9)
        & ~doc("patient_state").isin(*foreign_rules.states)
        & ~doc("patient_city").isin(*foreign_rules.cities)
        & ~contains_ignoring_case(doc("patient_addr1"), *foreign_rules.streets)
        & F.expr(
            "concat(doc.patient_addr1, doc.patient_city, doc.patient_state) IS NOT NULL"
        )
    )
    notes = F.when(
        ~contains_ignoring_case("notes", AUTO_HOLD_NOTE), F.col("notes")
    ).alias("notes")
    return anti_join(
        eligible, raw_bills.filter("queue IN ('accepted', 'rejected')"), ACCOUNT_KEY
    ).select(
        "id",
        *ACCOUNT_KEY,
        "gross_charges",
        notes,
        "is_exception_corrected",
        "created_at",
        "content",
    )


def load_worklist_with_customer_names(
    warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Build the worklist from the warehouse and add each bill's customer name."""
    bills = build_worklist(warehouse.table("raw_bills"), run_date)
    joined = lookup_join(
        bills, warehouse.table("customers").select("cust_id", "cust_name"), ["cust_id"]
    )
    return joined.selectExpr(
        "id", "cust_id", "cust_name", "* EXCEPT (id, cust_id, cust_name)"
    )


def run_worklist(warehouse: Warehouse, run_date: date) -> Result:
    """Overwrite the work table with the held bills eligible for repair."""
    return warehouse.publish(
        WORK_TABLE,
        load_worklist_with_customer_names(warehouse, run_date),
        {"bills": F.count("*")},
    )


def has_hold_reason(phrase: str) -> Column:
    """Check whether ``holding_info`` in the bill's document contains the phrase."""
    return doc("holding_info").contains(phrase)


def hold_reason() -> Column:
    """Return a staged bill's hold reason. Some documents store it under the misspelled key ``hodling_info``."""
    return F.expr(
        "coalesce(nullif(notes, ''), nullif(doc.holding_info, ''), doc.reject_info, doc.hodling_info)"
    )


def _format_address(prefix: str) -> Column:
    columns = (
        f"doc.{prefix}_{field}" for field in ("addr1", "addr2", "city", "state", "zip")
    )
    return format_template("{}, {}, {}, {} {}", *columns).alias(f"{prefix}_addr")


def build_review_report(bills: DataFrame, as_of: date) -> DataFrame:
    """Return the staged bills with hold reason, addresses, amount and age, newest first."""
    total = F.coalesce(
        "gross_charges", F.round(read_amount(doc("total_charges"))).cast(MONEY_TYPE)
    )
    report = with_document(bills).select(
        "id",
        F.to_date("created_at").alias("created_date"),
        "doc.claim_type",
        *ACCOUNT_KEY,
        total.alias("total_charges"),
        hold_reason().alias("hold_reason"),
        "doc.billing_provider_taxid",
        _format_address("patient"),
        "doc.facility",
        "doc.facility_npi",
        _format_address("facility"),
        "doc.holding_flag",
        "doc.reject_flag",
        age_in_days("created_at", as_of).alias("aging"),
    )
    return report.orderBy(
        F.desc("created_date"), *map(F.asc_nulls_last, ACCOUNT_KEY), "id"
    )


def count_issues(raw_bills: DataFrame) -> DataFrame:
    """Count held bills per customer and issue, and how many would be released by fixing that issue alone.

    Numbers in the issue text are replaced with ``#``, so messages that differ only in amounts are grouped together.
    """
    pending = compute_once(
        raw_bills.filter("queue = 'pending' AND NOT processed"),
        "items",
        list_items("holding_info"),
    )
    issues = F.array_distinct(
        F.transform(
            "items", lambda item: F.regexp_replace(F.lower(item), r"\d[\d.]*", "#")
        )
    )
    return (
        pending.withColumn("issue", F.explode(issues))
        .groupBy("cust_id", "issue")
        .agg(
            F.count("*").alias("bills"),
            F.expr("count_if(size(items) = 1)").alias("sole_issue_bills"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )
