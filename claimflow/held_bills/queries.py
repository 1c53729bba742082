"""Named queries for incoming bills on hold."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimflow.defaults import RUN_DATE
from claimflow.held_bills import addresses, facilities, queues, repair, worklist
from claimflow.operators.documents import select_document_columns, with_document
from claimflow.sources.schemas import SCHEMAS
from claimflow.sources.warehouse import Warehouse

_REPAIRED_KEYS = [
    "facility",
    "patient_city",
    "patient_state",
    "patient_zip",
    "total_charges",
    "balance",
    "holding_flag",
    "reject_flag",
    "holding_info",
    "reject_info",
]


def _load_worklist(warehouse: Warehouse, run_date: date) -> DataFrame:
    return worklist.build_worklist(warehouse.table("raw_bills"), run_date)


def pending_worklist(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return recent held bills that are neither accepted nor rejected and have a usable domestic address."""
    return worklist.run_worklist(Warehouse(spark, data_dir), run_date).rows.drop(
        "content"
    )


def pending_review(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the staged bills with hold reason, one-line addresses, amount and age, newest first."""
    return worklist.build_review_report(
        _load_worklist(Warehouse(spark, data_dir), run_date), run_date
    )


def hold_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held bills per customer and issue, and how many would be released by fixing that issue alone."""
    return worklist.count_issues(Warehouse(spark, data_dir).table("raw_bills"))


def clean_registry_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each registered provider's legal and other name to a base name for matching."""
    return facilities.extract_base_names(Warehouse(spark, data_dir).code_set("npi"))


def resolve_facility_names(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """The proper facility name for each bill held over it, from an override or the registry."""
    warehouse = Warehouse(spark, data_dir)
    with_outcomes = repair.resolve_facilities(
        warehouse, _load_worklist(warehouse, run_date)
    )
    return with_outcomes.filter(worklist.has_hold_reason("facility name")).selectExpr(
        "id",
        "doc.facility AS incoming_name",
        "resolved_name",
        "facility_outcome AS outcome",
    )


def facility_crosswalk(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """The table that maps incoming facility names and NPIs to their resolved names."""
    return repair.run_crosswalk(Warehouse(spark, data_dir), run_date).rows


def repair_city_state(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Look up the patient's city and state by ZIP code for each bill held for a city or state issue."""
    warehouse = Warehouse(spark, data_dir)
    with_outcomes = repair.with_city_repair(
        with_document(_load_worklist(warehouse, run_date)), warehouse.code_set("zip")
    )
    return with_outcomes.filter("city_outcome IS NOT NULL").selectExpr(
        "id",
        "doc.patient_city AS old_city",
        "doc.patient_state AS old_state",
        "new_city",
        "new_state",
        "city_outcome AS outcome",
    )


def reconcile_charges(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """For each bill held for a mismatched total, report whether the line sum replaces it or the bill is rejected."""
    with_outcomes = repair.with_charge_repair(
        with_document(_load_worklist(Warehouse(spark, data_dir), run_date))
    )
    return with_outcomes.filter("charge_outcome IS NOT NULL").selectExpr(
        "id", "old_total", "line_sum", "charge_outcome AS outcome", "new_total"
    )


def repair_held_bills(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply all repairs to the staged bills and release the repaired bills that had a single issue."""
    repaired = repair.run_repairs(Warehouse(spark, data_dir), run_date).rows
    return select_document_columns(repaired, ["id", "fixes"], _REPAIRED_KEYS)


def repair_summary(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the bills and accounts released or still held after the repairs, and the fixes of each type."""
    warehouse = Warehouse(spark, data_dir)
    return repair.summarize_repairs(
        repair.repair(warehouse, _load_worklist(warehouse, run_date))
    )


def failed_repairs(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the failed repairs and their reasons for manual review."""
    warehouse = Warehouse(spark, data_dir)
    return repair.get_failed_repairs(
        repair.repair(warehouse, _load_worklist(warehouse, run_date))
    )


def reconcile_queues(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Close and return the pending and rejected bills whose account has moved to another queue."""
    return queues.run_reconciliation(Warehouse(spark, data_dir), run_date).rows


def validate_street_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the addresses on held bills, validate them against reference data and correct wrong ZIPs."""
    warehouse = Warehouse(spark, data_dir)
    zips = warehouse.code_set("zip")
    streets = warehouse.code_set("zip9")
    directory = warehouse.table_or_empty(
        "postal_addresses", SCHEMAS["postal_addresses"]
    )
    return addresses.validate_addresses(
        warehouse.table("raw_bills"), zips, streets, directory
    )
