"""Repairing held bills: facility name, city and state, total charges and ZIP.

Every repair examines the bill's original document and adds its outcome as columns. The changes are then
written into the document together, so the repairs don't depend on one another's order.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import is_true
from claimflow.functions.documents import encode, merge, build_patch, sum_line_charges
from claimflow.functions.text import digits_only, list_items
from claimflow.functions.values import read_amount
from claimflow.held_bills.facilities import build_crosswalk, with_facility_repair
from claimflow.held_bills.worklist import (
    WORK_TABLE,
    has_hold_reason,
    load_worklist_with_customer_names,
    build_worklist,
)
from claimflow.operators.documents import compute_once, doc, with_document
from claimflow.operators.joins import lookup_join
from claimflow.sources.parallelism import run_concurrently
from claimflow.sources.scratch import Result, stage
from claimflow.sources.warehouse import Warehouse

CROSSWALK_TABLE = "facility_crosswalk"

# The city and state of diplomatic mail, which are valid even though no ZIP lookup table includes them.
DIPLOMATIC_POST = ("DPO", "AE")

# Maximum difference between total and line sum, as a fraction of the line sum, that is corrected rather than rejected.
CHARGE_TOLERANCE = 1

# Document keys needed by the summary, failure and crosswalk outputs.
_REPORT_KEYS = [
    "facility",
    "facility_npi",
    "holding_flag",
    "holding_info",
    "hodling_info",
    "reject_info",
]

# Summary metrics, each with the SQL predicate that selects the repaired bills to count.
_FIX_COUNT_CONDITIONS = {
    "facility_fixes": "facility_outcome = 'fixed'",
    "city_fixes": "city_outcome = 'fixed'",
    "charge_fixes": "charge_outcome = 'fixed'",
    "city_failures": "city_outcome = 'failed'",
    "rejections": "charge_outcome = 'rejected'",
}


def with_city_repair(bills: DataFrame, zips: DataFrame) -> DataFrame:
    """Add ``city_outcome`` (fixed, allowed or failed), ``new_city`` and ``new_state`` from the patient's ZIP."""
    zip_lookup = zips.selectExpr(
        "code AS zip5", "city AS zip_city", "state AS zip_state"
    ).dropna()
    joined = lookup_join(
        bills.withColumn("zip5", digits_only(doc("patient_zip")).substr(1, 5)),
        zip_lookup,
        ["zip5"],
    )
    dpo_city, dpo_state = DIPLOMATIC_POST
    outcome = F.when(
        (doc("patient_city") == dpo_city) & (doc("patient_state") == dpo_state),
        "allowed",
    ).otherwise(F.expr("if(zip_city IS NULL, 'failed', 'fixed')"))
    is_held = has_hold_reason("city name") | has_hold_reason("state")
    return joined.withColumn("city_outcome", F.when(is_held, outcome)).selectExpr(
        *bills.columns,
        "city_outcome",
        "if(city_outcome = 'fixed', zip_city, doc.patient_city) AS new_city",
        "if(city_outcome = 'fixed', zip_state, doc.patient_state) AS new_state",
    )


def with_charge_repair(bills: DataFrame) -> DataFrame:
    """Add ``charge_outcome`` (fixed, rejected or invalid) and the underlying amounts to bills with a mismatched total."""
    is_held = has_hold_reason("<>") & has_hold_reason("sum of charges")
    with_line_sum = compute_once(
        bills, "line_sum", F.when(is_held, sum_line_charges("doc"))
    )
    # Avoid division to keep the comparison exact. A negative sum gives a negative ratio, so it is always within tolerance.
    outcome = F.expr(
        "CASE WHEN old_total IS NULL OR line_sum IS NULL THEN 'invalid'"
        " WHEN line_sum = 0 THEN 'rejected'"
        f" WHEN line_sum < 0 OR abs(old_total - line_sum) <= {CHARGE_TOLERANCE} * line_sum THEN 'fixed'"
        " ELSE 'rejected' END"
    )
    return (
        with_line_sum.withColumn("old_total", read_amount(doc("total_charges")))
        .withColumn("charge_outcome", F.when(is_held, outcome))
        .withColumn(
            "new_total", F.expr("if(charge_outcome = 'fixed', string(line_sum), NULL)")
        )
    )


def apply_repairs(bills: DataFrame) -> DataFrame:
    """Apply the outcomes of the three repairs to ``content``, truncate the ZIP, and count the ``fixes``.

    A bill is released only if it had a single issue. Bills with multiple issues stay on hold for manual review,
    even if all were repaired.
    """
    facility_fixed, city_fixed, charge_fixed = (
        is_true(F.col(f"{repair_type}_outcome") == "fixed")
        for repair_type in ("facility", "city", "charge")
    )
    fix_count = (
        facility_fixed.cast("int") + city_fixed.cast("int") + charge_fixed.cast("int")
    )
    is_rejected = is_true(F.col("charge_outcome") == "rejected")
    flags = {
        "reject_flag": F.when(is_rejected, "Y").otherwise("N"),
        "holding_flag": F.when(
            F.size(list_items(doc("holding_info"))) == 1, "N"
        ).otherwise("Y"),
    }
    repaired_doc = merge(
        "doc",
        build_patch({"facility": F.col("resolved_name")}, only_if=facility_fixed),
        build_patch(
            {"patient_city": F.col("new_city"), "patient_state": F.col("new_state")},
            only_if=city_fixed,
        ),
        build_patch(
            {"total_charges": F.col("new_total"), "balance": F.col("new_total")},
            only_if=charge_fixed,
        ),
        build_patch(
            {"reject_info": doc("holding_info"), "holding_info": ""},
            only_if=is_rejected,
        ),
        build_patch(flags, only_if=(fix_count > 0) | is_rejected),
        build_patch({"patient_zip": doc("patient_zip").substr(1, 5)}),
    )
    return compute_once(bills, "repaired", repaired_doc).withColumns(
        {"content": encode("repaired"), "fixes": fix_count}
    )


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """Count bills, accounts and each type of fix, grouped by the holding flag after the repairs."""
    return repaired.groupBy(F.col("repaired.holding_flag").alias("holding_flag")).agg(
        F.count("*").alias("bills"),
        F.count_distinct("pat_acct").alias("accounts"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _FIX_COUNT_CONDITIONS.items()
        ),
    )


def get_failed_repairs(bills: DataFrame) -> DataFrame:
    """Return one row per bill and failed repair, with the failure reason."""
    return bills.selectExpr(
        "id",
        "cust_id",
        "pat_acct",
        """stack(3,
            'facility', CASE WHEN facility_outcome = 'failed' THEN
                if(doc.facility IS NULL, 'no incoming name', 'no registered name') END,
            'city', CASE WHEN city_outcome = 'failed' THEN 'unknown ZIP' END,
            'charges', CASE WHEN charge_outcome = 'rejected' THEN 'total too far from the line sum'
                WHEN charge_outcome = 'invalid' THEN
                    if(old_total IS NULL, 'unreadable total', 'unreadable line charge') END
        ) AS (repair, reason)""",
    ).filter("reason IS NOT NULL")


def resolve_facilities(warehouse: Warehouse, bills: DataFrame) -> DataFrame:
    """Decode staged bills and check their facility names against the warehouse's registry."""
    registry = warehouse.code_set("npi")
    overrides = warehouse.code_set("facility_override")
    return with_facility_repair(with_document(stage(bills)), registry, overrides)


def repair(warehouse: Warehouse, bills: DataFrame) -> DataFrame:
    """Apply all repairs to staged bills, returning the original ``doc``, the ``repaired`` one, and every outcome."""
    with_outcomes = with_city_repair(
        resolve_facilities(warehouse, bills), warehouse.code_set("zip")
    )
    return apply_repairs(with_charge_repair(with_outcomes))


def run_crosswalk(warehouse: Warehouse, run_date: date) -> Result:
    """Replace the table that maps incoming facility names and NPIs to resolved names."""
    resolved = stage(
        resolve_facilities(
            warehouse, build_worklist(warehouse.table("raw_bills"), run_date)
        )
    )
    return warehouse.publish(
        CROSSWALK_TABLE, build_crosswalk(resolved), {"entries": F.count("*")}
    )


def run_repairs(warehouse: Warehouse, run_date: date) -> Result:
    """Stage and repair the held bills, then publish the work, crosswalk, failure and summary tables."""
    bills = load_worklist_with_customer_names(warehouse, run_date)
    pruned_docs = {
        name: F.map_filter(name, lambda key, _: key.isin(_REPORT_KEYS))
        for name in ("doc", "repaired")
    }
    repaired = stage(repair(warehouse, bills).withColumns(pruned_docs))
    totals = {
        name: F.expr(f"coalesce(sum({name}), 0)")
        for name in ("bills", *_FIX_COUNT_CONDITIONS)
    }
    work_table, summary, failures, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(WORK_TABLE, repaired.select(*bills.columns, "fixes")),
        lambda: warehouse.publish(
            "repair_summary", summarize_repairs(repaired), totals
        ),
        lambda: warehouse.publish(
            "repair_failures",
            get_failed_repairs(repaired),
            {"failed_repairs": F.count("*")},
        ),
        lambda: warehouse.publish(CROSSWALK_TABLE, build_crosswalk(repaired)),
    )
    return Result(work_table.rows, summary.counts | failures.counts)
