"""Clean claims before submission.

Carriers reject claims whose accident date is after the treatment date. A loss date up to a week late is
treated as a data entry error and clamped to the first service date; anything later is flagged for manual
review. In both cases the claim is withheld and the change to the claims table is logged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.claims.changes import explode_changes, log_changes
from claimflow.claims.files import claim_lines, export_lines, is_claim_line, stage_lines
from claimflow.claims.status import ERROR
from claimflow.functions.documents import first_service_date, build_patch
from claimflow.functions.text import remove_characters, digits_only, strip
from claimflow.functions.values import read_date, read_key
from claimflow.operators.documents import compute_once, doc, with_document
from claimflow.operators.joins import lookup_join
from claimflow.sources.parallelism import run_concurrently, repartition_if_small
from claimflow.sources.scratch import Result
from claimflow.sources.text_files import LINE_ORDER
from claimflow.sources.warehouse import Warehouse

GRACE_DAYS = 7
LATE_LOSS_NOTE = "accident date is much later than service date"

# Document keys that cleaning may modify in the outgoing claim.
CLEANED_KEYS = ["send_fax_number", "dx_code_desc", "pay_to_zip", "facility_zip"]


def _with_zip9(df: DataFrame, zip9: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>_zip9``, the nine-digit ZIP for an exact address match, or null if there is none."""
    address_exprs = {
        "zip": "left(code, 5)",
        "addr1": "info",
        "city": "city",
        "state": "state",
    }
    join_keys = [f"address_{part}" for part in address_exprs]
    known_addresses = zip9.selectExpr(
        "code", *(f"{expr} AS address_{part}" for part, expr in address_exprs.items())
    )
    zip9_lookup = known_addresses.groupBy(*join_keys).agg(
        F.min("code").alias(f"{prefix}_zip9")
    )
    with_address = df.selectExpr(
        "*", *(f"doc.{prefix}_{part} AS address_{part}" for part in address_exprs)
    )
    return lookup_join(with_address, zip9_lookup, join_keys).drop(*join_keys)


def _clean_value(key: Column, value: Column) -> Column:
    return (
        F.when(key == "send_fax_number", digits_only(value))
        .when(key == "dx_code_desc", strip(F.upper(value)))
        .when(key == "pay_to_zip", F.coalesce("pay_to_zip9", value))
        .when(key == "facility_zip", F.coalesce("facility_zip9", value))
        .otherwise(value)
    )


def clean_documents(df: DataFrame, json_text: Column, zip9: DataFrame) -> DataFrame:
    """Parse and clean each row's JSON document.

    Adds the cleaned ``doc``, ``gap_days`` (first service date to loss date), ``outcome`` (pass, clamp,
    error or invalid), ``reason`` for invalid rows, ``zips_expanded`` and the claims table change maps.
    """
    decoded = with_document(df, text=remove_characters(json_text, "'"))
    service_date = first_service_date(F.col("doc"))
    with_gap = compute_once(
        decoded,
        "gap_days",
        F.datediff(read_date(doc("vx_date_of_loss")), read_date(service_date)),
    )
    classified = _with_zip9(
        _with_zip9(with_gap, zip9, "pay_to"), zip9, "facility"
    ).selectExpr(
        "*",
        f"CASE WHEN gap_days <= 0 THEN 'pass' WHEN gap_days <= {GRACE_DAYS} THEN 'clamp'"
        " WHEN gap_days IS NOT NULL THEN 'error' ELSE 'invalid' END AS outcome",
        "CASE WHEN doc IS NULL THEN 'broken JSON'"
        " WHEN gap_days IS NULL THEN 'unreadable loss or service date' END AS reason",
        "int(pay_to_zip9 IS NOT NULL) + int(facility_zip9 IS NOT NULL) AS zips_expanded",
    )
    outcome = F.col("outcome")
    cleaned = classified.withColumns(
        {
            "doc": F.transform_values("doc", _clean_value),
            "column_changes": build_patch(
                {"status": ERROR, "note": LATE_LOSS_NOTE}, only_if=outcome == "error"
            ),
            "document_changes": F.map_concat(
                build_patch(
                    {"pay_to_zip": F.col("pay_to_zip9")},
                    only_if=F.isnotnull("pay_to_zip9"),
                ),
                build_patch(
                    {"facility_zip": F.col("facility_zip9")},
                    only_if=F.isnotnull("facility_zip9"),
                ),
                build_patch(
                    {"vx_date_of_loss": service_date}, only_if=outcome == "clamp"
                ),
            ),
        }
    )
    return cleaned.drop("pay_to_zip9", "facility_zip9")


def clean_lines(lines: DataFrame, zip9: DataFrame) -> DataFrame:
    """Apply ``clean_documents`` to the claim lines of JSON Lines files."""
    return clean_documents(claim_lines(lines), F.col("line"), zip9)


def outcome_counters() -> dict[str, Column]:
    """Return aggregate expressions that count claims by outcome and total the expanded ZIPs."""
    outcomes = {
        "passed": "pass",
        "clamped": "clamp",
        "errors": "error",
        "invalid": "invalid",
    }
    counters = {
        name: F.expr(f"count_if(outcome = '{outcome}')")
        for name, outcome in outcomes.items()
    }
    return counters | {"zips_expanded": F.expr("coalesce(sum(zips_expanded), 0)")}


def count_outcomes_by_file(lines: DataFrame, zip9: DataFrame) -> DataFrame:
    """Count lines per file. Every line is either skipped or assigned one of the four outcomes."""
    is_claim = is_claim_line()
    cleaned = clean_documents(
        repartition_if_small(lines, LINE_ORDER), F.when(is_claim, F.col("line")), zip9
    )
    counters = {
        "total_lines": F.count("*"),
        "skipped": F.count_if(F.isnull("outcome")),
        **outcome_counters(),
    }
    return (
        cleaned.withColumn("outcome", F.when(is_claim, F.col("outcome")))
        .groupBy("file_name")
        .agg(*(counter.alias(name) for name, counter in counters.items()))
    )


def extract_line_changes(cleaned: DataFrame) -> DataFrame:
    """Extract change rows from cleaned lines, using each line's ``vx_pm_sk`` as the claim key."""
    return explode_changes(
        cleaned.withColumn("pm_sk", read_key("vx_pm_sk")).filter("pm_sk IS NOT NULL")
    )


def run_cleaning(warehouse: Warehouse, lines: DataFrame, run_date: date) -> Result:
    """Clean JSON Lines claim files: export passing claims, quarantine invalid lines and log changes."""
    columns = [
        *(f"doc.{key}" for key in ["vx_pm_sk", *CLEANED_KEYS]),
        "outcome",
        "gap_days",
        "zips_expanded",
        "column_changes",
        "document_changes",
    ]
    is_passing = F.col("outcome") == "pass"
    counters = {
        "claims_seen": F.count("*"),
        "held_back": F.count_if(~is_passing),
        **outcome_counters(),
    }
    cleaned = stage_lines(
        clean_lines(lines, warehouse.code_set("zip9")), is_passing, columns, counters
    )
    logged_count, *_ = run_concurrently(
        warehouse.spark,
        lambda: log_changes(warehouse, extract_line_changes(cleaned.rows), run_date),
        lambda: export_lines(warehouse, cleaned.rows, "clean_claims", run_date),
        lambda: warehouse.quarantine("claim_lines", cleaned.rows),
    )
    return Result(cleaned.rows, cleaned.counts | {"changes_logged": logged_count})
