"""Build the outgoing claims file by applying cleaning and then manual corrections, decoding each claim once."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.claims import cleaning, corrections
from claimflow.claims.changes import log_changes
from claimflow.claims.files import export_lines, stage_lines
from claimflow.sources.parallelism import run_concurrently
from claimflow.sources.scratch import Result
from claimflow.sources.text_files import LINE_ORDER
from claimflow.sources.warehouse import Warehouse


def clean_and_correct(
    lines: DataFrame, zip9: DataFrame, names: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return all claim lines after cleaning and corrections, with ``stage`` and ``reason`` set on dropped lines."""
    corrected = corrections.apply_corrections(
        cleaning.clean_lines(lines, zip9), names, addresses
    )
    drop_stage = "CASE WHEN outcome <> 'pass' THEN 'cleaning' WHEN decision <> 'kept' THEN 'correction' END"
    drop_reason = (
        "CASE WHEN outcome = 'invalid' THEN reason"
        " WHEN outcome = 'clamp' THEN 'loss date is shortly after the first service'"
        " WHEN outcome = 'error' THEN 'loss date is long after the first service'"
        " WHEN decision = 'invalid' THEN 'no claim key'"
        " WHEN decision = 'withheld' THEN 'address is to be corrected' END"
    )
    return corrected.withColumns(
        {"stage": F.expr(drop_stage), "reason": F.expr(drop_reason)}
    )


def dropped_claims(processed: DataFrame) -> DataFrame:
    """Return the dropped lines, each with the stage that rejected it and the reason."""
    return processed.filter("stage IS NOT NULL").select(
        *LINE_ORDER, "vx_pm_sk", "stage", "reason", "line"
    )


def run_outgoing_claims(
    warehouse: Warehouse, lines: DataFrame, notes: DataFrame, run_date: date
) -> Result:
    """Clean and correct claim files, then export outgoing claims, publish dropped claims and log all changes."""
    addresses = corrections.load_address_corrections(warehouse, notes)
    processed = clean_and_correct(
        lines,
        warehouse.code_set("zip9"),
        corrections.get_latest_name_corrections(notes),
        addresses,
    )
    columns = [
        "vx_pm_sk",
        F.col(f"doc.{corrections.LAST_NAME_KEY}").alias("last_name"),
        *(f"doc.{key}" for key in cleaning.CLEANED_KEYS),
        "stage",
        "decision",
        "column_changes",
        "document_changes",
    ]
    is_outgoing = F.isnull("stage")
    counters = {
        "claims_seen": F.count("*"),
        "dropped": F.count("stage"),
        "withheld": F.expr("count_if(stage = 'correction' AND decision = 'withheld')"),
    }
    staged = stage_lines(processed, is_outgoing, columns, counters)
    changes = cleaning.extract_line_changes(staged.rows).unionByName(
        corrections.build_address_changes(addresses, staged.counts["withheld"])
    )
    logged_count, *_ = run_concurrently(
        warehouse.spark,
        lambda: log_changes(warehouse, changes, run_date),
        lambda: export_lines(warehouse, staged.rows, "outgoing_claims", run_date),
        lambda: warehouse.publish(
            f"dropped_claims/{run_date}", dropped_claims(staged.rows)
        ),
    )
    return Result(
        staged.rows.filter(is_outgoing),
        staged.counts | {"changes_logged": logged_count},
    )
