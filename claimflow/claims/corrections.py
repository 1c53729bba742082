"""Apply free-text notes that correct the insured's last name or address on outgoing claims.

    5000740 | MALENTOV JR (changed to MALENTOV)
    I5001600|no zip (to add zip 76181, to change city to Orbekton)

Name corrections are applied directly to the outgoing claim. A claim with a bad address is withheld
instead, and the correction is logged for the claims table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.claims.changes import log_changes
from claimflow.claims.files import claim_lines, export_lines, stage_lines
from claimflow.functions.documents import merge, build_patch
from claimflow.functions.text import empty_to_null, extract_or_null, strip
from claimflow.operators.documents import doc, with_document
from claimflow.operators.joins import broadcast_if_small, lookup_join
from claimflow.operators.sequences import last_per_key
from claimflow.operators.updates import update_where
from claimflow.sources.parallelism import run_concurrently
from claimflow.sources.scratch import Result
from claimflow.sources.text_files import LINE_ORDER
from claimflow.sources.warehouse import Warehouse

LAST_NAME_KEY = "vx_carrier_insured_last_name"

# Maps each address correction field to the document key it sets.
ADDRESS_KEYS = {
    "zip": "vx_carrier_insured_zip",
    "addr1": "vx_carrier_insured_address_1",
    "city": "vx_carrier_insured_city",
    "state": "vx_carrier_insured_state",
}


def get_latest_name_corrections(notes: DataFrame) -> DataFrame:
    """Return the latest valid name correction per claim, ignoring remarks with ``[`` such as ``[unclear]``."""
    parsed = notes.select(
        extract_or_null("line", r"\A(\d{7,18})\s\|\s").cast("bigint").alias("pm_sk"),
        extract_or_null("line", r"(?s)changed to\s(.*)\)").alias("new_name"),
        *LINE_ORDER,
    )
    valid_notes = parsed.filter("pm_sk IS NOT NULL AND NOT contains(new_name, '[')")
    return last_per_key(valid_notes, ["pm_sk"], LINE_ORDER).select(*parsed.columns)


def _extract_after_marker(marker: str) -> Column:
    return extract_or_null("line", rf"{marker} ([^,)]*)[,)]")


def parse_address_notes(notes: DataFrame) -> DataFrame:
    """Parse address notes into one row each. Notes without a ZIP are invalid and get a ``reason``."""
    optional_fields = {
        field: empty_to_null(
            strip(
                F.regexp_replace(
                    _extract_after_marker(f"to change {field}"), r"\Ato ", ""
                )
            )
        )
        for field in ("addr1", "city", "state")
    }
    pm_sk = extract_or_null("line", r"\AI(\d{7,18})\|").cast("bigint")
    return (
        notes.withColumns(
            {
                "pm_sk": pm_sk,
                "zip": _extract_after_marker("to add zip"),
                **optional_fields,
            }
        )
        .filter("pm_sk IS NOT NULL")
        .withColumn("reason", F.when(F.isnull("zip"), "no ZIP"))
    )


def get_latest_address_corrections(parsed_notes: DataFrame) -> DataFrame:
    """Return the latest valid address note per claim. Fields are not merged across notes."""
    valid_notes = parsed_notes.filter("reason IS NULL").select(
        "pm_sk", *LINE_ORDER, *ADDRESS_KEYS
    )
    return last_per_key(valid_notes, ["pm_sk"], LINE_ORDER).drop(*LINE_ORDER)


def load_address_corrections(warehouse: Warehouse, notes: DataFrame) -> DataFrame:
    """Parse note files, quarantine invalid notes and return the latest address correction per claim."""
    parsed = parse_address_notes(notes)
    warehouse.quarantine("address_notes", parsed)
    return get_latest_address_corrections(parsed)


def build_address_changes(addresses: DataFrame, withheld_count: int) -> DataFrame:
    """Convert all address corrections to document changes. Returns no rows if the run withheld no claims."""
    corrections = addresses.filter(F.lit(withheld_count > 0)).withColumnsRenamed(
        ADDRESS_KEYS
    )
    changes = corrections.unpivot(
        "pm_sk", list(ADDRESS_KEYS.values()), "field", "value"
    )
    return changes.filter("value IS NOT NULL").withColumn("target", F.lit("document"))


def apply_corrections(
    claims: DataFrame, names: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Apply name corrections to ``doc``, and add ``decision`` (kept, withheld or invalid) and ``renamed``."""
    corrections = (
        names.select("pm_sk", "new_name")
        .join(addresses.selectExpr("pm_sk", "true AS is_withheld"), "pm_sk", "full")
        .selectExpr("string(pm_sk) AS vx_pm_sk", "new_name", "is_withheld")
    )
    keyed_claims = claims.withColumn("vx_pm_sk", doc("vx_pm_sk"))
    classified = lookup_join(
        keyed_claims, broadcast_if_small(corrections), ["vx_pm_sk"]
    ).selectExpr(
        "*",
        "CASE WHEN vx_pm_sk IS NULL THEN 'invalid' WHEN is_withheld THEN 'withheld' ELSE 'kept' END AS decision",
        f"new_name IS NOT NULL AND new_name IS DISTINCT FROM doc.{LAST_NAME_KEY} AS renamed",
    )
    corrected_doc = merge("doc", build_patch({LAST_NAME_KEY: F.col("new_name")}))
    return update_where(classified, F.col("renamed"), {"doc": corrected_doc}).drop(
        "new_name", "is_withheld"
    )


def run_corrections(
    warehouse: Warehouse, lines: DataFrame, notes: DataFrame, run_date: date
) -> Result:
    """Apply correction notes to JSON Lines claim files: export kept claims and log address changes."""
    addresses = load_address_corrections(warehouse, notes)
    claims = with_document(claim_lines(lines), text="line")
    corrected = apply_corrections(
        claims, get_latest_name_corrections(notes), addresses
    ).selectExpr(
        "*",
        "CASE WHEN doc IS NULL THEN 'broken JSON' WHEN vx_pm_sk IS NULL THEN 'no claim key' END AS reason",
        f"if(vx_pm_sk IS NULL, NULL, doc.{LAST_NAME_KEY}) AS last_name",
    )
    decision = F.col("decision")
    counters = {
        name: F.count_if(decision == name) for name in ("kept", "withheld", "invalid")
    }
    columns = ["vx_pm_sk", "decision", "last_name", "renamed"]
    staged = stage_lines(
        corrected,
        decision == "kept",
        columns,
        counters | {"renamed": F.count_if("renamed")},
    )
    logged_count, *_ = run_concurrently(
        warehouse.spark,
        lambda: log_changes(
            warehouse,
            build_address_changes(addresses, staged.counts["withheld"]),
            run_date,
        ),
        lambda: export_lines(warehouse, staged.rows, "corrected_claims", run_date),
        lambda: warehouse.quarantine("claim_lines", staged.rows),
    )
    return Result(staged.rows, staged.counts | {"changes_logged": logged_count})
