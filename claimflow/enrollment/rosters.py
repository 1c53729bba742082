"""Provider rosters: text files in one of three layouts, with the customer id in the file name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.enrollment.profiles import (
    ADDRESS,
    NAME,
    NPI,
    PHONE,
    TAX_ID,
    TAXONOMY,
    complete,
)
from claimflow.functions.text import (
    remove_characters,
    empty_to_null,
    extract_or_null,
    strip,
)
from claimflow.operators.documents import compute_once
from claimflow.operators.sequences import last_per_key
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.text_files import csv_fields, pipe_fields
from claimflow.sources.warehouse import Warehouse

# Punctuation to remove from each field.
PUNCTUATION_TO_REMOVE = {TAX_ID: "-", NAME: ",'-", ADDRESS: "-", PHONE: "()- "}


@dataclass(frozen=True)
class RosterLayout:
    """A roster file format: the enrollment columns its fields map to, in order, and its parsing options."""

    columns: tuple[str, ...]
    split: Callable[[], Column] = pipe_fields
    has_header: bool = False
    last_line_per_tax_id: bool = False


LAYOUTS = {
    "contacts": RosterLayout((TAX_ID, NAME, NPI, ADDRESS, PHONE)),
    "taxonomy": RosterLayout(
        (NAME, TAX_ID, NPI, TAXONOMY), split=csv_fields, has_header=True
    ),
    "names": RosterLayout((TAX_ID, NAME), last_line_per_tax_id=True),
}


def parse_roster(lines: DataFrame, layout: RosterLayout) -> DataFrame:
    """Parse each line into a cleaned provider record, taking the customer id from the file name.

    Invalid lines have a non-null ``reason``.
    """

    def clean_field(index: int, column: str) -> Column:
        text = remove_characters(
            strip(F.get("fields", index)), PUNCTUATION_TO_REMOVE.get(column, "")
        )
        return text if column in (TAX_ID, NAME) else empty_to_null(text)

    data_lines = compute_once(
        lines.filter("line_no <> 1") if layout.has_header else lines,
        "fields",
        layout.split(),
    )
    customer_id = extract_or_null("file_name", r"(\d{3})").cast("bigint")
    reason = F.when(customer_id.isNull(), "file name has no customer").when(
        F.size("fields") < len(layout.columns), "too few fields"
    )
    columns = {
        column: clean_field(index, column)
        for index, column in enumerate(layout.columns)
    }
    return data_lines.withColumns(
        {"cust_id": customer_id, **columns, "reason": reason}
    ).drop("fields")


def build_enrollment_rows(parsed: DataFrame, layout: RosterLayout) -> DataFrame:
    """Return the valid rows to append, deduplicated within each file but not across files."""
    valid = parsed.filter("reason IS NULL").select(
        "file_name", "line_no", "cust_id", *layout.columns
    )
    if layout.last_line_per_tax_id:
        return last_per_key(valid, ["file_name", TAX_ID], ["line_no"]).drop(
            "file_name", "line_no"
        )
    return valid.drop("line_no").distinct().drop("file_name")


def run_roster_load(
    warehouse: Warehouse, lines: DataFrame, layout: RosterLayout
) -> Result:
    """Append rosters to the enrollment table, and backfill their customers' missing details from claims."""
    parsed = stage_with_counters(
        parse_roster(lines, layout),
        {"lines_read": F.count("*"), "lines_rejected": F.count("reason")},
    )
    warehouse.quarantine("rosters", parsed.rows)
    new_rows = build_enrollment_rows(parsed.rows, layout).withColumn(
        "added", F.lit(True)
    )
    existing_rows = warehouse.table("enrollment").withColumn("added", F.lit(False))
    backfilled = complete(
        existing_rows.unionByName(new_rows, allowMissingColumns=True),
        warehouse.table("customers"),
        warehouse.table("pre_billing"),
        only_customers=parsed.rows.filter("reason IS NULL"),
    )
    published = warehouse.publish(
        "enrollment", backfilled, {"rows_added": F.count_if("added")}, notes=["added"]
    )
    return Result(published.rows, parsed.counts | published.counts)
