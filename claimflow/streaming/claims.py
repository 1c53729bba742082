"""Claim streams: clean incoming claim files and merge incoming edits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.claims.changes import (
    CHANGE_KEY,
    group_changes_by_claim,
    get_current_values,
)
from claimflow.claims.cleaning import CLEANED_KEYS, run_cleaning
from claimflow.claims.edits import load_edits, publish_changes
from claimflow.operators.joins import stage_and_measure, inner_lookup_join
from claimflow.operators.sequences import last_per_key
from claimflow.sources.schemas import LONG, STRING, layout
from claimflow.sources.scratch import Result, stage
from claimflow.sources.text_files import LINE_ORDER
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming.runner import to_numbered_lines, get_batch_time, run_stream

PASSED_TABLE = "streams/cleaning/passed"
PASSED_SCHEMA = layout(
    file_name=STRING,
    line_no=LONG,
    vx_pm_sk=STRING,
    **dict.fromkeys(CLEANED_KEYS, STRING)
)

WINNING_LINES_TABLE = "streams/edits/deciding_lines"
WINNING_LINES_SCHEMA = layout(
    pm_sk=LONG,
    target=STRING,
    field=STRING,
    value=STRING,
    file_name=STRING,
    line_no=LONG,
)


def stream_cleaning(
    warehouse: Warehouse,
    stream: DataFrame,
    run_date: date | None = None,
    interval: str | None = None,
) -> Result:
    """Clean claim files as they arrive: output valid claims, quarantine invalid lines and log changes.

    Returns all lines that have passed cleaning so far.
    """

    def process_batch(batch: DataFrame, run: str) -> None:
        cleaned = run_cleaning(
            warehouse,
            to_numbered_lines(batch),
            run_date or get_batch_time(warehouse, run).date(),
        ).rows
        warehouse.append(
            PASSED_TABLE,
            cleaned.filter("outcome = 'pass'").selectExpr(*PASSED_SCHEMA.names),
            run=run,
        )

    counts = run_stream(warehouse, "cleaning", stream, process_batch, interval)
    return Result(warehouse.table_or_empty(PASSED_TABLE, PASSED_SCHEMA), counts)


def filter_newer_edits(edits: DataFrame, applied_edits: DataFrame) -> DataFrame:
    """Keep edits that sort, by file name and line number, after every edit already applied to the same field."""
    prior_edits = inner_lookup_join(
        applied_edits, stage_and_measure(edits.select("pm_sk").distinct()), ["pm_sk"]
    )
    latest_applied = prior_edits.groupBy(*CHANGE_KEY).agg(
        F.max(F.struct(*LINE_ORDER)).alias("decided_by")
    )
    return (
        edits.join(latest_applied, CHANGE_KEY, "left")
        .filter("decided_by IS NULL OR decided_by < struct(file_name, line_no)")
        .selectExpr(*WINNING_LINES_SCHEMA.names)
    )


def stream_edits(
    warehouse: Warehouse, stream: DataFrame, interval: str | None = None
) -> Result:
    """Merge edit files into the claims table as they arrive, tolerating out-of-order arrival.

    The winning line for each field is persisted, so a late-arriving older file can't overwrite a newer edit.
    Returns each field edited so far, with its current value and winning line.
    """

    def process_batch(batch: DataFrame, run: str) -> None:
        applied_edits = warehouse.table_or_empty(
            WINNING_LINES_TABLE, WINNING_LINES_SCHEMA
        )
        newer_edits = stage(
            filter_newer_edits(
                load_edits(warehouse, to_numbered_lines(batch)).rows, applied_edits
            )
        )
        if newer_edits.isEmpty():
            return
        # Write the claims first: once the winning lines are stored, a replay finds no newer edits to apply.
        publish_changes(
            warehouse, stage_and_measure(group_changes_by_claim(newer_edits)), run
        )
        warehouse.append(WINNING_LINES_TABLE, newer_edits, run=run)

    counts = run_stream(warehouse, "edits", stream, process_batch, interval)
    latest_edits = last_per_key(
        warehouse.table_or_empty(WINNING_LINES_TABLE, WINNING_LINES_SCHEMA),
        CHANGE_KEY,
        LINE_ORDER,
    )
    edited_claims = inner_lookup_join(
        warehouse.table("pre_billing"),
        stage_and_measure(group_changes_by_claim(latest_edits)),
        ["pm_sk"],
    )
    return Result(
        get_current_values(edited_claims).join(
            latest_edits.select(*CHANGE_KEY, *LINE_ORDER), CHANGE_KEY
        ),
        counts,
    )
