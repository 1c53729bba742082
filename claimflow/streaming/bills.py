"""Bill streams: running totals, the masked export and queue reconciliation."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.defaults import utc_now
from claimflow.functions.values import sum_money
from claimflow.held_bills.queues import BILL_KEY, can_close, derive_processed_at
from claimflow.masking.export import (
    CUTOFF_DATE,
    EXPORT_NAME,
    filter_claims_in_scope,
    export_claims,
    read_exported_claims,
    masked_claims,
    record_last_export,
    find_unrecorded_claims,
    with_masked_documents,
)
from claimflow.operators.joins import (
    MeasuredTable,
    lookup_join,
    stage_and_measure,
    inner_lookup_join,
    anti_join,
)
from claimflow.operators.updates import upsert
from claimflow.sources.schemas import (
    ACCOUNT_KEY,
    DATE,
    LONG,
    STRING,
    TIMESTAMP,
    TOTAL,
    layout,
)
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming.runner import get_batch_time, run_stream

TOTALS_TABLE = "daily_sends"
TOTALS_SCHEMA = layout(
    bill_date=DATE, cust_id=LONG, sending_method=STRING, sends=LONG, charges=TOTAL
)

INITIAL_LEDGER_TABLE = "streams/export/starting_ledger"

SEEN_TABLE = "streams/queues/seen"
CLOSINGS_TABLE = "queue_closings"
CLOSINGS_SCHEMA = layout(
    queue=STRING, id=LONG, cust_id=LONG, pat_acct=STRING, processed_at=TIMESTAMP
)


def stream_totals(
    warehouse: Warehouse, stream: DataFrame, interval: str | None = None
) -> Result:
    """Maintain daily bill counts and totals per customer and channel. Late bills count toward their event date."""

    def process_batch(bills: DataFrame, run: str) -> None:
        totals = (
            warehouse.table_or_empty(TOTALS_TABLE, TOTALS_SCHEMA)
            .unionByName(bills)
            .groupBy("bill_date", "cust_id", "sending_method")
            .agg(F.sum("sends").alias("sends"), sum_money("charges").alias("charges"))
        )
        warehouse.publish(TOTALS_TABLE, totals, run=run)

    sends = stream.filter("created_at IS NOT NULL").selectExpr(
        "to_date(created_at) AS bill_date",
        "cust_id",
        "sending_method",
        "1L AS sends",
        "charges",
    )
    counts = run_stream(warehouse, "totals", sends, process_batch, interval)
    return Result(warehouse.table_or_empty(TOTALS_TABLE, TOTALS_SCHEMA), counts)


def stream_export(
    warehouse: Warehouse,
    stream: DataFrame,
    run_time: datetime | None = None,
    cut_off: date = CUTOFF_DATE,
    cohorts: Sequence[str] | None = None,
    interval: str | None = None,
) -> Result:
    """Mask and export each eligible claim when its first bill arrives.

    Claims are checked against a snapshot of the ledger taken when the stream first starts. Otherwise, if two
    claims share an account and claim number, batch boundaries would determine whether the second is exported.
    Claims exported since the snapshot are deduplicated by pm_sk.
    """
    record_last_export(warehouse, run_time or utc_now())
    ledger = warehouse.publish(
        INITIAL_LEDGER_TABLE, warehouse.table("mask_ledger"), run="start"
    ).rows

    def read_all_exports() -> DataFrame:
        return read_exported_claims(
            warehouse.spark,
            *(version.path for version in warehouse.history(EXPORT_NAME).complete())
        )

    def process_batch(bills: DataFrame, run: str) -> None:
        billed_keys = stage_and_measure(bills.distinct())
        claims = warehouse.table("pre_billing")
        in_scope = filter_claims_in_scope(
            inner_lookup_join(claims, billed_keys, ["pm_sk"]),
            warehouse.table("customers"),
            cut_off,
            cohorts,
        )
        already_exported = inner_lookup_join(read_all_exports(), billed_keys, ["pm_sk"])
        to_export = anti_join(
            find_unrecorded_claims(in_scope, ledger), already_exported, ["pm_sk"]
        )
        export_claims(
            warehouse,
            masked_claims(claims, to_export, cut_off),
            run_time or get_batch_time(warehouse, run),
            run,
        )

    counts = run_stream(
        warehouse, "export", stream.select("pm_sk"), process_batch, interval
    )
    return Result(with_masked_documents(read_all_exports()), counts)


def _upsert_closings(
    warehouse: Warehouse, closings: DataFrame, accounts: MeasuredTable, run: str
) -> None:
    """Upsert closings for the given accounts. Appends new rows, rewriting the table only if an existing row changes."""
    target = warehouse.table_or_empty(CLOSINGS_TABLE, CLOSINGS_SCHEMA)
    existing = inner_lookup_join(target, accounts, ACCOUNT_KEY).select(
        *BILL_KEY, F.struct("processed_at").alias("known")
    )
    new_or_changed = closings.join(existing, BILL_KEY, "left").filter(
        "known IS NULL OR NOT (known.processed_at <=> processed_at)"
    )
    staged = stage_with_counters(
        new_or_changed, {"changed": F.count("*"), "corrected": F.count("known")}
    )
    changes = staged.rows.select(*CLOSINGS_SCHEMA.names)
    if staged.counts["corrected"]:
        warehouse.publish(CLOSINGS_TABLE, upsert(target, changes, BILL_KEY), run=run)
    elif staged.counts["changed"]:
        warehouse.append(CLOSINGS_TABLE, changes, run=run)


def stream_queues(
    warehouse: Warehouse,
    stream: DataFrame,
    run_date: date | None = None,
    interval: str | None = None,
) -> Result:
    """Close pending and rejected bills when their account is accepted, regardless of arrival order."""

    def process_batch(bills: DataFrame, run: str) -> None:
        batch_date = run_date or get_batch_time(warehouse, run).date()
        relevant_bills = bills.filter(
            (F.col("queue") == "accepted") | can_close(batch_date)
        )
        new_bills = warehouse.append(
            SEEN_TABLE, relevant_bills.drop("processed"), run=run
        ).rows
        affected_accounts = stage_and_measure(new_bills.select(*ACCOUNT_KEY).distinct())
        seen_bills = inner_lookup_join(
            warehouse.table(SEEN_TABLE, new_bills.schema),
            affected_accounts,
            ACCOUNT_KEY,
        )
        acceptances = (
            seen_bills.filter("queue = 'accepted'")
            .groupBy(*ACCOUNT_KEY)
            .agg(derive_processed_at("min(created_at)"))
        )
        closings = lookup_join(
            seen_bills.filter("queue <> 'accepted'"), acceptances, ACCOUNT_KEY, "inner"
        ).drop("created_at")
        _upsert_closings(warehouse, closings, affected_accounts, run)

    bills_with_account = stream.select(
        *BILL_KEY, *ACCOUNT_KEY, "processed", "created_at"
    ).dropna(subset=ACCOUNT_KEY)
    counts = run_stream(
        warehouse, "queues", bills_with_account, process_batch, interval
    )
    return Result(warehouse.table_or_empty(CLOSINGS_TABLE, CLOSINGS_SCHEMA), counts)
