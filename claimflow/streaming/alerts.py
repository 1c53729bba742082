"""Alert streams: ingest incoming feed files and close alerts as bills arrive."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.alerts.closing import close_rebilled_alerts, count_closed
from claimflow.alerts.feed import ALERT_KEY, load_feed
from claimflow.alerts.ingest import BILLING_COLUMNS, FEED_COLUMNS, ingest_alerts
from claimflow.alerts.upkeep import ALERTS_SCHEMA
from claimflow.billing.history import get_last_bill_dates
from claimflow.functions.dates import is_on_day, start_of_day, timestamp
from claimflow.operators.joins import (
    broadcast_if_small,
    bloom_prefilter,
    lookup_join,
    stage_and_measure,
    inner_lookup_join,
    anti_join,
)
from claimflow.operators.sequences import first_per_key
from claimflow.operators.updates import update_where
from claimflow.sources.schemas import DATE, BOOLEAN, LONG, STRING, layout
from claimflow.sources.scratch import Result, stage
from claimflow.sources.text_files import LINE_ORDER
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming.runner import to_numbered_lines, get_batch_time, run_stream

ANSWERED_ALERTS_TABLE = "streams/rebilling/answered"
CLOSED_ALERTS_TABLE = "streams/rebilling/closed"

# Tracks the feed line that set each alert's effective date and team, and the values it replaced, if any.
WINNING_LINES_TABLE = "streams/feed/deciding_lines"
_ALERT_ID_COLUMNS = [*ALERT_KEY, "created_at"]
WINNING_LINES_SCHEMA = layout(
    **{
        name: ALERTS_SCHEMA[name].dataType
        for name in [*_ALERT_ID_COLUMNS, *FEED_COLUMNS]
    },
    file_name=STRING,
    line_no=LONG,
    is_own_line=BOOLEAN,
    replaces=layout(effective_date=DATE, assigned=STRING),
)


def deciding_lines(
    alerts: DataFrame, feed: DataFrame, previous_winners: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the batch's lines that set an alert's date for the first time or override a line that sorts later.

    A new alert uses the first line with its alert key. A stored, unenriched alert uses the first line for its claim.
    """
    feed = feed.filter("valid").select(*ALERT_KEY, *LINE_ORDER, *FEED_COLUMNS)
    first_per_alert = first_per_key(feed, ALERT_KEY, LINE_ORDER)
    first_per_claim = stage_and_measure(
        first_per_key(
            feed.select("pm_sk", *LINE_ORDER, *FEED_COLUMNS), ["pm_sk"], LINE_ORDER
        )
    )
    existing_alerts = inner_lookup_join(
        alerts.select(*_ALERT_ID_COLUMNS, "processed"), first_per_claim, ["pm_sk"]
    )
    new_alerts = anti_join(first_per_alert, existing_alerts, ALERT_KEY).withColumn(
        "created_at", timestamp(run_time)
    )
    unenriched = existing_alerts.filter(
        is_on_day("created_at", run_time.date()) & F.isnull("processed")
    ).drop("processed")

    current_winners = first_per_key(
        bloom_prefilter(previous_winners, first_per_claim, ["pm_sk"]),
        _ALERT_ID_COLUMNS,
        LINE_ORDER,
    ).select(
        *_ALERT_ID_COLUMNS,
        "is_own_line",
        F.struct(*LINE_ORDER).alias("decided_by"),
        F.struct(*FEED_COLUMNS).alias("replaces"),
    )
    candidates = current_winners.filter("is_own_line").join(first_per_alert, ALERT_KEY)
    candidates = candidates.unionByName(
        current_winners.filter("NOT is_own_line").join(
            first_per_claim.for_join(), "pm_sk"
        )
    )
    overrides = candidates.filter(F.struct(*LINE_ORDER) < F.col("decided_by"))
    new_winners = new_alerts.withColumn("is_own_line", F.lit(True)).unionByName(
        unenriched.withColumn("is_own_line", F.lit(False))
    )
    return new_winners.unionByName(overrides, allowMissingColumns=True).select(
        *WINNING_LINES_SCHEMA.names
    )


def backdate_alerts(alerts: DataFrame, overrides: DataFrame) -> DataFrame:
    """Update alerts with the date and team from an earlier feed line, unless they were since edited manually.

    An alert that was closed before its new effective date is reopened.
    """
    changes = overrides.select(
        *_ALERT_ID_COLUMNS, "replaces.*", F.struct(*FEED_COLUMNS).alias("earlier")
    )
    joined = lookup_join(
        alerts,
        broadcast_if_small(changes),
        [*_ALERT_ID_COLUMNS, *FEED_COLUMNS],
        match_nulls=True,
    )
    reopen_values = {"processed": F.lit(False), "processed_at": F.lit(None)}
    joined = update_where(
        joined,
        F.expr("processed AND date(processed_at) < earlier.effective_date"),
        reopen_values,
    )
    override_values = {name: F.col("earlier")[name] for name in FEED_COLUMNS}
    return update_where(joined, F.isnotnull("earlier"), override_values).select(
        *alerts.columns
    )


def get_batch_scope(
    alerts: DataFrame, feed: DataFrame, billing: DataFrame, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the claim keys whose alerts a feed batch can affect and the bills it needs, scanning billing once.

    A claim is affected if it appears in the batch, has an alert created on ``run_date``, or has since been rebilled.
    """
    affected_keys = (
        feed.filter("valid")
        .select("pm_sk")
        .union(alerts.filter(is_on_day("created_at", run_date)).select("pm_sk"))
    )
    open_alerts = alerts.filter("NOT processed")
    lookup_keys = stage_and_measure(
        affected_keys.union(open_alerts.select("pm_sk")).distinct()
    )
    bills = stage(
        inner_lookup_join(
            billing.select("pm_sk", "created_at", "bill_id", *BILLING_COLUMNS),
            lookup_keys,
            ["pm_sk"],
        )
    )
    rebilled = close_rebilled_alerts(open_alerts, bills).filter("closed_by IS NOT NULL")
    return affected_keys.union(rebilled.select("pm_sk")).distinct(), bills


def stream_feed(
    warehouse: Warehouse,
    stream: DataFrame,
    run_time: datetime | None = None,
    interval: str | None = None,
) -> Result:
    """Publish a version of the alerts table for each batch of feed files, deduplicating against the full history.

    The line that set each alert's date is persisted, so the result follows file name order regardless of
    arrival order. Each batch rewrites only the table files that it can affect.
    """

    def process_batch(batch: DataFrame, run: str) -> None:
        batch_time = run_time or get_batch_time(warehouse, run)
        alerts = warehouse.table("alerts")
        feed = load_feed(warehouse, to_numbered_lines(batch)).rows
        winners = deciding_lines(
            alerts,
            feed,
            warehouse.table_or_empty(WINNING_LINES_TABLE, WINNING_LINES_SCHEMA),
            batch_time,
        )
        appended = warehouse.append(
            WINNING_LINES_TABLE, winners, {"overruled": F.count("replaces")}, run
        )
        claim_keys, bills = get_batch_scope(
            alerts, feed, warehouse.table("billing"), batch_time.date()
        )

        def update_alerts(df: DataFrame) -> DataFrame:
            if appended.counts["overruled"]:
                df = backdate_alerts(df, appended.rows.filter("replaces IS NOT NULL"))
            return close_rebilled_alerts(
                ingest_alerts(
                    df, feed, bills, warehouse.table("pre_billing"), batch_time
                ),
                bills,
            )

        counters = {
            "inserted": F.count_if("inserted"),
            "closed": count_closed("rebilled"),
        }
        warehouse.revise("alerts", claim_keys, update_alerts, counters, run)

    counts = run_stream(warehouse, "feed", stream, process_batch, interval)
    return Result(warehouse.table("alerts"), counts)


def find_alerts_closed_by_bills(
    alerts: DataFrame, previously_closed: DataFrame, bill_dates: DataFrame
) -> DataFrame:
    """Return the alerts that new bills close, plus those closed by an earlier bill whose close date now advances.

    Alerts have no ID and may be duplicated, so previously closed alerts are matched on all columns,
    preserving duplicate counts.
    """
    with_bill_date = lookup_join(alerts, bill_dates, ["pm_sk"], "inner")
    superseded = lookup_join(previously_closed, bill_dates, ["pm_sk"], "inner").filter(
        "bill_date > processed_at"
    )
    newly_closed = with_bill_date.filter(
        "NOT processed AND bill_date >= effective_date"
    )
    return newly_closed.union(
        with_bill_date.filter("processed").intersectAll(superseded)
    )


def stream_rebilling(
    warehouse: Warehouse, stream: DataFrame, interval: str | None = None
) -> Result:
    """Close open alerts as matching bills arrive, using the latest matching bill's date as the close date.

    Returns all alerts closed by this stream so far. That table is appended to, and is rewritten only
    when a newer bill advances a close date.
    """

    def process_batch(bills: DataFrame, run: str) -> None:
        bill_dates = broadcast_if_small(get_last_bill_dates(bills))
        tables = {
            "alerts": warehouse.table("alerts"),
            CLOSED_ALERTS_TABLE: warehouse.table_or_empty(
                CLOSED_ALERTS_TABLE, ALERTS_SCHEMA
            ),
        }
        # Persist the batch's changes first, so a replay can update either table without the other's prior state.
        counters = {"answered": F.count("*"), "moved_forward": F.count_if("processed")}
        matched = warehouse.publish(
            ANSWERED_ALERTS_TABLE,
            find_alerts_closed_by_bills(*tables.values(), bill_dates),
            counters,
            run,
        )
        if not matched.counts["answered"]:
            return
        close_values = {
            "processed": F.lit(True),
            "processed_at": start_of_day("bill_date"),
        }
        old_rows = matched.rows.drop("bill_date")
        new_rows = matched.rows.withColumns(close_values).drop("bill_date")
        if not matched.counts["moved_forward"]:
            warehouse.append(CLOSED_ALERTS_TABLE, new_rows, run=run)
            del tables[CLOSED_ALERTS_TABLE]

        def apply_closings(df: DataFrame) -> DataFrame:
            unbilled = lookup_join(df, bill_dates, ["pm_sk"], "left_anti")
            billed_unchanged = lookup_join(
                df, bill_dates, ["pm_sk"], "left_semi"
            ).exceptAll(old_rows)
            return unbilled.union(billed_unchanged).union(new_rows)

        for name in tables:
            warehouse.revise(
                name, old_rows.select("pm_sk").distinct(), apply_closings, run=run
            )

    counts = run_stream(
        warehouse,
        "rebilling",
        stream.select("pm_sk", "created_at"),
        process_batch,
        interval,
    )
    return Result(warehouse.table_or_empty(CLOSED_ALERTS_TABLE, ALERTS_SCHEMA), counts)
