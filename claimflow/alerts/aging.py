"""Aging report of a team's open alerts and the days since each claim was last billed."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.billing.history import get_last_bill_dates
from claimflow.functions import is_true
from claimflow.functions.dates import age_in_days, is_recent
from claimflow.functions.text import format_template, contains_ignoring_case
from claimflow.functions.values import format_dollars
from claimflow.operators.joins import lookup_join
from claimflow.sources.parallelism import run_concurrently
from claimflow.sources.scratch import Result, checkpoint
from claimflow.sources.text_files import csv_writer
from claimflow.sources.warehouse import Warehouse

LOOKBACK_DAYS = 365

# Quoted in the CSV so that spreadsheets preserve leading zeros.
ID_COLUMNS = ["pat_acct", "claim_num", "policy_number"]


def open_alerts(
    alerts: DataFrame, billing: DataFrame, team: str, as_of: date
) -> DataFrame:
    """Build a team's open-alert report, leaving amounts and IDs unformatted.

    ``not_done`` is "n of m", where m counts recent alerts with the same note across all teams and n
    counts the open ones. Notes are heavily skewed, so the counts use an aggregation instead of a window.
    """
    recent_alerts = alerts.filter(is_recent("effective_date", LOOKBACK_DAYS, as_of))
    is_open = ~F.col("processed")
    note_counts = recent_alerts.groupBy("note").agg(
        format_template("{} of {}", F.count_if(is_open), F.count("*")).alias("share")
    )
    team_alerts = recent_alerts.filter(
        ~is_true("processed") & contains_ignoring_case("assigned", team)
    )
    with_bill_dates = lookup_join(team_alerts, get_last_bill_dates(billing), ["pm_sk"])
    return (
        lookup_join(with_bill_dates, note_counts, ["note"], match_nulls=True)
        .withColumn("aging", F.when(is_open, age_in_days("bill_date", as_of)))
        .selectExpr(
            "effective_date",
            "pm_sk",
            "src_sk",
            "cust_id",
            "pat_acct",
            "claim_num",
            "charges",
            "policy_number",
            "claim_type",
            "insurance_name",
            "patient_name",
            "vx_carrier_lob",
            "if(work_comp_flag = 'Y', 'T', 'F') AS work_comp_flag",
            "note AS response",
            "code",
            "'N' AS processed",
            "if(NOT processed, share, NULL) AS not_done",
            "to_date(processed_at) AS processed_at",
            "assigned",
            "bill_date",
            "if(effective_date > bill_date, 'N', 'Y') AS bill_sent_after",
            "aging",
        )
    )


def format_for_spreadsheet(report: DataFrame) -> DataFrame:
    """Format charges as whole dollars without thousands separators, and wrap IDs in double quotes."""
    quoted_ids = {name: format_template('"{}"', name) for name in ID_COLUMNS}
    return report.withColumns({"charges": format_dollars("charges"), **quoted_ids})


def format_for_display(report: DataFrame) -> DataFrame:
    """Format charges as whole dollars with thousands separators, leaving IDs unchanged."""
    return report.withColumn("charges", format_dollars("charges", grouped=True))


def run_open_alert_report(
    warehouse: Warehouse, team: str, run_time: datetime
) -> Result:
    """Export a team's open alerts, newest first, as spreadsheet and display CSVs named by run time."""
    report = open_alerts(
        warehouse.table("alerts"), warehouse.table("billing"), team, run_time.date()
    )
    sort_order = [
        F.desc("effective_date"),
        F.asc_nulls_last("pm_sk"),
        F.asc_nulls_last("cust_id"),
    ]
    sorted_report = checkpoint(
        report.orderBy(*sort_order, "response", "src_sk", "pat_acct")
    )
    spreadsheet_report = format_for_spreadsheet(sorted_report)
    export_name = f"reports/open_alerts_{run_time:%Y%m%d_%H%M}"
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export(export_name, csv_writer(spreadsheet_report)),
        lambda: warehouse.export(
            f"{export_name}_display", csv_writer(format_for_display(sorted_report))
        ),
    )
    return Result(spreadsheet_report)
