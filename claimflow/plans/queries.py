"""Named queries for the multi-job pipelines."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimflow.claims.cleaning import CLEANED_KEYS
from claimflow.defaults import RUN_DATE, RUN_TIME, TEAM
from claimflow.operators.documents import select_document_columns
from claimflow.plans import daily_alerts, nightly_claims, outgoing_claims
from claimflow.sources.text_files import LINE_ORDER
from claimflow.sources.warehouse import Warehouse


def daily_alert_run(
    spark: SparkSession,
    data_dir: str,
    *,
    team: str = TEAM,
    run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load the daily feed, close rebilled alerts and return a team's open alerts."""
    warehouse = Warehouse(spark, data_dir)
    return daily_alerts.run_daily_alerts(
        warehouse, warehouse.inbox("alerts"), team, run_time
    ).rows


def clean_then_correct_claims(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the claims that pass both cleaning and manual corrections, with their exported values."""
    warehouse = Warehouse(spark, data_dir)
    claims = warehouse.inbox("claims")
    notes = warehouse.inbox("corrections")
    outgoing = outgoing_claims.run_outgoing_claims(
        warehouse, claims, notes, run_date
    ).rows
    return outgoing.select(*LINE_ORDER, "vx_pm_sk", "last_name", *CLEANED_KEYS)


def nightly_claim_run(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly pipeline and return all claims with the fields it may have changed."""
    return select_document_columns(
        nightly_claims.run_nightly(Warehouse(spark, data_dir), run_date).rows,
        ["pm_sk", "outcome", "status", "note", "data_modified"],
        [
            "dx_code_desc",
            "send_fax_number",
            "w9_tax_id",
            "vx_date_of_loss",
            "pay_to_zip",
            "facility_zip",
        ],
    )
