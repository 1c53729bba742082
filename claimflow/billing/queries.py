"""Named queries over the billing history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimflow.billing import accounts, consistency, contacts, history
from claimflow.sources.text_files import parse_key_list
from claimflow.sources.warehouse import Warehouse


def latest_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each claim was last billed and how many times it was sent."""
    return history.summarize_sends(Warehouse(spark, data_dir).table("billing"))


def billing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sends of the listed source bills, with the claim's line of business, states and service date."""
    warehouse = Warehouse(spark, data_dir)
    source_keys = parse_key_list(warehouse.inbox("sources"), "src_sk")
    return history.get_sends_for_source_bills(
        warehouse.table("billing"), warehouse.table("pre_billing"), source_keys
    )


def faxed_claims(
    spark: SparkSession, data_dir: str, *, carrier: str = "norvane"
) -> DataFrame:
    """Return the fax sends for one carrier, with each claim's fax number and line of business."""
    read_table = Warehouse(spark, data_dir).table
    return history.get_fax_sends(
        read_table("billing"), read_table("pre_billing"), carrier
    )


def duplicate_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills resent unchanged within a day, which carriers reject as duplicates."""
    return history.find_duplicate_sends(Warehouse(spark, data_dir).table("billing"))


def past_fax_numbers(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = ("norvane", "galvero"),
    top: int = 20
) -> DataFrame:
    """Return the most recently used fax numbers for carriers matching ``patterns``."""
    return contacts.get_recent_faxes(
        Warehouse(spark, data_dir).table("billing"), patterns, top
    )


def suggest_missing_faxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fax number from the billing history for each unsent claim with no carrier contact details."""
    read_table = Warehouse(spark, data_dir).table
    return contacts.suggest_faxes(read_table("pre_billing"), read_table("billing"))


def paying_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer IDs and fax numbers through which non-auto claims were paid."""
    read_table = Warehouse(spark, data_dir).table
    return contacts.find_paid_channels(
        read_table("billing"), read_table("settlements"), read_table("pre_billing")
    )


def account_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient account's lifecycle from incoming bill to payment, with furthest stage and open balance."""
    read_table = Warehouse(spark, data_dir).table
    return accounts.build_account_lifecycle(
        read_table("raw_bills"),
        read_table("pre_billing"),
        read_table("billing"),
        read_table("settlements"),
    )


def approx_billed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct accounts billed per carrier and month, using incrementally mergeable sketches."""
    return accounts.run_account_estimates(Warehouse(spark, data_dir)).rows


def cross_check_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sends and alerts that are orphaned or inconsistent with their claim, per claim and problem."""
    read_table = Warehouse(spark, data_dir).table
    return consistency.find_inconsistencies(
        read_table("billing"), read_table("alerts"), read_table("pre_billing")
    )
