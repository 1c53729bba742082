"""Named queries for routing claims to carriers."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimflow.defaults import RUN_TIME
from claimflow.operators.documents import select_document_columns, with_document
from claimflow.routing import faxes, research, resends, state_faxes
from claimflow.sources.warehouse import Warehouse


def route_faxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fax routing and return each claim's fax number, tax id and applied rule."""
    routed = faxes.run_routing(Warehouse(spark, data_dir)).rows
    return with_document(routed, ["send_fax_number", "w9_tax_id"]).select(
        "pm_sk", "rule_id", "doc.send_fax_number", "data_modified", "doc.w9_tax_id"
    )


def preview_fax_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fax numbers and tax ids that routing would set, alongside their current values."""
    return faxes.run_routing(Warehouse(spark, data_dir), dry_run=True).rows


def fax_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims each fax rule matches and would route, to identify invalid, unused and shadowed rules."""
    warehouse = Warehouse(spark, data_dir)
    return faxes.rule_coverage(warehouse.claims(), warehouse.table("routing_rules"))


def resend_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims to be resent, with three versions of name, address and phone side by side."""
    warehouse = Warehouse(spark, data_dir)
    return resends.run_resend_review(warehouse, warehouse.inbox("resend")).rows


def resend_work_comp_by_edi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed claims' payer ids after assigning carrier payer ids to workers' compensation claims."""
    warehouse = Warehouse(spark, data_dir)
    resend_claims = resends.run_resend_by_edi(warehouse, warehouse.inbox("resend")).rows
    return select_document_columns(
        resend_claims, ["pm_sk", "rule_id"], ["edi_payer_id"]
    )


def resend_by_fax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch the listed claims from EDI to fax and return their routing fields."""
    warehouse = Warehouse(spark, data_dir)
    resend_claims = with_document(
        resends.run_resend_by_fax(warehouse, warehouse.inbox("resend")).rows
    )
    return resend_claims.filter("doc IS NOT NULL").selectExpr(
        "pm_sk",
        "rule_id",
        "doc.send_fax_number",
        "doc.edi_payer_id",
        "map_contains_key(doc, 'edi_payer_id') AS has_payer_key",
    )


def upsert_state_fax(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert new numbers into the per-state fax table and return it with the action taken for each state."""
    warehouse = Warehouse(spark, data_dir)
    return state_faxes.run_state_fax_upsert(
        warehouse, warehouse.inbox("state_fax"), run_time
    ).rows


def find_carriers(
    spark: SparkSession, data_dir: str, *, patterns: Sequence[str] = ("kel", "mutual$")
) -> DataFrame:
    """Return the directory carriers whose name matches any of the patterns, with their fax numbers."""
    return research.search_directory(
        Warehouse(spark, data_dir).table("routing_rules"), patterns
    )


def find_work_comp_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up claims by account and claim number and return their workers' compensation fields."""
    warehouse = Warehouse(spark, data_dir)
    return research.search_claims(
        warehouse.table("pre_billing"), warehouse.inbox("searches")
    )


def carrier_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return misspelled carrier names, which routing rules fail to match, each with a more common spelling."""
    return research.find_spelling_variants(
        Warehouse(spark, data_dir).table("pre_billing")
    )
