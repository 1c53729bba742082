"""Named queries about provider enrollment."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.enrollment import profiles, rosters
from claimflow.sources.warehouse import Warehouse


def _load_rosters(warehouse: Warehouse, kind: str) -> DataFrame:
    return rosters.run_roster_load(
        warehouse, warehouse.inbox(kind), rosters.LAYOUTS[kind]
    ).rows


def enroll_contact_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment table after loading rosters of tax id, provider, NPI, address and phone."""
    return _load_rosters(Warehouse(spark, data_dir), "contacts")


def enroll_taxonomy_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment table after loading CSV rosters of provider, tax id, NPI and taxonomy code."""
    return _load_rosters(Warehouse(spark, data_dir), "taxonomy")


def enroll_name_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment table after loading provider name rosters, keeping each file's last row per tax id."""
    return _load_rosters(Warehouse(spark, data_dir), "names")


def provider_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names, NPIs, addresses and phones on claims per customer and enrolled tax id."""
    table = Warehouse(spark, data_dir).table
    return profiles.build_provider_profiles(table("pre_billing"), table("enrollment"))


def backfill_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrollment table with customer names refreshed and missing details backfilled from claims."""
    return profiles.run_backfill(Warehouse(spark, data_dir)).rows


def unenrolled_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the providers that bill for a customer but aren't enrolled for that customer."""
    table = Warehouse(spark, data_dir).table
    return profiles.find_unenrolled_tax_ids(table("pre_billing"), table("enrollment"))


def similar_provider_names(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = profiles.SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return near-duplicate provider names left in the enrollment table by repeated roster loads."""
    return profiles.find_near_duplicate_names(
        Warehouse(spark, data_dir).table("enrollment"), threshold
    )
