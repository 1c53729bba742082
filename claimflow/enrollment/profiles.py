"""Billing provider profiles derived from claims, used to backfill the enrollment table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import (
    collapse_whitespace,
    format_template,
    empty_to_null,
    concat_distinct,
)
from claimflow.operators.documents import select_document_columns
from claimflow.operators.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    anti_join,
)
from claimflow.operators.similarity import find_similar_names
from claimflow.operators.updates import fill_nulls_from, update_from
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse

NAME = "billing_provider"
TAX_ID = "billing_provider_taxid"
NPI = "billing_provider_npi"
ADDRESS = "billing_provider_addr"
PHONE = "billing_provider_phone"
TAXONOMY = "billing_provider_taxonomy"

PROVIDER_KEY = ["cust_id", TAX_ID]
SIMILARITY_THRESHOLD = 0.7

_ADDRESS_KEYS = [
    f"billing_provider_{part}" for part in ("addr1", "city", "state", "zip")
]


def _extract_claim_providers(claims: DataFrame, keys: Sequence[str]) -> DataFrame:
    return select_document_columns(
        claims.filter("cust_id IS NOT NULL"), ["cust_id", "created_at"], [TAX_ID, *keys]
    )


def build_provider_profiles(claims: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Aggregate the distinct names, NPIs, addresses and phones on claims per customer and enrolled tax id."""
    variants = (
        _extract_claim_providers(claims, [NAME, NPI, PHONE, *_ADDRESS_KEYS])
        .select(
            *PROVIDER_KEY,
            NAME,
            NPI,
            PHONE,
            format_template("{}, {}, {} {}", *_ADDRESS_KEYS).alias(ADDRESS),
        )
        .distinct()
    )
    return (
        semi_join(variants, enrollment, [TAX_ID])
        .groupBy(*PROVIDER_KEY)
        .agg(
            concat_distinct(NAME, ";  ").alias("names"),
            concat_distinct(NPI, "; ").alias("npis"),
            concat_distinct(ADDRESS, ";   ").alias("addresses"),
            concat_distinct(empty_to_null(PHONE), "; ").alias("phones"),
        )
    )


def complete(
    enrollment: DataFrame,
    customers: DataFrame,
    claims: DataFrame,
    only_customers: DataFrame | None = None,
) -> DataFrame:
    """Refresh all customer names, and fill null NPIs, addresses and phones from the provider profiles.

    If ``only_customers`` (any DataFrame with a cust_id column) is given, other customers' claims aren't
    decoded and their provider details are left unchanged.
    """
    if only_customers is not None:
        customer_ids = broadcast_if_small(only_customers.select("cust_id").distinct())
        claims = lookup_join(claims, customer_ids, ["cust_id"], "left_semi")
    details = build_provider_profiles(claims, enrollment).selectExpr(
        *PROVIDER_KEY, f"npis AS {NPI}", f"addresses AS {ADDRESS}", f"phones AS {PHONE}"
    )
    with_customer_names = update_from(
        enrollment, customers.select("cust_id", "cust_name"), ["cust_id"]
    )
    return fill_nulls_from(with_customer_names, details, PROVIDER_KEY)


def run_backfill(warehouse: Warehouse) -> Result:
    """Refresh the enrollment table's customer names and backfill its missing details from claims."""
    backfilled = complete(
        *map(warehouse.table, ["enrollment", "customers", "pre_billing"])
    )
    return warehouse.publish("enrollment", backfilled, {"rows": F.count("*")})


def find_unenrolled_tax_ids(claims: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Return the tax ids on each customer's claims that aren't enrolled for that customer."""
    billing_providers = (
        _extract_claim_providers(claims, [])
        .filter(F.col(TAX_ID) != "")
        .groupBy(*PROVIDER_KEY)
        .agg(F.count("*").alias("claims"), F.max("created_at").alias("last_claim_at"))
    )
    enrolled = enrollment.selectExpr(TAX_ID, "true AS is_enrolled").distinct()
    return lookup_join(
        anti_join(billing_providers, enrollment, PROVIDER_KEY), enrolled, [TAX_ID]
    ).selectExpr(
        *billing_providers.columns, "is_enrolled IS TRUE AS enrolled_elsewhere"
    )


def find_near_duplicate_names(
    enrollment: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return pairs of near-duplicate provider names per customer, after normalizing case and whitespace."""
    names = (
        enrollment.select("cust_id", collapse_whitespace(F.upper(NAME)).alias("name"))
        .dropna()
        .distinct()
    )
    return find_similar_names(names, ["cust_id"], threshold)
