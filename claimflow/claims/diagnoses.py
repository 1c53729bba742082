"""Enrich professional claims with the diagnosis descriptions that carriers require alongside the codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.claims.status import STATUS_READY, STATUS_WAITING
from claimflow.functions.documents import (
    PROFESSIONAL_FORM,
    merge,
    build_patch,
    transform_document,
)
from claimflow.functions.text import remove_characters
from claimflow.operators.documents import doc, with_document
from claimflow.operators.joins import left_lookup_join, lookup_join, stage_and_measure
from claimflow.operators.sequences import number_rows
from claimflow.operators.updates import update_where
from claimflow.sources.scratch import Result, stage
from claimflow.sources.warehouse import Warehouse

DESCRIPTION_KEY = "dx_code_desc"
BATCH_SIZE = 2_000


def _is_pending_billing() -> Column:
    return F.col("status").isin(STATUS_READY, STATUS_WAITING)


def find_claims_missing_descriptions(
    claims: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return pm_sk and cleaned ``codes`` for ready or waiting professional claims with no description key."""
    pending = claims.filter(_is_pending_billing() & F.isnotnull("cust_id"))
    missing_description = with_document(pending).filter(
        (doc("claim_type") == PROFESSIONAL_FORM)
        & ~F.map_contains_key("doc", DESCRIPTION_KEY)
    )
    claim_codes = missing_description.select(
        "pm_sk", "cust_id", remove_characters(doc("diagnoses"), ". ").alias("codes")
    )
    with_customer = lookup_join(
        claim_codes, customers.select("cust_id", "skip_diagnoses"), ["cust_id"]
    )
    return with_customer.filter("skip_diagnoses IS NOT TRUE").select("pm_sk", "codes")


def _lookup_icd_codes(candidates: DataFrame, icd: DataFrame) -> DataFrame:
    """Add ``items``, a sorted array of each claim's distinct codes and their descriptions (null if unknown)."""
    exploded_codes = candidates.selectExpr(
        "*", "explode_outer(array_distinct(split(codes, ','))) AS code"
    )
    return (
        lookup_join(exploded_codes, icd.select("code", "info"), ["code"])
        .groupBy(*candidates.columns)
        .agg(F.sort_array(F.collect_list(F.struct("code", "info"))).alias("items"))
    )


def add_descriptions(candidates: DataFrame, icd: DataFrame) -> DataFrame:
    """Add a ``CODE|TEXT@CODE|TEXT`` description of each claim's known codes, or null if it has none."""
    raw_description = F.expr(
        "nullif(array_join(transform(items, item -> item.code || '|' || item.info), '@'), '')"
    )
    description = F.upper(remove_characters(raw_description, "'"))
    return _lookup_icd_codes(candidates, icd).select(
        *candidates.columns, description.alias(DESCRIPTION_KEY)
    )


def without_known_code(descriptions: DataFrame) -> DataFrame:
    """Return pm_sk and ``codes`` for claims whose description could not be resolved."""
    return descriptions.filter(F.isnull(DESCRIPTION_KEY)).select("pm_sk", "codes")


def merge_descriptions(claims: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Merge descriptions into the claim documents. Returns all claims, flagging updated ones with ``is_described``."""
    resolved = descriptions.select("pm_sk", DESCRIPTION_KEY).dropna()
    joined = left_lookup_join(
        claims, stage_and_measure(resolved), ["pm_sk"], scope=_is_pending_billing()
    )
    flagged = joined.withColumn("is_described", F.isnotnull(DESCRIPTION_KEY))
    content = transform_document(
        "content",
        lambda document: merge(
            document, build_patch({DESCRIPTION_KEY: F.col(DESCRIPTION_KEY)})
        ),
    )
    return update_where(flagged, F.col("is_described"), {"content": content}).drop(
        DESCRIPTION_KEY
    )


def find_unknown_codes(candidates: DataFrame, icd: DataFrame) -> DataFrame:
    """For each code missing from ``icd``, count the claims that use it and how many of them have no known code."""
    unknown_codes = (
        _lookup_icd_codes(candidates, icd)
        .selectExpr(
            "pm_sk",
            "forall(items, item -> item.info IS NULL) AS is_blocked",
            "inline(items)",
        )
        .filter("info IS NULL AND code <> ''")
    )
    code_counts = unknown_codes.groupBy("code").agg(
        F.count("*").alias("claims"),
        F.count_if("is_blocked").alias("blocked_claims"),
        F.min("pm_sk").alias("first_pm_sk"),
    )
    return code_counts.orderBy(F.desc("claims"), "code")


def assign_batches(candidates: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Split all candidates into numbered batches in key order. Only the last batch may be partial."""
    numbered = number_rows(stage(candidates.select("pm_sk")), "place", ["pm_sk"])
    return numbered.selectExpr(
        "pm_sk",
        f"place DIV {batch_size:d} + 1 AS batch_no",
        f"int(place % {batch_size:d}) + 1 AS slot",
    )


def resolve_descriptions(warehouse: Warehouse, claims: DataFrame) -> Result:
    """Look up missing descriptions, and publish claims with no known code for manual review."""
    candidates = find_claims_missing_descriptions(claims, warehouse.table("customers"))
    descriptions = stage(add_descriptions(candidates, warehouse.code_set("icd")))
    unresolved = without_known_code(descriptions)
    published = warehouse.publish(
        "unknown_diagnoses", unresolved, {"without_known_code": F.count("*")}
    )
    return Result(descriptions, published.counts)


def run_descriptions(warehouse: Warehouse, above_key: int | None = None) -> Result:
    """Backfill missing diagnosis descriptions, optionally only for claims with pm_sk above ``above_key``."""
    claims = warehouse.claims()
    resolved = resolve_descriptions(
        warehouse,
        claims if above_key is None else claims.filter(F.col("pm_sk") > above_key),
    )
    counters = {"claims_updated": F.count_if("is_described")}
    published = warehouse.publish(
        "pre_billing", merge_descriptions(claims, resolved.rows), counters
    )
    return Result(resolved.rows, published.counts | resolved.counts)
