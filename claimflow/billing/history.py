"""Queries on the send history of claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import contains_ignoring_case
from claimflow.operators.documents import (
    distinct_claim_keys,
    select_document_columns,
    lookup_documents,
)
from claimflow.operators.joins import lookup_join
from claimflow.operators.sequences import with_range_blocks, with_nearest_non_null
from claimflow.sources.scratch import stage

DUPLICATE_WINDOW_HOURS = 24

_SEND_COLUMNS = [
    "bill_id",
    "pm_sk",
    "src_sk",
    "cust_id",
    "pat_acct",
    "claim_num",
    "insurance_name",
    "charges",
    "sending_method",
    "fax",
    "accident_state",
    "bill_sent_at",
]
_CLAIM_KEYS = [
    "vx_carrier_lob",
    "vx_accident_state",
    "vx_carrier_insured_state",
    "service_date",
]


def _last_bill_date() -> Column:
    return F.to_date(F.max("created_at")).alias("bill_date")


def summarize_sends(billing: DataFrame) -> DataFrame:
    """Return each claim's send count and its maximum customer ID, patient account and bill date."""
    return billing.groupBy("pm_sk").agg(
        F.max("cust_id").alias("cust_id"),
        F.max("pat_acct").alias("pat_acct"),
        _last_bill_date(),
        F.count("*").alias("sends"),
    )


def get_last_bill_dates(billing: DataFrame) -> DataFrame:
    """Return the date each claim was last billed."""
    return billing.groupBy("pm_sk").agg(_last_bill_date())


def get_sends_for_source_bills(
    billing: DataFrame, claims: DataFrame, source_keys: DataFrame
) -> DataFrame:
    """Return all sends of the given source bills with their claim fields, sorted by account, then newest first."""
    sends = stage(
        lookup_join(
            billing.select(*_SEND_COLUMNS), source_keys, ["src_sk"], "left_semi"
        )
    )
    return (
        lookup_join(
            sends,
            lookup_documents(claims, distinct_claim_keys(sends), _CLAIM_KEYS),
            ["pm_sk"],
        )
        .select(*_SEND_COLUMNS, *_CLAIM_KEYS)
        .orderBy(
            F.asc_nulls_last("pat_acct"), F.desc_nulls_first("bill_sent_at"), "bill_id"
        )
    )


def get_fax_sends(billing: DataFrame, claims: DataFrame, carrier: str) -> DataFrame:
    """Return the fax sends of a carrier's claims that have a fax number in their document."""
    claims_with_fax = select_document_columns(
        claims.filter(contains_ignoring_case("insurance_name", carrier)),
        ["pm_sk", "cust_id", "pat_acct", "insurance_name"],
        ["send_fax_number", "vx_claim_type", "vx_carrier_lob"],
    ).filter("send_fax_number <> ''")
    fax_sends = billing.filter("sending_method = 'fax'").select(
        "bill_id", "pm_sk", "created_at"
    )
    return fax_sends.join(claims_with_fax, "pm_sk").selectExpr(
        "bill_id",
        "pm_sk",
        "to_date(created_at) AS billed_at",
        "cust_id",
        "pat_acct",
        "insurance_name",
        "send_fax_number AS fax",
        "vx_claim_type",
        "vx_carrier_lob",
    )


def find_duplicate_sends(
    billing: DataFrame, hours: int = DUPLICATE_WINDOW_HOURS
) -> DataFrame:
    """Find sends made within ``hours`` of the previous send with the same claim, method and amount."""
    partition_columns = ["pm_sk", "sending_method", "charges"]
    order_columns = ["created_at", "bill_id"]
    sends = billing.select(*partition_columns, *order_columns).dropna(
        subset=["pm_sk", "created_at"]
    )
    sends_with_blocks = with_range_blocks(sends, [*partition_columns, *order_columns])
    return (
        with_nearest_non_null(
            sends_with_blocks,
            "previous",
            F.struct(*order_columns),
            by=partition_columns,
            order=order_columns,
            block=F.col("block"),
        )
        .withColumn("gap", F.expr("created_at - previous.created_at"))
        .filter(f"gap <= INTERVAL {hours:d} HOURS")
        .selectExpr(
            "bill_id",
            "pm_sk",
            "previous.bill_id AS previous_bill_id",
            "bigint(gap) AS gap_seconds",
        )
    )
