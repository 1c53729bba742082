"""Look up the fax numbers and payer IDs previously used to bill a carrier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.claims.status import is_unsent
from claimflow.functions.text import (
    digits_only,
    format_fax,
    concat_distinct,
    matches_any,
)
from claimflow.operators.documents import select_document_columns
from claimflow.operators.joins import lookup_join, tiled_join
from claimflow.operators.sequences import last_per_key
from claimflow.sources.schemas import ACCOUNT_KEY
from claimflow.sources.scratch import stage

AUTO_LINES_OF_BUSINESS = ["AUTO (PERSONAL)", "AUTO (COMMERCIAL)"]

_CARRIER_PARTY_KEY = ["insurance_name", "claim_type"]
_CHANNEL_COLUMNS = [
    "vx_carrier_lob",
    "vx_claim_type",
    "insurance_name",
    "sending_method",
    "edi_payer_id",
    "fax",
]
_EVIDENCE_COLUMNS = ["sent_dates", "payment_dates", "invoice_dates", "accounts"]


def _aggregate_fax_usage(sends: DataFrame) -> DataFrame:
    return sends.groupBy("fax", *_CARRIER_PARTY_KEY).agg(
        F.max("created_at").alias("last_billed"), F.count("*").alias("sends")
    )


def get_recent_faxes(
    billing: DataFrame, carrier_patterns: Sequence[str], limit: int
) -> DataFrame:
    """Return the most recently used fax numbers for carriers whose name matches any of the patterns."""
    sends = billing.filter("fax <> ''").filter(
        matches_any("insurance_name", carrier_patterns)
    )
    usage = _aggregate_fax_usage(sends.withColumn("fax", format_fax("fax")))
    tiebreakers = map(F.asc_nulls_last, ["fax", *_CARRIER_PARTY_KEY])
    return usage.orderBy(
        F.desc_nulls_first("last_billed"), F.desc("sends"), *tiebreakers
    ).limit(limit)


def suggest_faxes(claims: DataFrame, billing: DataFrame) -> DataFrame:
    """For each unsent claim with no fax or payer ID, suggest the last fax used for its carrier and claim type."""
    claims_without_contact = select_document_columns(
        claims.filter(is_unsent()),
        ["pm_sk", *_CARRIER_PARTY_KEY],
        ["send_fax_number", "edi_payer_id"],
    ).filter("concat_ws('', send_fax_number, edi_payer_id) = ''")
    fax_sends = (
        billing.filter("sending_method = 'fax'")
        .withColumn("fax", F.right(digits_only("fax"), F.lit(10)))
        .filter("length(fax) = 10")
    )
    usage = _aggregate_fax_usage(fax_sends).withColumn(
        "lowness", -F.col("fax").cast("bigint")
    )
    latest_faxes = last_per_key(
        usage, _CARRIER_PARTY_KEY, ["last_billed", "sends", "lowness"]
    )
    return lookup_join(
        claims_without_contact, latest_faxes, _CARRIER_PARTY_KEY
    ).selectExpr(
        "pm_sk", "fax AS suggested_fax", "coalesce(sends, 0) AS sends", "last_billed"
    )


def _get_settled_accounts(settlements: DataFrame) -> DataFrame:
    """Return accounts that were both paid and invoiced, with their payment and invoice dates.

    The collected sets stay small because they hold at most one entry per calendar day.
    """
    valid_settlements = settlements.filter(
        "NOT duplicate_payment"
        " AND (kind = 'payment' AND charges <> 0 OR kind = 'invoice' AND invoiced_at IS NOT NULL)"
    )
    accounts = valid_settlements.groupBy(*ACCOUNT_KEY).agg(
        F.expr("any(kind = 'payment') AND any(kind = 'invoice')").alias("is_settled"),
        F.expr("collect_set(trans_date) FILTER (WHERE kind = 'payment')").alias(
            "payment_dates"
        ),
        F.expr(
            "collect_set(to_date(invoiced_at)) FILTER (WHERE kind = 'invoice')"
        ).alias("invoice_dates"),
    )
    return accounts.filter("is_settled").drop("is_settled")


def find_paid_channels(
    billing: DataFrame, settlements: DataFrame, claims: DataFrame
) -> DataFrame:
    """Find the payer IDs and fax numbers of paid non-auto claims, with the supporting dates and accounts.

    Payments reference only an account, so they are attributed to every combination of that account's
    send channels and claim types. Sends, claims, payments and invoices are deduplicated per account
    first; joining the raw rows would cause a four-way fan-out for high-volume accounts.
    """
    fax = F.when(~F.col("sending_method").eqNullSafe("edi"), format_fax("fax"))
    send_channels = billing.groupBy(
        *ACCOUNT_KEY, "insurance_name", "sending_method", fax.alias("fax")
    ).agg(F.collect_set(F.to_date("bill_sent_at")).alias("sent_dates"))
    claim_types = (
        select_document_columns(
            claims, ACCOUNT_KEY, ["vx_carrier_lob", "vx_claim_type", "edi_payer_id"]
        )
        .filter(~F.col("vx_carrier_lob").isin(AUTO_LINES_OF_BUSINESS))
        .distinct()
    )
    settled_claims = lookup_join(
        claim_types, _get_settled_accounts(settlements), ACCOUNT_KEY, "inner"
    )
    evidence = (
        tiled_join(stage(send_channels), stage(settled_claims), ACCOUNT_KEY)
        .filter("fax IS NOT NULL OR edi_payer_id IS NOT NULL")
        .withColumn("accounts", F.array(F.concat_ws("-", *ACCOUNT_KEY)))
        .unpivot(
            _CHANNEL_COLUMNS,
            [F.col(name).cast("array<string>") for name in _EVIDENCE_COLUMNS],
            "list",
            "items",
        )
        .select(*_CHANNEL_COLUMNS, "list", F.explode("items").alias("item"))
        .distinct()
    )
    agg_exprs = (
        concat_distinct(F.expr(f"if(list = '{name}', item, NULL)"), ";  ").alias(name)
        for name in _EVIDENCE_COLUMNS
    )
    return evidence.groupBy(*_CHANNEL_COLUMNS).agg(*agg_exprs)
