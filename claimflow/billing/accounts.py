"""Patient account metrics aggregated from queues, claims, bills and payments."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import start_of_month
from claimflow.functions.values import MONEY_TOTAL_TYPE, sum_money
from claimflow.sources.schemas import ACCOUNT_KEY
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse

# 2^13 HyperLogLog buckets: a standard error of about 1.2% in at most 8 KB.
HLL_LG_CONFIG_K = 13


def get_non_duplicate_payments(settlements: DataFrame) -> DataFrame:
    """Return the payments whose ``duplicate_payment`` flag is false (not null)."""
    return settlements.filter("kind = 'payment' AND NOT duplicate_payment")


def build_account_lifecycle(
    raw_bills: DataFrame, claims: DataFrame, billing: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Compute each account's furthest stage and open balance, using the charges of each claim's latest send.

    The four tables are unioned and aggregated together, which takes one shuffle and avoids outer joins.
    """
    billed_claims = billing.groupBy(*ACCOUNT_KEY, "pm_sk").agg(
        F.count("*").alias("sends"),
        F.max_by("charges", F.struct("created_at", "bill_id")).alias("billed"),
    )
    source_dfs = [
        raw_bills.select(*ACCOUNT_KEY, "queue"),
        claims.selectExpr(*ACCOUNT_KEY, "true AS is_claim"),
        billed_claims.selectExpr(
            *ACCOUNT_KEY, "sends", "if(pm_sk IS NULL, NULL, billed) AS billed"
        ),
        get_non_duplicate_payments(settlements).selectExpr(
            *ACCOUNT_KEY, "charges AS paid"
        ),
    ]
    accounts = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            source_dfs,
        )
        .dropna(subset=ACCOUNT_KEY)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("queue").alias("incoming_bills"),
            F.count("is_claim").alias("claims"),
            F.expr("coalesce(sum(sends), 0)").alias("sends"),
            sum_money("billed").alias("billed"),
            sum_money("paid").alias("paid"),
            F.expr(
                "CASE WHEN any(queue = 'accepted') THEN 'accepted'"
                " WHEN any(queue = 'rejected') THEN 'rejected'"
                " WHEN any(queue = 'pending') THEN 'pending' ELSE 'unknown' END"
            ).alias("furthest_queue"),
        )
    )
    return accounts.selectExpr(
        *ACCOUNT_KEY,
        "CASE WHEN paid > 0 THEN 'paid' WHEN sends > 0 THEN 'billed' WHEN claims > 0 THEN 'claim'"
        " ELSE furthest_queue END AS stage",
        "incoming_bills",
        "claims",
        "sends",
        "billed",
        "paid",
        f"CAST(billed - paid AS {MONEY_TOTAL_TYPE}) AS balance",
    )


def build_monthly_account_sketches(billing: DataFrame) -> DataFrame:
    """Count sends and build a mergeable HyperLogLog sketch of billed accounts per carrier and month."""
    return (
        billing.dropna(subset=[*ACCOUNT_KEY, "insurance_name", "created_at"])
        .groupBy("insurance_name", start_of_month("created_at").alias("bill_month"))
        .agg(
            F.count("*").alias("sends"),
            F.hll_sketch_agg(F.xxhash64(*ACCOUNT_KEY), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_accounts(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into send counts and distinct account estimates by carrier and month, carrier, and overall."""
    return sketches.rollup("insurance_name", "bill_month").agg(
        F.sum("sends").alias("sends"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts"),
    )


def run_account_estimates(warehouse: Warehouse) -> Result:
    """Publish monthly sketches of billed accounts and estimate distinct account counts from them."""
    sketches = warehouse.publish(
        "account_sketches", build_monthly_account_sketches(warehouse.table("billing"))
    )
    return Result(estimate_distinct_accounts(sketches.rows))
