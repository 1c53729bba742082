"""Consistency checks of sends and alerts against the claims they reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.values import read_amount
from claimflow.operators.documents import with_document
from claimflow.operators.joins import lookup_join

DENORMALIZED_COLUMNS = ["src_sk", "cust_id", "pat_acct", "claim_num", "insurance_name"]


def find_inconsistencies(
    billing: DataFrame, alerts: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return the ``bad_rows`` count and earliest creation time per ``source`` table, claim and ``problem``.

    A problem is no_key, unknown_claim, never_billed (alerts only), or the name of a column that does not
    match the claim. Charges are compared with the document's total. Nulls never count as mismatches.
    Documents are decoded before the joins, so only the compared values are shuffled.
    """
    compared_columns = [*DENORMALIZED_COLUMNS, "charges"]
    billed_keys = billing.selectExpr("pm_sk", "true AS is_billed").distinct()
    claim_struct = F.struct(
        *DENORMALIZED_COLUMNS, read_amount("doc.total_charges").alias("charges")
    ).alias("claim")
    claim_lookup = (
        with_document(claims, ["total_charges"])
        .select("pm_sk", claim_struct)
        .join(billed_keys, "pm_sk", "left")
    )
    billing_rows, alert_rows = (
        df.select(
            F.lit(source).alias("source"), "pm_sk", "created_at", *compared_columns
        )
        for source, df in [("billing", billing), ("alerts", alerts)]
    )
    checks = {
        "no_key": "pm_sk IS NULL",
        "unknown_claim": "pm_sk IS NOT NULL AND claim IS NULL",
        "never_billed": "claim IS NOT NULL AND is_billed IS NULL",
        **{name: f"{name} <> claim.{name}" for name in compared_columns},
    }
    problems = F.array_compact(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in checks.items())
        )
    )
    return (
        lookup_join(billing_rows.union(alert_rows), claim_lookup, ["pm_sk"])
        .withColumn("problem", F.explode(problems))
        .groupBy("source", "pm_sk", "problem")
        .agg(F.count("*").alias("bad_rows"), F.min("created_at").alias("first_seen"))
    )
