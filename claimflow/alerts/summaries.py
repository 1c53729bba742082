"""Summary reports on the alerts table by date, age, team and carrier."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.alerts.feed import ALERT_KEY
from claimflow.functions.dates import age_in_days, start_of_month
from claimflow.functions.text import (
    contains_ignoring_case,
    empty_to_null,
    concat_distinct,
    strip,
)
from claimflow.functions.values import format_dollars, sum_money
from claimflow.operators.joins import lookup_join


def normalized_team_name() -> Column:
    """Return the assigned team name, trimmed and lowercased, or null if the alert is unassigned."""
    return empty_to_null(F.lower(strip("assigned")))


def get_alerts_for_claims(alerts: DataFrame, claim_keys: DataFrame) -> DataFrame:
    """Return all alerts, open or closed, for the given claims, newest first."""
    matched_alerts = lookup_join(alerts, claim_keys, ["pm_sk"], "left_semi")
    return matched_alerts.orderBy(
        F.desc_nulls_first("effective_date"), *ALERT_KEY, "created_at"
    )


def summarize_by_status(alerts: DataFrame, team: str) -> DataFrame:
    """Count alerts and list their distinct notes by date and status, for one team versus all others."""
    team_group = F.when(contains_ignoring_case("assigned", team), "own").otherwise(
        "others"
    )
    group_columns = ["side", "effective_date", "processed"]
    note_counts = (
        alerts.filter("assigned IS NOT NULL")
        .withColumn("side", team_group)
        .groupBy(*group_columns, "note")
        .count()
    )
    return note_counts.groupBy(*group_columns).agg(
        F.sum("count").alias("bills"), concat_distinct("note", ";   ").alias("notes")
    )


def compute_aging_buckets(alerts: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open alerts by team and aging bucket, counting each claim's charges once per bucket."""
    age = age_in_days("effective_date", as_of)
    bucket = (
        F.when(age < 30, "0-29")
        .when(age < 90, "30-89")
        .when(age < 365, "90-364")
        .when(age.isNotNull(), "365+")
        .otherwise("unknown")
    )
    per_claim = (
        alerts.filter("NOT processed")
        .groupBy(normalized_team_name().alias("team"), bucket.alias("bucket"), "pm_sk")
        .agg(F.count("*").alias("alerts"), F.max("charges").alias("charges"))
    )
    per_bucket = per_claim.groupBy("team", "bucket").agg(
        F.sum("alerts").alias("open_alerts"),
        F.count("pm_sk").alias("claims"),
        sum_money(F.expr("if(pm_sk IS NULL, NULL, charges)")).alias("charges"),
    )
    return per_bucket.withColumn(
        "charges_text", format_dollars("charges", grouped=True)
    )


def compute_resolution_times(alerts: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of days to close an alert, by team and code.

    Percentiles are exact. They are computed from a histogram with one row per duration rather than per alert.
    """
    histogram = (
        alerts.withColumns(
            {
                "team": normalized_team_name(),
                "days": F.datediff("processed_at", "effective_date"),
            }
        )
        .filter("processed AND days >= 0")
        .groupBy("team", "code", "days")
        .agg(F.count("*").alias("alerts"))
    )
    window = Window.partitionBy("team", "code")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("alerts").over(window.orderBy("days")),
            "total": F.sum("alerts").over(window),
        }
    )
    return cumulative.groupBy("team", "code").agg(
        F.sum("alerts").alias("closed_alerts"),
        F.expr("sum(days * alerts) / sum(alerts)").alias("mean_days"),
        F.expr("min(days) FILTER (WHERE 2 * so_far >= total)").alias("median_days"),
        F.expr("min(days) FILTER (WHERE 10 * so_far >= 9 * total)").alias("p90_days"),
    )


def compute_rejection_rates(
    claims: DataFrame, billing: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Compute the share of claims with an alert and the most frequent code, by carrier and first bill month."""
    first_bill_months = (
        billing.filter("created_at IS NOT NULL")
        .groupBy("pm_sk")
        .agg(start_of_month(F.min("created_at")).alias("bill_month"))
    )
    # After the left join, each claim has exactly one row with a null code. Those rows provide the totals.
    alert_codes = alerts.selectExpr(
        "pm_sk", "explode(array(code, NULL)) AS code", "true AS alerted"
    ).distinct()
    per_code = (
        claims.select("pm_sk", "insurance_name")
        .join(first_bill_months, "pm_sk")
        .join(alert_codes, "pm_sk", "left")
        .groupBy("insurance_name", "bill_month", "code")
        .agg(F.count("*").alias("claims"), F.count("alerted").alias("alerted"))
    )
    per_month = per_code.groupBy("insurance_name", "bill_month").agg(
        F.expr("sum(claims) FILTER (WHERE code IS NULL)").alias("billed_claims"),
        F.expr("sum(alerted) FILTER (WHERE code IS NULL)").alias("alerted_claims"),
        F.expr("min(struct(-claims, code)) FILTER (WHERE code IS NOT NULL)").alias(
            "top"
        ),
    )
    return per_month.selectExpr(
        "* EXCEPT (top)",
        "alerted_claims / billed_claims AS rate",
        "top.code AS top_code",
    )
