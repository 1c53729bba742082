"""Predict how many days a carrier will take to pay an account, so overdue accounts can be followed up.

Carrier, sending method and claim type have multiplicative effects on the delay, so a ridge regression is
fitted to the log of the days. The log transform also keeps a few very late payments from dominating.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.billing.accounts import get_non_duplicate_payments
from claimflow.functions.dates import timestamp
from claimflow.functions.text import digits_only
from claimflow.models.linear import categorical_feature, train_and_reload, with_features
from claimflow.operators.sequences import first_per_key
from claimflow.sources.schemas import ACCOUNT_KEY
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.warehouse import Warehouse

TRAIN_BEFORE = datetime(2021, 9, 1)

# Regularization strength: a feature seen in about this many accounts has its effect shrunk by half.
PRIOR_ACCOUNTS = 1.0

_BILL_COLUMNS = ["insurance_name", "sending_method", "claim_type", "fax"]


def bill_features() -> Column:
    """Build feature tokens for an account's first bill. Soundex and fax number identify misspelled carriers."""
    features = F.array(
        categorical_feature("carrier", "insurance_name"),
        categorical_feature("sound", F.soundex(F.trim("insurance_name"))),
        categorical_feature("fax", F.right(digits_only("fax"), F.lit(10))),
        categorical_feature("method", "sending_method"),
        categorical_feature("party", "claim_type"),
    )
    return F.array_compact(features)


def build_account_examples(billing: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return each account's first-bill features and ``actual_days`` to first payment (null if unpaid or negative)."""
    order_by = ["created_at", "bill_id"]
    bills = billing.select(*ACCOUNT_KEY, *order_by, *_BILL_COLUMNS).dropna(
        subset=[*ACCOUNT_KEY, "created_at"]
    )
    paid = (
        get_non_duplicate_payments(settlements)
        .filter("charges > 0")
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("trans_date").alias("paid_on"))
    )
    days = F.datediff("paid_on", "created_at")
    return (
        first_per_key(bills, ACCOUNT_KEY, order_by)
        .join(paid, ACCOUNT_KEY, "left")
        .select(
            *ACCOUNT_KEY,
            "created_at",
            bill_features().alias("facts"),
            F.when(days >= 0, days).alias("actual_days"),
        )
    )


def run_payment_model(
    warehouse: Warehouse, train_before: datetime = TRAIN_BEFORE
) -> Result:
    """Train and save the days-to-payment model, then score later accounts with the reloaded model."""
    is_training = F.col("created_at") < timestamp(train_before)
    training_days = F.when(is_training, F.col("actual_days"))
    accounts = stage_with_counters(
        build_account_examples(
            warehouse.table("billing"), warehouse.table("settlements")
        ),
        {
            "training_accounts": F.count(training_days),
            "median_days": F.median(training_days),
        },
    )
    test_df = accounts.rows.filter(~is_training)
    predicted = F.lit(None).cast("double")
    if train_count := accounts.counts["training_accounts"]:
        train_df = accounts.rows.select(
            "facts", F.log1p(training_days).alias("label")
        ).dropna()
        estimator = LinearRegression(
            regParam=PRIOR_ACCOUNTS / train_count, standardization=False, tol=1e-4
        )
        test_df = train_and_reload(
            warehouse, "payment_days", estimator, train_df
        ).transform(with_features(test_df))
        predicted = F.expr("greatest(expm1(prediction), 0D)")

    actual = F.col("actual_days")
    error_metrics = {
        "mean_absolute_error": F.avg(F.abs(F.col("predicted_days") - actual)),
        "error_of_median": F.avg(F.abs(F.lit(accounts.counts["median_days"]) - actual)),
    }
    forecast = test_df.select(
        *ACCOUNT_KEY, predicted.alias("predicted_days"), "actual_days"
    )
    scored = warehouse.publish("payment_forecasts", forecast, error_metrics)
    return Result(scored.rows, accounts.counts | scored.counts)
