"""Named queries that train a model and use it to score a time-based test set."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.models import assignee, payment_days, rejection
from claimflow.sources.warehouse import Warehouse


def predict_claim_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted rejection risk and actual outcome for each billed claim in the test set."""
    return rejection.run_rejection_model(Warehouse(spark, data_dir)).rows


def predict_days_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual days from first bill to payment for each account in the test set."""
    return payment_days.run_payment_model(Warehouse(spark, data_dir)).rows


def suggest_alert_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a team for each alert in the test set, based on its note."""
    return assignee.run_assignee_model(Warehouse(spark, data_dir)).rows
