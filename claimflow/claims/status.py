"""Statuses of a claim before it is billed (B) or cancelled (X)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.updates import delete_where

STATUS_READY = "PB"
STATUS_WAITING = "W"
ERROR = "E"


def is_ready() -> Column:
    """Return whether the claim will be sent in the next billing run."""
    return F.col("status") == STATUS_READY


def is_unsent() -> Column:
    """Return whether the claim has yet to be billed. Scheduled jobs modify only these claims."""
    return F.col("status").isin(STATUS_READY, STATUS_WAITING, ERROR)


def replace_unsent(claims: DataFrame, processed: DataFrame) -> DataFrame:
    """Replace the unsent claims with ``processed``. Columns added by processing are null for other claims."""
    return delete_where(claims, is_unsent()).unionByName(
        processed, allowMissingColumns=True
    )
