"""Helpers for numbers and dates stored as strings in documents and files. Invalid input parses to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column
from claimflow.functions.text import format_template

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def read_key(text: ColumnOrName) -> Column:
    """Parse a key of 1 to 18 digits."""
    return _null_unless_matches(text, r"\d{1,18}").cast("bigint")


def parse_count(text: ColumnOrName) -> Column:
    """Parse a count of 1 to 9 digits."""
    return _null_unless_matches(text, r"\d{1,9}").cast("int")


def read_amount(text: ColumnOrName) -> Column:
    """Parse an amount with an optional minus sign, 1 to 12 digits and up to two decimal places."""
    return _null_unless_matches(text, r"-?\d{1,12}(\.\d{1,2})?").cast(MONEY_TYPE)


def read_date(text: ColumnOrName) -> Column:
    """Parse a valid eight-digit date in yyyyMMdd format."""
    return F.try_to_date(_null_unless_matches(text, r"(?!0000)\d{8}"), "yyyyMMdd")


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts, returning 0 instead of null when there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def format_dollars(amount: ColumnOrName, *, grouped: bool = False) -> Column:
    """Format as whole dollars: ``$1235``, or ``$1,235`` if ``grouped``.

    Rounds half away from zero. Null becomes ``$``.
    """
    dollars = F.round(amount)
    return format_template(
        "${}", F.format_number(dollars, 0) if grouped else dollars.cast("string")
    )


def relative_gap(total: ColumnOrName, parts_sum: ColumnOrName) -> Column:
    """Return the absolute difference between ``total`` and ``parts_sum``, relative to that sum; null if it is 0."""
    total = as_column(total)
    parts_sum = as_column(parts_sum)
    return F.try_divide(
        F.abs(total - parts_sum).cast("double"), parts_sum.cast("double")
    )
