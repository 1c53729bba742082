"""Column expressions for text, typed values, dates and claim documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false, so that it can be negated safely."""
    return as_column(condition).eqNullSafe(True)
