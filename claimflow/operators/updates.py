"""Update, delete and upsert operators. Each takes the current version of a table and returns the next."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.functions import is_true
from claimflow.operators.joins import lookup_join


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the condition is true. All expressions are evaluated against the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def _with_source(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    value_columns = [name for name in source.columns if name not in keys]
    return (
        lookup_join(
            target,
            source.select(*keys, F.struct(*value_columns).alias("_source")),
            keys,
        ),
        value_columns,
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    only_if: Column | None = None,
) -> DataFrame:
    """Overwrite columns with the matching source row's values, including nulls. Source keys must be unique."""
    joined, value_columns = _with_source(target, source, keys)
    is_matched = F.col("_source").isNotNull()
    assignments = {name: F.col(f"_source.{name}") for name in value_columns}
    updated = update_where(
        joined, is_matched if only_if is None else is_matched & only_if, assignments
    )
    return updated.selectExpr(*target.columns)


def fill_nulls_from(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls from the matching source row, leaving other values unchanged. Source keys must be unique."""
    joined, value_columns = _with_source(target, source, keys)
    filled = joined.withColumns(
        {name: F.coalesce(name, f"_source.{name}") for name in value_columns}
    )
    return filled.selectExpr(*target.columns)


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert ``changes`` (one row per key), replacing any rows with the same key. Key matching is null-safe."""
    return lookup_join(
        target, changes.select(*keys), keys, "left_anti", match_nulls=True
    ).unionByName(changes)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match the schema, in schema order. Missing columns are added as null."""
    with_all_columns = df.withColumns(
        {name: F.lit(None) for name in schema.names if name not in df.columns}
    )
    return with_all_columns.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )
