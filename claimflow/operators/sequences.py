"""Order-dependent operators that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.sources.scratch import stage


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*order, *other_columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls sort first), using map-side partial aggregation."""
    return _one_per_key(df, keys, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order`` (nulls sort first), using map-side partial aggregation."""
    return _one_per_key(df, keys, order, F.max)


def with_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows by ``order`` into roughly equal blocks and add the partition id as ``block``.

    Range boundaries are sampled, so the result is staged to ensure that retried tasks see the same boundaries.
    """
    return stage(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def with_nearest_non_null(
    df: DataFrame,
    output_column: str,
    value: Column,
    *,
    by: Sequence[str],
    order: Sequence[str],
    block: Column,
    following: bool = False,
) -> DataFrame:
    """Add the nearest non-null value from the group's preceding rows, or its following rows if ``following``.

    ``block`` must split each group into ordered ranges of bounded size. The row-level window runs within
    each block, and only one value per block is carried over to other blocks.
    """
    sort_direction, boundary_agg = (
        (F.desc, F.min_by) if following else (F.asc, F.max_by)
    )

    def last_non_null(
        column: str, partition_by: str, order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(partition_by).orderBy(
            *map(sort_direction, order_by)
        )
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_key = F.struct(F.struct(*by).alias("group"), block.alias("block"))
    keyed = df.withColumns({"_piece": block_key, "_value": value})
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(*order))
    carryover = (
        keyed.groupBy("_piece")
        .agg(boundary_agg("_value", sort_key).alias("_value"))
        .select(
            "_piece",
            last_non_null("_value", "_piece.group", ["_piece.block"]).alias(
                "_passed_on"
            ),
        )
        .filter("_passed_on IS NOT NULL")
    )
    return (
        keyed.withColumn(output_column, last_non_null("_value", "_piece", order))
        .join(carryover, "_piece", "left")
        .withColumn(output_column, F.coalesce(output_column, "_passed_on"))
        .drop("_piece", "_value", "_passed_on")
    )


def number_rows(df: DataFrame, output_column: str, order: Sequence[str]) -> DataFrame:
    """Add a zero-based global row number. ``order`` must have no ties. Only partition row counts are collected."""
    partitioned = with_range_blocks(df, order)
    block_sizes = dict(partitioned.groupBy("block").count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=0,
    )
    block_offset = F.lit(list(offsets)).cast("array<bigint>")[F.col("block")]
    row_number = F.row_number().over(Window.partitionBy("block").orderBy(*order))
    return partitioned.withColumn(output_column, block_offset + row_number - 1).drop(
        "block"
    )
