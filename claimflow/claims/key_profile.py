"""Profile how often each document key is absent, null, empty or populated, to expose legacy and misspelled keys."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.documents import with_document
from claimflow.sources.scratch import stage_with_counters


def profile_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of counts per table (``source``) and key (``field``) found in any of its documents."""
    tagged_tables = (
        table.select(F.lit(name).alias("source"), "content")
        for name, table in tables.items()
    )
    entries = (
        with_document(reduce(DataFrame.union, tagged_tables))
        .filter("doc IS NOT NULL")
        .selectExpr("source", "posexplode_outer(doc) AS (place, field, value)")
    )
    # Count each document at its first key to get the totals without a second decoding pass.
    key_counts = entries.groupBy("source", "field").agg(
        F.expr("count_if(value IS NULL)").alias("null_valued"),
        F.expr("count_if(value = '')").alias("empty_valued"),
        F.expr("count_if(value <> '')").alias("filled"),
        F.expr("count_if(coalesce(place, 0) = 0)").alias("documents_begun"),
    )
    totals = {
        name: F.sum(F.when(F.col("source") == name, F.col("documents_begun")))
        for name in tables
    }
    profile = stage_with_counters(key_counts, totals)
    document_counts = F.create_map(
        *(F.lit(item) for pair in profile.counts.items() for item in pair)
    )
    absent_count = document_counts[F.col("source")] - F.expr(
        "null_valued + empty_valued + filled"
    )
    return profile.rows.filter("field IS NOT NULL").select(
        "source",
        "field",
        absent_count.alias("absent"),
        "null_valued",
        "empty_valued",
        "filled",
    )
