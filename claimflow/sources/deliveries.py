"""Upsert incoming Parquet deliveries of new and changed rows into a warehouse table."""

import hashlib
import posixpath
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.joins import (
    left_lookup_join,
    bloom_prefilter,
    stage_and_measure,
    inner_lookup_join,
)
from claimflow.sources.schemas import SCHEMAS, check_layout
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.warehouse import Warehouse


def _load_delivery(
    warehouse: Warehouse, table: str, key: Sequence[str], path: str
) -> tuple[DataFrame, str]:
    """Return a delivery's valid rows, deduplicated by key, and a run ID hashed from its file name and content."""
    df = warehouse.spark.read.parquet(path)
    check_layout(table, df.schema)
    df = df.select(SCHEMAS[table].names)
    row = F.struct(*SCHEMAS[table].names)
    grouped = (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.min(row).alias("row"), F.max(row).alias("other"))
    )
    counters = {
        "disputed": F.count_if("is_disputed"),
        "digest": F.bit_xor(F.xxhash64(F.to_json("row"))),
    }
    deduplicated = stage_with_counters(
        grouped.selectExpr(*key, "row", "row <> other AS is_disputed"), counters
    )

    null_key_rows = df.filter(" OR ".join(f"{column} IS NULL" for column in key))
    rejected = null_key_rows.withColumn("reason", F.lit("no key"))
    if deduplicated.counts["disputed"]:
        conflicts = inner_lookup_join(
            df,
            stage_and_measure(deduplicated.rows.filter("is_disputed").select(*key)),
            key,
        )
        rejected = rejected.unionByName(
            conflicts.withColumn("reason", F.lit("differing rows for one key"))
        )
    file_name = posixpath.basename(path.rstrip("/"))
    warehouse.append_new(
        f"quarantine/{table}_deliveries",
        rejected.withColumn("delivery", F.lit(file_name)),
    )
    fingerprint = hashlib.sha256(
        f"{file_name} {deduplicated.counts['digest']}".encode()
    ).hexdigest()[:16]
    return (
        deduplicated.rows.filter("NOT is_disputed").select("row.*"),
        f"delivery_{fingerprint}",
    )


def replace_by_key(
    stored: DataFrame, arrived: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``arrived`` into ``stored`` by key, without shuffling unaffected rows."""
    flagged = left_lookup_join(
        stored, stage_and_measure(arrived.selectExpr(*key, "true AS is_replaced")), key
    )
    return (
        flagged.filter("is_replaced IS NULL")
        .select(stored.columns)
        .unionByName(arrived)
    )


def run_merge(
    warehouse: Warehouse, table: str, key: Sequence[str], deliveries: Sequence[str]
) -> Result:
    """Upsert Parquet deliveries into a table, in order: insert new keys and replace existing rows in full.

    Exact duplicates are dropped. Rows with a null key, and conflicting rows for a key within one delivery,
    are quarantined. Each delivery creates one table version. Deliveries already merged are skipped, so
    replaying an old one cannot revert newer data. Returns the table with each row's ``action``.
    """
    before = warehouse.table_or_empty(table, SCHEMAS[table])
    merged_deliveries = [before.limit(0)]
    for path in deliveries:
        incoming, run_id = _load_delivery(warehouse, table, key, path)
        if not warehouse.finished(table, run_id):
            warehouse.revise(
                table,
                incoming.select(*key),
                partial(replace_by_key, arrived=incoming, key=key),
                run=run_id,
            )
            merged_deliveries.append(incoming)

    upserted_keys = stage_and_measure(
        reduce(DataFrame.union, merged_deliveries).select(*key).distinct()
    )
    existing_keys = bloom_prefilter(before, upserted_keys, key).selectExpr(
        *key, "'updated' AS action"
    )
    actions = stage_and_measure(
        upserted_keys.rows.join(existing_keys, list(key), "left").fillna(
            {"action": "inserted"}
        )
    )
    after = left_lookup_join(
        warehouse.table_or_empty(table, SCHEMAS[table]), actions, key
    ).fillna({"action": "kept"})
    counts = dict.fromkeys(["inserted", "updated", "kept"], 0) | dict(
        after.groupBy("action").count().collect()
    )
    return Result(after.select(*before.columns, "action"), counts)
