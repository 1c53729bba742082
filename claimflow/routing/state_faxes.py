"""Maintain the per-state fax number table from files of ``state|fax`` lines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import timestamp
from claimflow.functions.text import format_fax, strip
from claimflow.operators.sequences import last_per_key
from claimflow.sources.schemas import STRING, TIMESTAMP, layout
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.text_files import LINE_ORDER, pipe_fields
from claimflow.sources.warehouse import Warehouse

TABLE = "state_fax"
STATE_FAX_SCHEMA = layout(state=STRING, fax=STRING, created_at=TIMESTAMP)


def build_initial_faxes(rules: DataFrame) -> DataFrame:
    """Build the table's seed rows from the last fax routing rule for each state."""
    state_rules = rules.filter("rule_set = 'state_fax' AND state IS NOT NULL").select(
        "rule_id", *STATE_FAX_SCHEMA.names
    )
    return last_per_key(state_rules, ["state"], ["rule_id"]).drop("rule_id")


def parse_updates(lines: DataFrame) -> DataFrame:
    """Parse one update per line, setting ``reason`` on malformed lines."""
    fields = pipe_fields()
    updates = lines.withColumns(
        {"state": strip(F.get(fields, 0)), "fax": strip(F.get(fields, 1))}
    )
    reason = F.when(F.size(fields) != 2, "not two fields").when(
        F.expr("'' IN (state, fax)"), "empty field"
    )
    return updates.withColumn("reason", reason)


def merge_faxes(
    existing: DataFrame, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert the latest valid update for each state, returning one row per state with the ``action`` taken."""
    valid = updates.filter("reason IS NULL").select("state", *LINE_ORDER, "fax")
    new_values = F.struct(
        format_fax("fax").alias("fax"), timestamp(run_time).alias("created_at")
    )
    latest = last_per_key(valid, ["state"], LINE_ORDER).select(
        "state", new_values.alias("new")
    )
    return (
        existing.selectExpr("state", "struct(fax, created_at) AS old")
        .join(latest, "state", "full")
        .selectExpr(
            "state",
            "coalesce(new, old).fax AS fax",
            "coalesce(new, old).created_at AS created_at",
            "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS action",
        )
    )


def run_state_fax_upsert(
    warehouse: Warehouse, lines: DataFrame, run_time: datetime
) -> Result:
    """Upsert fax numbers into the per-state table, seeding it from the routing rules if it doesn't exist."""
    has_table = warehouse.has(TABLE)
    existing = (
        warehouse.table(TABLE, STATE_FAX_SCHEMA)
        if has_table
        else build_initial_faxes(warehouse.table("routing_rules"))
    )
    updates = parse_updates(lines)
    quarantined_count = warehouse.quarantine("state_fax", updates)
    counters = {
        action: F.count_if(F.col("action") == action)
        for action in ("inserted", "updated", "kept")
    }
    merged = stage_with_counters(merge_faxes(existing, updates, run_time), counters)
    warehouse.publish(TABLE, merged.rows.drop("action"))
    return Result(merged.rows, merged.counts | {"quarantined": quarantined_count})
