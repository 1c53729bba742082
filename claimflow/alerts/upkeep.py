"""Maintenance jobs for the alerts table: backfill, load rollback, backup, restore and migration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.alerts.ingest import get_claim_details
from claimflow.functions.dates import is_on_day
from claimflow.operators.documents import distinct_claim_keys
from claimflow.operators.updates import conform_to_schema, delete_where, fill_nulls_from
from claimflow.sources.schemas import SCHEMAS, SchemaError
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse

ALERTS_SCHEMA = SCHEMAS["alerts"]
BACKUP_TABLE = "alerts_backup"


def backfill_claim_fields(alerts: DataFrame, claims: DataFrame) -> DataFrame:
    """Backfill a null line of business or workers' compensation flag; ``filled`` counts the fields filled."""
    null_count = F.expr("int(vx_carrier_lob IS NULL) + int(work_comp_flag IS NULL)")
    details = get_claim_details(
        claims, distinct_claim_keys(alerts.filter(null_count > 0))
    ).drop("claim_type")
    backfilled = fill_nulls_from(
        alerts.withColumn("gaps_before", null_count), details, ["pm_sk"]
    )
    return backfilled.withColumn("filled", F.col("gaps_before") - null_count).drop(
        "gaps_before"
    )


def run_backfill(warehouse: Warehouse) -> Result:
    """Backfill missing claim fields from claim documents for all alerts, regardless of age."""
    alerts = backfill_claim_fields(
        warehouse.table("alerts"), warehouse.table("pre_billing")
    )
    published = warehouse.publish(
        "alerts", alerts, {"alerts_filled": F.expr("count_if(filled > 0)")}
    )
    return Result(alerts, published.counts)


def run_undo_load(warehouse: Warehouse, run_date: date) -> Result:
    """Delete the alerts created on ``run_date`` so that a bad feed can be reloaded."""
    alerts = warehouse.table("alerts")
    is_from_run_date = is_on_day("created_at", run_date)
    published = warehouse.publish(
        "alerts", delete_where(alerts, is_from_run_date), {"remaining": F.count("*")}
    )
    return Result(
        published.rows,
        published.counts | {"deleted": alerts.filter(is_from_run_date).count()},
    )


def run_backup(warehouse: Warehouse) -> Result:
    """Replace the backup with a full copy of the alerts table."""
    return warehouse.publish(
        BACKUP_TABLE, warehouse.table("alerts"), {"backed_up": F.count("*")}
    )


def run_restore(warehouse: Warehouse) -> Result:
    """Replace the alerts table with a full copy of its backup."""
    return warehouse.publish(
        "alerts",
        warehouse.table(BACKUP_TABLE, ALERTS_SCHEMA),
        {"restored": F.count("*")},
    )


def run_migration(
    warehouse: Warehouse, old_table: str, column_order: Sequence[str] | None = None
) -> Result:
    """Append the rows of a legacy table with a narrower schema to the alerts table.

    The legacy table is left unchanged, and the migration is idempotent.
    """
    legacy_alerts = warehouse.table(old_table)
    if unknown_columns := [
        name for name in legacy_alerts.columns if name not in ALERTS_SCHEMA.names
    ]:
        raise SchemaError(
            f"Migrating {old_table} would lose its columns {', '.join(unknown_columns)}"
        )
    if not warehouse.has("alerts"):
        warehouse.publish(
            "alerts", conform_to_schema(legacy_alerts.limit(0), ALERTS_SCHEMA)
        )
    merged = warehouse.table("alerts").unionByName(
        conform_to_schema(legacy_alerts, ALERTS_SCHEMA)
    )
    reordered = merged.selectExpr(*(column_order or ALERTS_SCHEMA.names))
    return warehouse.publish(
        "alerts", reordered, {"alerts": F.count("*")}, run=f"from_{old_table}"
    )
