"""Deferred claim changes and the daily change log.

A change sets either a claim column or a key in the claim's document. The log stores one row per change
(pm_sk, target, field, value). On a claim row, changes are held in two map columns: ``column_changes``
and ``document_changes``.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import date_literal
from claimflow.functions.documents import merge, transform_document
from claimflow.operators.documents import with_document
from claimflow.sources.schemas import DATE, LONG, STRING, layout
from claimflow.sources.warehouse import Warehouse

EDITABLE_COLUMNS = ["status", "note"]
CHANGE_KEY = ["pm_sk", "target", "field"]
CHANGE_LOG_SCHEMA = layout(
    run_date=DATE, pm_sk=LONG, target=STRING, field=STRING, value=STRING
)


def explode_changes(claims: DataFrame) -> DataFrame:
    """Explode the claims' change maps into one row per change."""
    return claims.selectExpr(
        "pm_sk",
        "stack(2, 'column', column_changes, 'document', document_changes) AS (target, changes)",
    ).selectExpr("pm_sk", "target", "explode(changes) AS (field, value)")


def group_changes_by_claim(changes: DataFrame) -> DataFrame:
    """Aggregate change rows into the two change maps per claim. Rows must be unique on ``CHANGE_KEY``."""
    change_maps = (
        F.expr(
            f"map_from_entries(sort_array(collect_list(struct(field, value)) FILTER (WHERE target = '{target}')))"
        ).alias(f"{target}_changes")
        for target in ("column", "document")
    )
    return changes.groupBy("pm_sk").agg(*change_maps)


def apply_changes(claims: DataFrame) -> DataFrame:
    """Apply each claim's change maps. Only documents with changes are decoded."""
    updated_columns = {
        name: F.coalesce(F.col("column_changes")[name], name)
        for name in EDITABLE_COLUMNS
    }
    patched = transform_document(
        "content", lambda document: merge(document, F.col("document_changes"))
    )
    content = F.when(F.size("document_changes") > 0, patched).otherwise(
        F.col("content")
    )
    return claims.withColumns({**updated_columns, "content": content})


def get_current_values(claims: DataFrame) -> DataFrame:
    """Return the same rows as ``explode_changes``, but with each field's current value in the table.

    Document changes are omitted for claims that have no document.
    """
    column_values = F.create_map(
        *(item for name in EDITABLE_COLUMNS for item in (F.lit(name), name))
    )
    document = F.col("doc")
    document_values = F.transform_values(
        "document_changes", lambda key, _: document[key]
    )
    current = with_document(claims).withColumns(
        {
            "column_changes": F.transform_values(
                "column_changes", lambda name, _: column_values[name]
            ),
            "document_changes": F.when(document.isNotNull(), document_values),
        }
    )
    return explode_changes(current)


def log_changes(warehouse: Warehouse, changes: DataFrame, run_date: date) -> int:
    """Append changes not already in the log for ``run_date``, and return the number appended."""
    log_entries = changes.select(
        date_literal(run_date).alias("run_date"), *CHANGE_KEY, "value"
    )
    return warehouse.append_new(f"change_log/{run_date}", log_entries)


def read_change_log(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Read the change log for ``run_date``."""
    return warehouse.table(f"change_log/{run_date}", CHANGE_LOG_SCHEMA)
