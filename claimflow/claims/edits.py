"""Apply staff-requested edits to the claims table from edit files, the change log or a list of claims."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.claims.changes import (
    CHANGE_KEY,
    EDITABLE_COLUMNS,
    apply_changes,
    group_changes_by_claim,
    read_change_log,
    get_current_values,
)
from claimflow.functions import is_true
from claimflow.functions.documents import encode, merge, build_patch
from claimflow.functions.values import read_key
from claimflow.operators.documents import doc, with_document
from claimflow.operators.joins import (
    MeasuredTable,
    left_lookup_join,
    lookup_join,
    stage_and_measure,
    inner_lookup_join,
)
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.text_files import LINE_ORDER, parse_key_list, pipe_fields
from claimflow.sources.warehouse import Warehouse


def parse_edits(lines: DataFrame, claims: DataFrame) -> DataFrame:
    """Parse ``pm_sk|column or document|field|value`` lines. Invalid lines get a rejection ``reason``."""
    fields = pipe_fields(limit=4)
    edits = lines.withColumns(
        {
            "pm_sk": read_key(F.get(fields, 0)),
            "target": F.get(fields, 1),
            "field": F.get(fields, 2),
            "value": F.get(fields, 3),
        }
    )
    target, field = F.col("target"), F.col("field")
    is_editable = ((target == "column") & field.isin(EDITABLE_COLUMNS)) | (
        (target == "document") & (field != "")
    )
    reason = (
        F.when(F.isnull("value"), "fewer than four fields")
        .when(F.isnull("pm_sk"), "key is not a number")
        .when(~is_true(is_editable), "not an editable field")
        .when(F.isnull("is_known"), "unknown claim")
    )
    known_keys = claims.selectExpr("pm_sk", "true AS is_known")
    return (
        lookup_join(edits, known_keys, ["pm_sk"])
        .withColumn("reason", reason)
        .drop("is_known")
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit per claim and field, with the number of valid edits in ``changes``."""
    return (
        edits.filter("reason IS NULL")
        .groupBy(*CHANGE_KEY)
        .agg(
            F.max(F.struct(*LINE_ORDER, "value")).alias("last"),
            F.count("*").alias("changes"),
        )
        .select(*CHANGE_KEY, "last.*", "changes")
    )


def load_edits(warehouse: Warehouse, lines: DataFrame) -> Result:
    """Parse edit files, quarantine invalid lines and return the latest edit per claim and field."""
    edits = stage_with_counters(
        parse_edits(lines, warehouse.table("pre_billing")),
        {"lines_read": F.count("*"), "lines_rejected": F.count("reason")},
    )
    warehouse.quarantine("claim_edits", edits.rows)
    return Result(get_latest_edits(edits.rows), edits.counts)


def publish_changes(
    warehouse: Warehouse, change_maps: MeasuredTable, run: str | None = None
) -> Result:
    """Apply per-claim change maps to the claims table, rewriting only the files that contain those claims."""

    def update_claims(claims: DataFrame) -> DataFrame:
        return apply_changes(left_lookup_join(claims, change_maps, ["pm_sk"]))

    keys = change_maps.for_join().select("pm_sk")
    return warehouse.revise(
        "pre_billing",
        keys,
        update_claims,
        {"claims_edited": F.count("column_changes")},
        run,
    )


def _publish_with_audit(warehouse: Warehouse, changes: DataFrame) -> Result:
    """Apply changes that are unique on ``CHANGE_KEY``, and return each field's old and new stored values."""
    change_maps = stage_and_measure(group_changes_by_claim(changes))
    before = warehouse.table("pre_billing")
    after = publish_changes(warehouse, change_maps)
    old_values = get_current_values(
        inner_lookup_join(before, change_maps, ["pm_sk"])
    ).withColumnRenamed("value", "old_value")
    new_values = get_current_values(
        inner_lookup_join(after.rows, change_maps, ["pm_sk"])
    ).withColumnRenamed("value", "new_value")
    return Result(old_values.join(new_values, CHANGE_KEY), after.counts)


def run_edits(warehouse: Warehouse, lines: DataFrame) -> Result:
    """Merge ordered edit files into the claims table, and return each field's old and new values."""
    edits = load_edits(warehouse, lines)
    applied = _publish_with_audit(warehouse, edits.rows)
    audit = applied.rows.join(edits.rows.select(*CHANGE_KEY, "changes"), CHANGE_KEY)
    return Result(audit, edits.counts | applied.counts)


def run_logged_changes(warehouse: Warehouse, run_date: date) -> Result:
    """Apply the changes deferred by the cleaning and correction runs for ``run_date``.

    The log is unordered, so fields with conflicting values are left unchanged and reported as disputed.
    """
    field_changes = (
        read_change_log(warehouse, run_date)
        .groupBy(*CHANGE_KEY)
        .agg(F.min("value").alias("value"), F.count("*").alias("logged_values"))
    )
    conflicts = field_changes.filter("logged_values > 1").drop("value")
    conflict_report = warehouse.publish(
        f"disputed_changes/{run_date}", conflicts, {"fields_disputed": F.count("*")}
    )
    applied = _publish_with_audit(warehouse, field_changes.filter("logged_values = 1"))
    return Result(applied.rows, applied.counts | conflict_report.counts)


def copy_key(
    claims: DataFrame, claim_keys: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Copy one document key to another for the claims in ``claim_keys``.

    Returns all claims, flagging the selected ones with ``is_listed``. If the source key is missing, the
    target key is set to null. Updated claims carry their new ``doc`` and the target's ``old_value``.
    """
    flagged = left_lookup_join(
        claims,
        stage_and_measure(claim_keys.withColumn("is_listed", F.lit(True))),
        ["pm_sk"],
    )
    updated = with_document(
        flagged, text=F.expr("if(is_listed, content, NULL)")
    ).withColumns(
        {
            "old_value": doc(target_key),
            "doc": merge("doc", build_patch({target_key: doc(source_key)})),
        }
    )
    return updated.withColumn("content", F.coalesce(encode("doc"), "content"))


def run_key_copy(
    warehouse: Warehouse,
    lines: DataFrame,
    source_key: str = "LX01_service_date",
    target_key: str = "vx_date_of_loss",
) -> Result:
    """Copy one document key to another on the listed claims. By default, this overwrites the date of loss."""
    claims = copy_key(
        warehouse.table("pre_billing"), parse_key_list(lines), source_key, target_key
    )
    published = warehouse.publish(
        "pre_billing", claims, {"claims_changed": F.count("doc")}
    )
    audit = claims.filter("is_listed AND doc IS NOT NULL").select(
        "pm_sk",
        "old_value",
        doc(target_key).alias("new_value"),
        F.size("doc").alias("key_count"),
    )
    return Result(audit, published.counts)
