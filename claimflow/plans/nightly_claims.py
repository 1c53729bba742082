"""Nightly pipeline that prepares claims for billing: add diagnosis descriptions, route, clean and publish.

Only unsent claims can change, so the stages process only those. Each stage checkpoints its output, and a
rerun after an interruption resumes from the last checkpoint. The full table is written only once, at the
end.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.claims.changes import apply_changes, explode_changes, log_changes
from claimflow.claims.cleaning import clean_documents, outcome_counters
from claimflow.claims.diagnoses import resolve_descriptions, merge_descriptions
from claimflow.claims.status import is_ready, is_unsent, replace_unsent
from claimflow.functions.documents import decode_keys, encode
from claimflow.operators.documents import compute_once
from claimflow.routing.faxes import check_and_route, routing_counters
from claimflow.sources.parallelism import run_concurrently
from claimflow.sources.scratch import Counters, Result
from claimflow.sources.text_files import json_lines_writer
from claimflow.sources.warehouse import Warehouse


def _describe_stage(
    warehouse: Warehouse, claims: DataFrame
) -> tuple[DataFrame, Counters]:
    with_descriptions = merge_descriptions(
        claims, resolve_descriptions(warehouse, claims).rows
    )
    return with_descriptions, {"described": F.count_if("is_described")}


def _route_stage(warehouse: Warehouse, claims: DataFrame) -> tuple[DataFrame, Counters]:
    return check_and_route(warehouse, claims).rows, routing_counters()


def _clean_stage(warehouse: Warehouse, claims: DataFrame) -> tuple[DataFrame, Counters]:
    """Clean ready claims. Logged changes are applied to the table; only the ``outgoing`` text is normalized."""
    should_clean = is_ready() & decode_keys("content", ["claim_type"]).isNotNull()
    content = F.expr("if(is_cleaned, content, NULL)")
    cleaned = clean_documents(
        compute_once(claims, "is_cleaned", should_clean),
        content,
        warehouse.code_set("zip9"),
    )
    with_outcome = cleaned.withColumns(
        {
            "outcome": F.expr("if(is_cleaned, outcome, NULL)"),
            "outgoing": F.when(F.col("outcome") == "pass", encode("doc")),
        }
    )
    return apply_changes(with_outcome).drop("doc", "reason"), outcome_counters()


STAGES = {"described": _describe_stage, "routed": _route_stage, "cleaned": _clean_stage}


def run_nightly(warehouse: Warehouse, run_date: date) -> Result:
    """Add diagnosis descriptions, route faxes and clean ready claims, then publish the claims table.

    Returns the table with each cleaned claim's ``outcome``. Rerunning a completed date changes nothing.
    """
    run_id = f"nightly_{run_date}"
    claims = warehouse.table("pre_billing")
    # Checkpoints are tied to the input table version, and are recomputed if another job has published a
    # new version since the interruption.
    published_runs = [
        version.run for version in warehouse.history("pre_billing").complete()
    ]
    attempt_id = f"after_{published_runs.index(run_id) if run_id in published_runs else len(published_runs)}_versions"

    staged, counts = warehouse.claims().filter(is_unsent()), {}
    for stage_name, build_stage in STAGES.items():
        table = f"nightly/{run_date}/{stage_name}"
        checkpoint = warehouse.finished(table, attempt_id)
        if checkpoint is None:
            checkpoint = warehouse.publish(
                table,
                *build_stage(warehouse, staged.selectExpr(*claims.columns)),
                attempt_id,
            )
        staged, counts = checkpoint.rows, counts | checkpoint.counts

    outgoing = staged.filter("outcome = 'pass'").selectExpr("outgoing AS content")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export(
            f"clean_claims/{run_date}", json_lines_writer(outgoing), run_id
        ),
        lambda: log_changes(warehouse, explode_changes(staged), run_date),
    )
    all_claims = replace_unsent(claims, staged.selectExpr(*claims.columns, "outcome"))
    warehouse.publish("pre_billing", all_claims, run=run_id)
    return Result(all_claims, counts)
