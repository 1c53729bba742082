"""Reassign alerts to other teams using an ordered list of edits: ``pm_sk|current team|new team|note|code``.

Edits apply sequentially, so an alert may go through a chain of reassignments. The chains are resolved
on the edits first, so the alerts table needs only one join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import empty_to_null
from claimflow.functions.values import read_key
from claimflow.operators.joins import lookup_join
from claimflow.operators.sequences import first_per_key, with_nearest_non_null
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.text_files import LINE_ORDER, line_block, pipe_fields
from claimflow.sources.warehouse import Warehouse


def parse_reassignments(lines: DataFrame) -> DataFrame:
    """Parse one edit per line. An empty note or code means no change; malformed lines get a ``reason``."""
    fields = pipe_fields()
    edits = lines.withColumns(
        {
            "pm_sk": read_key(F.get(fields, 0)),
            "team": F.get(fields, 1),
            "new_team": F.get(fields, 2),
            "new_note": empty_to_null(F.get(fields, 3)),
            "new_code": empty_to_null(F.get(fields, 4)),
        }
    )
    reason = F.when(F.size(fields) != 5, "not five fields").when(
        F.isnull("pm_sk"), "key is not a number"
    )
    return edits.withColumn("reason", reason)


def _link_successive_edits(edits: DataFrame) -> DataFrame:
    """Link each edit to the ``next`` edit of the same claim whose source team is this edit's target team."""
    endpoints = edits.withColumn("position", F.struct(*LINE_ORDER)).selectExpr(
        "*", "stack(2, false, team, true, new_team) AS (is_giving, end_team)"
    )
    linked = with_nearest_non_null(
        endpoints,
        "next",
        F.expr("if(is_giving, NULL, position)"),
        by=["pm_sk", "end_team"],
        order=[*LINE_ORDER, "is_giving"],
        block=line_block(),
        following=True,
    )
    return linked.filter("is_giving").selectExpr(
        "position",
        "pm_sk",
        "team",
        "new_team",
        "new_note",
        "new_code",
        "1 AS edits",
        "next",
    )


def _resolve_edit_chains(links: DataFrame) -> DataFrame:
    """Merge each edit with all its successors by pointer jumping, doubling the resolved length per iteration."""
    while True:
        staged = stage_with_counters(links, {"unfinished": F.count("next")})
        if not staged.counts["unfinished"]:
            return staged.rows
        successors = staged.rows.selectExpr("position AS next", "struct(*) AS later")
        extended = lookup_join(staged.rows, successors, ["next"], "inner").selectExpr(
            "position",
            "pm_sk",
            "team",
            "later.new_team",
            "coalesce(later.new_note, new_note) AS new_note",
            "coalesce(later.new_code, new_code) AS new_code",
            "edits + later.edits AS edits",
            "later.next",
        )
        links = staged.rows.filter("next IS NULL").unionByName(extended)


def reassign(alerts: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the edits and return all alerts with their ``old_assigned`` team and number of applied ``edits``."""
    chains = _resolve_edit_chains(
        _link_successive_edits(edits.filter("reason IS NULL"))
    ).drop("next")
    net_changes = first_per_key(
        chains, ["pm_sk", "team"], ["position"]
    ).withColumnRenamed("team", "old_assigned")
    joined = lookup_join(
        alerts.withColumn("old_assigned", F.col("assigned")),
        net_changes,
        ["pm_sk", "old_assigned"],
    )
    updated = joined.withColumns(
        {
            "assigned": F.coalesce("new_team", "assigned"),
            "note": F.coalesce("new_note", "note"),
            "code": F.coalesce("new_code", "code"),
        }
    )
    return updated.selectExpr(
        *alerts.columns, "old_assigned", "coalesce(edits, 0) AS edits"
    )


def run_reassignment(warehouse: Warehouse, lines: DataFrame) -> Result:
    """Apply reassignment files to the alerts table and return the affected alerts."""
    edits = parse_reassignments(lines)
    quarantined_count = warehouse.quarantine("reassignments", edits)
    alerts = reassign(warehouse.table("alerts"), edits)
    published = warehouse.publish(
        "alerts", alerts, {"reassigned": F.expr("count_if(edits > 0)")}
    )
    return Result(
        alerts.filter("edits > 0"),
        published.counts | {"quarantined": quarantined_count},
    )
