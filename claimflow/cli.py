"""Command-line interface: one subcommand per job, and ``query`` for the named queries.

Each subcommand's options are derived from its job function's signature, so the two stay in sync.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from claimflow.alerts import aging, closing, ingest, reassignment, upkeep
from claimflow.billing import accounts
from claimflow.catalog import get_named_queries
from claimflow.claims import cleaning, corrections, diagnoses, edits, lines, typed
from claimflow.defaults import utc_now
from claimflow.enrollment import profiles, rosters
from claimflow.held_bills import queues, repair, worklist
from claimflow.masking import delivery, export
from claimflow.models import assignee, payment_days, rejection
from claimflow.plans import daily_alerts, nightly_claims, outgoing_claims
from claimflow.routing import faxes, resends, state_faxes
from claimflow.session import build_session
from claimflow.sources import deliveries, inbox, jdbc
from claimflow.sources.schemas import SCHEMAS
from claimflow.sources.text_files import csv_writer, read_lines
from claimflow.sources.warehouse import Warehouse
from claimflow.streaming import alerts as alert_streams
from claimflow.streaming import bills as bill_streams
from claimflow.streaming import claims as claim_streams
from claimflow.streaming.runner import read_parquet_stream, read_text_stream


@dataclass(frozen=True)
class Job:
    """A job function, a description of its input files, and the fixed arguments its subcommand passes."""

    function: Callable
    reads: str = ""
    fixed: dict = field(default_factory=dict)


JOBS = {
    "nightly-claims": Job(nightly_claims.run_nightly),
    "outgoing-claims": Job(outgoing_claims.run_outgoing_claims, "JSON-lines claims"),
    "clean-claims": Job(cleaning.run_cleaning, "JSON-lines claims"),
    "correct-claims": Job(corrections.run_corrections, "JSON-lines claims"),
    "apply-edits": Job(edits.run_edits, "edits"),
    "apply-logged-changes": Job(edits.run_logged_changes),
    "copy-key": Job(edits.run_key_copy, "lists of claim keys"),
    "describe-diagnoses": Job(diagnoses.run_descriptions),
    "load-typed-claims": Job(typed.run_typed_load),
    "unfold-service-lines": Job(lines.run_service_lines),
    "route-faxes": Job(faxes.run_routing),
    "review-resends": Job(resends.run_resend_review, "lists of claim keys"),
    "resend-by-edi": Job(resends.run_resend_by_edi, "lists of claim keys"),
    "resend-by-fax": Job(resends.run_resend_by_fax, "lists of claim keys"),
    "upsert-state-faxes": Job(state_faxes.run_state_fax_upsert, "lines of state|fax"),
    "stage-held-bills": Job(worklist.run_worklist),
    "repair-held-bills": Job(repair.run_repairs),
    "build-crosswalk": Job(repair.run_crosswalk),
    "reconcile-queues": Job(queues.run_reconciliation),
    "daily-alerts": Job(daily_alerts.run_daily_alerts, "the alert feed"),
    "ingest-alerts": Job(ingest.run_ingest, "the alert feed"),
    "report-open-alerts": Job(aging.run_open_alert_report),
    "resolve-alerts": Job(closing.run_resolve, "lists of claim keys"),
    "close-billed-alerts": Job(closing.run_close_confirmed, "lists of claim keys"),
    "reassign-alerts": Job(reassignment.run_reassignment, "reassignments"),
    "backfill-alerts": Job(upkeep.run_backfill),
    "undo-alert-load": Job(upkeep.run_undo_load),
    "back-up-alerts": Job(upkeep.run_backup),
    "restore-alerts": Job(upkeep.run_restore),
    "migrate-alerts": Job(upkeep.run_migration),
    "export-masked-claims": Job(export.run_export),
    "deliver-masked-export": Job(delivery.run_delivery),
    **{
        f"enroll-{kind}": Job(
            rosters.run_roster_load, f"rosters of {kind}", {"layout": layout}
        )
        for kind, layout in rosters.LAYOUTS.items()
    },
    "backfill-enrollment": Job(profiles.run_backfill),
    "sketch-accounts": Job(accounts.run_account_estimates),
    "predict-rejections": Job(rejection.run_rejection_model),
    "predict-payment-days": Job(payment_days.run_payment_model),
    "suggest-assignees": Job(assignee.run_assignee_model),
    "file-in-inbox": Job(inbox.run_filing, "any kind"),
    "merge-deliveries": Job(deliveries.run_merge),
    "import-table": Job(jdbc.run_import),
    "stream-cleaning": Job(claim_streams.stream_cleaning, "JSON-lines claims"),
    "stream-edits": Job(claim_streams.stream_edits, "edits"),
    "stream-alert-feed": Job(alert_streams.stream_feed, "the alert feed"),
    "stream-rebilling": Job(alert_streams.stream_rebilling, "billing"),
    "stream-totals": Job(bill_streams.stream_totals, "billing"),
    "stream-export": Job(bill_streams.stream_export, "billing"),
    "stream-queues": Job(bill_streams.stream_queues, "raw_bills"),
}

# Job parameters that take lines read from text files, mapped to the options that supply the file paths.
_TEXT_INPUTS = {
    "lines": "--input",
    "notes": "--corrections",
    "fax_lines": "--claim-faxes",
}

# argparse settings for the other parameters. Unlisted ones, such as policies, are for Python callers only.
_OPTIONS = {
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day that the run is for; today in UTC by default",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "the run's time in UTC; now by default",
    },
    "team": {"help": "part of the name of the team to report on"},
    "refresh_for_team": {"help": "also refresh the backup and this team's report"},
    "dry_run": {"action": "store_true", "help": "list the changes and write no table"},
    "cohorts": {"nargs": "+", "help": "export only these cohorts"},
    "cut_off": {
        "type": date.fromisoformat,
        "help": "export only claims created after this day",
    },
    "source_key": {"help": "the document key to copy"},
    "target_key": {"help": "the document key to set"},
    "above_key": {"type": int, "help": "leave the claims up to this key alone"},
    "old_table": {"help": "the table that has the old layout"},
    "train_before": {
        "type": datetime.fromisoformat,
        "help": "learn from the time before this",
    },
    "interval": {
        "help": "keep polling this often, e.g. '5 minutes', instead of stopping when drained"
    },
    "folder": {"help": "the inbox folder, such as claims, alerts or resend"},
    "url": {"help": "the JDBC URL to read from"},
    "remote_table": {"help": "the table to read"},
    "table": {"help": "the warehouse table to write"},
    "key": {"nargs": "+", "help": "the columns that identify a row"},
    "deliveries": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "Parquet files or folders, oldest first",
    },
    "destination": {"help": "the folder to deliver to"},
    "split_by": {"help": "an indexed integer column"},
    "connections": {"type": int, "help": "how many ranges to read at once"},
    "patterns": {"nargs": "+", "help": "regular expressions for carrier names"},
    "carrier": {"help": "part of a carrier's name"},
    "user": {"help": "the user who runs the sessions"},
    "state": {"help": "only sessions in this state"},
    "top": {"type": int, "help": "how many rows to list"},
    "batch_size": {"type": int, "help": "claims per batch"},
    "threshold": {"type": float, "help": "the least similarity, from 0 to 1"},
}


def _add_subcommand(subparsers, name: str, job: Job) -> argparse.ArgumentParser:
    description = inspect.getdoc(job.function)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    parser.add_argument("--tables", required=True, help="the folder of source tables")
    now = utc_now()
    time_defaults = {"run_time": now, "run_date": now.date()}
    for parameter in inspect.signature(job.function).parameters.values():
        key = parameter.name
        default = (
            parameter.default
            if parameter.default is None
            else time_defaults.get(key, parameter.default)
        )
        settings = (
            {"required": True} if default is parameter.empty else {"default": default}
        )
        if key == "stream":
            parser.add_argument(
                "--input",
                dest=key,
                required=True,
                help=f"where files of {job.reads} arrive",
            )
            parser.add_argument(
                "--files-per-batch", type=int, help="the most files to take at a time"
            )
        elif key in _TEXT_INPUTS:
            input_kind = {
                "lines": job.reads,
                "notes": "correction notes",
                "fax_lines": "lines of pm_sk|fax",
            }[key]
            parser.add_argument(
                _TEXT_INPUTS[key],
                dest=key,
                nargs="+",
                metavar="PATH",
                help=f"files of {input_kind}",
                **settings,
            )
        elif key in _OPTIONS:
            parser.add_argument(
                f"--{key.replace('_', '-')}", **settings, **_OPTIONS[key]
            )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="claimflow", description="Spark jobs for medical insurance claims."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        _add_subcommand(subparsers, name, job).add_argument(
            "--output", required=True, help="the folder of versions"
        )
    query_parser = subparsers.add_parser(
        "query", help="Run a named query. It changes no table."
    )
    query_subparsers = query_parser.add_subparsers(metavar="NAME", required=True)
    for name, function in get_named_queries().items():
        command = _add_subcommand(query_subparsers, name, Job(function))
        command.add_argument(
            "--output",
            help="a new folder for the result; without one, a sample is printed",
        )
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    return parser


def _build_job_kwargs(spark: SparkSession, options: argparse.Namespace) -> dict:
    job: Job = options.job
    parameters = inspect.signature(job.function).parameters
    kwargs = {key: value for key, value in vars(options).items() if key in parameters}
    for key in _TEXT_INPUTS:
        if kwargs.get(key):
            kwargs[key] = read_lines(spark, kwargs[key])
    if "stream" in kwargs:
        kwargs["stream"] = _stream(
            spark, options.stream, job.reads, options.files_per_batch
        )
    return kwargs | job.fixed


def _stream(
    spark: SparkSession, path: str, input_kind: str, files_per_batch: int | None
) -> DataFrame:
    if input_kind in SCHEMAS:
        return read_parquet_stream(spark, path, input_kind, files_per_batch)
    return read_text_stream(spark, path, files_per_batch)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    df = options.job.function(
        spark, options.tables, **_build_job_kwargs(spark, options)
    )
    if options.output is None:
        df.show(truncate=False)
    elif options.format == "csv":
        write = csv_writer(
            df.selectExpr(*(f"string({name}) AS {name}" for name in df.columns))
        )
        write(options.output)
    else:
        df.write.parquet(options.output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand. A job's metrics are printed as one line of JSON and saved under ``runs``."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session()
    if options.command == "query":
        _run_query(spark, options)
    else:
        warehouse = Warehouse(spark, options.tables, options.output)
        result = options.job.function(warehouse, **_build_job_kwargs(spark, options))
        warehouse.export(f"runs/{options.command}", lambda _: result.counts)
        print(json.dumps(result.counts))
