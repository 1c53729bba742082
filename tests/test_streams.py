"""Test that each stream matches its batch result regardless of micro-batch boundaries, arrival order and restarts."""

import os
import random
from collections import defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from claimflow import Result, Warehouse
from claimflow.alerts.closing import close_rebilled_alerts
from claimflow.catalog import load_sql
from claimflow.claims.changes import read_change_log
from claimflow.defaults import RUN_DATE, RUN_TIME
from claimflow.masking.export import EXPORT_NAME
from claimflow.sources.versions import APPEND, REPLACE
from claimflow.streaming import alerts, bills, claims, runner
from claimflow.streaming.runner import read_parquet_stream, read_text_stream
from tests.support import (
    to_multiset,
    read_exported_lines,
    read_records,
    rows,
    run_sql,
    stopped_while_writing,
    table,
    write_table,
)


@pytest.fixture
def warehouse(spark, samples, tmp_path):
    return Warehouse(spark, samples / "sf0.01", tmp_path / "output")


def assert_equals_sql(warehouse, actual_df, query: str) -> None:
    columns, expected = run_sql(warehouse.source, query)
    assert expected and to_multiset(
        actual_df.select(*columns).collect()
    ) == to_multiset(expected)


def stream_rows_in_random_order(warehouse, table_name: str, base_dir: Path):
    """Write the table's rows to three Parquet files in random order and stream one file per micro-batch."""
    records = read_records(warehouse.source, table_name)
    random.Random(10).shuffle(records)
    for part in range(3):
        write_table(
            base_dir / "arrivals" / f"{part}.parquet", table_name, records[part::3]
        )
    return read_parquet_stream(
        warehouse.spark, str(base_dir / "arrivals"), table_name, files_per_batch=1
    )


def stream_inbox_files(
    warehouse, inbox_folder: str, base_dir: Path, newest_first: bool = False
):
    """Write an inbox folder's lines to text files and stream them in two micro-batches, ordered by file name."""
    lines_by_file = defaultdict(dict)
    for record in read_records(warehouse.source, "inbox_lines"):
        if record["folder"] == inbox_folder:
            lines_by_file[record["file_name"]][record["line_no"]] = record["line"]
    (base_dir / "arrivals").mkdir()
    for index, file_name in enumerate(sorted(lines_by_file, reverse=newest_first)):
        path = base_dir / "arrivals" / file_name
        path.write_text(
            "".join(
                f"{line}\n" for _, line in sorted(lines_by_file[file_name].items())
            ),
            encoding="utf-8",
        )
        os.utime(path, (1_600_000_000 + index,) * 2)
    assert len(lines_by_file) > 1
    return read_text_stream(
        warehouse.spark,
        str(base_dir / "arrivals"),
        files_per_batch=(len(lines_by_file) + 1) // 2,
    )


def drain_with_restart(
    run_job: Callable[[], Result], last_output_table: str
) -> DataFrame:
    """Fail the second micro-batch on its last write, then restart so the partially written batch is replayed."""
    with stopped_while_writing(last_output_table, skip=1):
        run_job()
    return run_job().rows


def test_cleaning_stream_matches_batch(warehouse, tmp_path):
    stream = stream_inbox_files(warehouse, "claims", tmp_path, newest_first=True)
    result = drain_with_restart(
        lambda: claims.stream_cleaning(warehouse, stream, RUN_DATE), claims.PASSED_TABLE
    )
    assert_equals_sql(warehouse, result, load_sql("stream_clean_claims"))
    assert_equals_sql(
        warehouse,
        read_change_log(warehouse, RUN_DATE),
        load_sql("log_cleaning_changes"),
    )
    assert (
        len(read_exported_lines(warehouse, f"clean_claims/{RUN_DATE}"))
        == result.count()
    )


def test_edits_stream_matches_batch_when_files_arrive_in_reverse_order(
    warehouse, tmp_path
):
    stream = stream_inbox_files(warehouse, "changes", tmp_path, newest_first=True)
    result = drain_with_restart(
        lambda: claims.stream_edits(warehouse, stream), claims.WINNING_LINES_TABLE
    )
    assert_equals_sql(warehouse, result, load_sql("stream_apply_changes"))


@pytest.mark.parametrize("newest_first", [False, True])
def test_alert_feed_stream_matches_batch(warehouse, tmp_path, newest_first):
    stream = stream_inbox_files(warehouse, "alerts", tmp_path, newest_first)
    result = drain_with_restart(
        lambda: alerts.stream_feed(warehouse, stream, RUN_TIME), "alerts"
    )
    assert_equals_sql(warehouse, result, load_sql("stream_alert_feed"))
    assert len(warehouse.history("alerts").complete()) == 2


def test_rebilling_stream_matches_batch(warehouse, tmp_path):
    stream = stream_rows_in_random_order(warehouse, "billing", tmp_path)
    expected_df = close_rebilled_alerts(
        warehouse.table("alerts"), warehouse.table("billing")
    )
    result = drain_with_restart(
        lambda: alerts.stream_rebilling(warehouse, stream), alerts.CLOSED_ALERTS_TABLE
    )
    assert_equals_sql(warehouse, result, load_sql("stream_close_rebilled_alerts"))
    streamed_df = warehouse.table("alerts")
    assert to_multiset(streamed_df.collect()) == to_multiset(
        expected_df.select(*streamed_df.columns).collect()
    )


def test_daily_totals_stream_matches_batch(warehouse, tmp_path):
    stream = stream_rows_in_random_order(warehouse, "billing", tmp_path)
    result = drain_with_restart(
        lambda: bills.stream_totals(warehouse, stream), bills.TOTALS_TABLE
    )
    assert_equals_sql(warehouse, result, load_sql("stream_daily_sends"))


def test_batch_written_before_checkpoint_commit_is_not_double_counted(
    warehouse, tmp_path
):
    stream = stream_rows_in_random_order(warehouse, "billing", tmp_path)
    original_publish = warehouse.publish

    def publish_then_fail(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(warehouse, "publish", publish_then_fail)
        bills.stream_totals(warehouse, stream)
    result = bills.stream_totals(warehouse, stream).rows
    assert_equals_sql(warehouse, result, load_sql("stream_daily_sends"))


def test_masked_export_stream_matches_batch(warehouse, tmp_path):
    stream = stream_rows_in_random_order(warehouse, "billing", tmp_path)
    result = drain_with_restart(
        lambda: bills.stream_export(warehouse, stream, RUN_TIME), "mask_ledger"
    )
    assert_equals_sql(warehouse, result, load_sql("claims_due_for_export"))
    ledger_sql = f"SELECT * EXCLUDE (added) FROM ({load_sql('record_masked_claims')})"
    assert_equals_sql(warehouse, warehouse.table("mask_ledger"), ledger_sql)
    assert len(read_exported_lines(warehouse, EXPORT_NAME)) == result.count()


def test_queue_reconciliation_stream_matches_batch(warehouse, tmp_path):
    stream = stream_rows_in_random_order(warehouse, "raw_bills", tmp_path)
    result = drain_with_restart(
        lambda: bills.stream_queues(warehouse, stream, RUN_DATE), bills.CLOSINGS_TABLE
    )
    assert_equals_sql(warehouse, result, load_sql("stream_reconcile_queues"))


def get_write_modes_after_arrivals(
    warehouse,
    run_job: Callable,
    input_table: str,
    batches: list[list[dict]],
    output_table: str,
) -> list[str]:
    """Run the streaming job after each input batch and return the write mode of each output table version."""
    input_dir = Path(warehouse.output).parent / "arrivals"
    for index, records in enumerate(batches):
        write_table(input_dir / f"{index}.parquet", input_table, records)
        run_job(
            warehouse, read_parquet_stream(warehouse.spark, str(input_dir), input_table)
        )
    return [version.mode for version in warehouse.history(output_table).complete()]


def test_closings_are_rewritten_only_when_earlier_acceptance_arrives(build):
    def make_bill(queue: str, bill_id: int, account: str, hours_ago: int = 0) -> dict:
        fields = {
            "cust_id": 1,
            "processed": False,
            "created_at": RUN_TIME - timedelta(hours=hours_ago),
        }
        return {"queue": queue, "id": bill_id, "pat_acct": account, **fields}

    batches = [
        [make_bill("pending", 1, "a"), make_bill("accepted", 1, "a", 2)],
        [
            make_bill("rejected", 2, "b"),
            make_bill("accepted", 2, "b"),
            make_bill("accepted", 3, "a", 1),
        ],
        [make_bill("accepted", 4, "a", 5)],
    ]
    warehouse = build()
    run_job = partial(bills.stream_queues, run_date=RUN_DATE)
    assert get_write_modes_after_arrivals(
        warehouse, run_job, "raw_bills", batches, bills.CLOSINGS_TABLE
    ) == [APPEND, APPEND, REPLACE]
    closings = rows(warehouse.table(bills.CLOSINGS_TABLE), "id", "processed_at")
    assert closings == [
        (1, RUN_TIME - timedelta(hours=6)),
        (2, RUN_TIME - timedelta(hours=1)),
    ]


def test_closed_alerts_are_rewritten_only_when_newer_bill_arrives(build):
    days = [datetime(2022, 1, day) for day in (10, 11, 12)]
    open_fields = {"processed": False, "effective_date": days[0].date()}
    warehouse = build(alerts=[{"pm_sk": key, **open_fields} for key in (1, 1, 2)])
    batches = [
        [{"bill_id": day.day, "pm_sk": key, "created_at": day}]
        for key, day in zip((1, 2, 1), days)
    ]
    modes = get_write_modes_after_arrivals(
        warehouse,
        alerts.stream_rebilling,
        "billing",
        batches,
        alerts.CLOSED_ALERTS_TABLE,
    )
    assert modes == [APPEND, APPEND, REPLACE]
    for table_name in ["alerts", alerts.CLOSED_ALERTS_TABLE]:
        assert rows(warehouse.table(table_name), "pm_sk", "processed_at") == [
            (1, days[2]),
            (1, days[2]),
            (2, days[1]),
        ]


def test_batch_replayed_after_midnight_keeps_original_run_date(
    warehouse, tmp_path, monkeypatch
):
    stream_inbox_files(warehouse, "claims", tmp_path)
    stream = read_text_stream(warehouse.spark, str(tmp_path / "arrivals"))
    monkeypatch.setattr(runner, "utc_now", lambda: RUN_TIME)
    with stopped_while_writing(claims.PASSED_TABLE):
        claims.stream_cleaning(warehouse, stream)
    monkeypatch.setattr(runner, "utc_now", lambda: RUN_TIME + timedelta(days=1))
    valid_df = claims.stream_cleaning(warehouse, stream).rows
    assert len(read_exported_lines(warehouse, "clean_claims/*")) == valid_df.count() > 0
    assert {date_dir.name for date_dir in Path(warehouse.output).glob("c*/20*")} == {
        str(RUN_DATE)
    }


def test_table_stream_reads_current_state_after_appends_and_overwrites(spark, build):
    source_dir = build(billing=[{"bill_id": 1}]).source
    writer = Warehouse(spark, source_dir, source_dir)

    def collect_streamed_rows() -> list[tuple]:
        sandbox = Warehouse(spark, source_dir)
        streamed_rows = []
        stream = runner.read_source_table_stream(sandbox, "billing")
        runner.run_stream(
            sandbox,
            "keys",
            stream,
            lambda batch_df, _: streamed_rows.extend(rows(batch_df, "bill_id")),
        )
        return streamed_rows

    writer.append("billing", table(spark, "billing", [{"bill_id": 2}]))
    assert collect_streamed_rows() == [(1,), (2,)]
    writer.publish("billing", table(spark, "billing", [{"bill_id": 3}]))
    writer.append("billing", table(spark, "billing", [{"bill_id": 4}]))
    assert collect_streamed_rows() == [(3,), (4,)]
