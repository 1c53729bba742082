"""Tests for the alert lifecycle, from feed ingestion to reporting. All alerts are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow import Warehouse
from claimflow.alerts import aging, closing, feed, ingest, reassignment, upkeep
from claimflow.plans.daily_alerts import run_daily_alerts
from claimflow.sources import text_files
from claimflow.sources.schemas import SchemaError
from tests.support import read_exported_lines, lines, rows, stopped_while_writing, table

RUN_TIME = datetime(2022, 1, 21, 12)
RUN_DATE = RUN_TIME.date()
REPORT_NAME = "reports/open_alerts_20220121_1200"


def make_alert(key: int, **overrides) -> dict:
    defaults = {
        "note": "late",
        "effective_date": date(2022, 1, 10),
        "processed": False,
        "assigned": "Billing Desk",
    }
    return {"pm_sk": key, **defaults, **overrides}


def test_parse_feed_forward_fills_section_team_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(text_files, "LINES_PER_BLOCK", 2)
    line = "  1000001, 2000001, A1/1 - A7:0 > re-send  >\tcall payer "
    files = {
        "alerts_20220121.txt": [
            line,
            "Team A ",
            line,
            line,
            line,
            line,
            "",
            line,
            "  1000001 - A6 > x",
            line[:30],
        ],
        "alerts_2022.txt": [line],
    }
    parsed_df = feed.parse_feed(lines(spark, files))
    assert rows(parsed_df.filter("valid"), "line_no", "assigned") == [
        (1, None),
        *((line_no, "Team A") for line_no in range(3, 7)),
        (8, ""),
    ]
    assert set(rows(parsed_df.filter("valid"), *feed.ALERT_KEY)) == {
        (1000001, 2000001, "A1/1", "A7:0 - resend - call payer", "277-A7:0 - resend")
    }
    assert rows(parsed_df.filter("NOT valid"), "line_no", "reason", "pm_sk") == [
        (1, "file name has no date", None),
        (9, "fewer than three ids", None),
        (10, "message has no status code", None),
    ]


def test_ingest_deduplicates_alerts_and_enriches_only_billed_claims(spark, build):
    warehouse = build(
        billing=[
            {
                "bill_id": 1,
                "pm_sk": 1000001,
                "created_at": datetime(2022, 1, 2),
                "claim_num": "latest",
            },
            {"bill_id": 2, "pm_sk": 1000001, "claim_num": "undated"},
        ],
        pre_billing=[
            {"pm_sk": 1000002, "content": {"claim_type": "837I", "work_comp_flag": ""}}
        ],
    )
    billed = " 1000001, 2, A - A6 > late"
    unbilled = " 1000002, 2, B - A6 > late"
    feed_df = lines(
        spark,
        {
            "alerts_20220120.txt": [
                "Team A",
                billed,
                unbilled,
                "Team B",
                billed,
                " 1000003 oops",
            ]
        },
    )
    for expected_inserted in (2, 0):
        assert (
            ingest.run_ingest(warehouse, feed_df, RUN_TIME).counts["inserted"]
            == expected_inserted
        )
        columns = [
            "pm_sk",
            "processed",
            "assigned",
            "effective_date",
            "claim_num",
            "claim_type",
            "work_comp_flag",
        ]
        assert rows(warehouse.table("alerts"), *columns) == [
            (1000001, False, "Team A", date(2022, 1, 20), "latest", None, None),
            (1000002, None, None, None, None, "837I", None),
        ]
    assert rows(warehouse.table("quarantine/alert_feed"), "line") == [
        (" 1000003 oops",)
    ]


def test_report_is_sorted_and_round_trips_through_csv(spark, build):
    note = ' modifier "ZZ", refused\\ '
    warehouse = build(
        alerts=[
            make_alert(2, note=note, pat_acct="007", charges=Decimal("1234.50")),
            make_alert(1, processed=None),
            make_alert(3, effective_date=RUN_DATE),
            make_alert(4, note=note, assigned="Coding"),
            make_alert(5, note=note, processed=True),
            make_alert(6, note=note, effective_date=date(2021, 1, 21)),
        ],
        billing=[{"bill_id": 1, "pm_sk": 2, "created_at": datetime(2022, 1, 9, 23)}],
    )
    report_df = aging.run_open_alert_report(warehouse, "billing desk", RUN_TIME).rows

    csv_rows = list(csv.DictReader(read_exported_lines(warehouse, REPORT_NAME)))
    assert [row["pm_sk"] for row in csv_rows] == ["3", "1", "2"]
    expected = {
        "response": note,
        "not_done": "2 of 3",
        "aging": "12",
        "bill_sent_after": "N",
    }
    assert (
        csv_rows[2].items()
        >= (expected | {"pat_acct": '"007"', "charges": "$1235"}).items()
    )
    display_rows = list(
        csv.DictReader(read_exported_lines(warehouse, f"{REPORT_NAME}_display"))
    )
    assert (
        display_rows[2].items()
        >= (expected | {"pat_acct": "007", "charges": "$1,235"}).items()
    )
    path = warehouse.history(REPORT_NAME).complete()[0].path
    assert rows(
        spark.read.options(**text_files.CSV_OPTIONS).csv(path, report_df.schema)
    ) == rows(report_df)


def test_rebilling_takes_precedence_over_resolved_list(spark, build):
    warehouse = build(
        alerts=[
            make_alert(1000001),
            make_alert(1000002),
            make_alert(1000003),
            make_alert(1000004, processed=None),
        ],
        billing=[
            {"bill_id": 1, "pm_sk": 1000001, "created_at": datetime(2022, 1, 10, 8)},
            {
                "bill_id": 2,
                "pm_sk": 1000003,
                "created_at": datetime(2022, 1, 9, 23, 59),
            },
        ],
    )
    resolved_df = lines(spark, {"resolved.txt": ["1000001", "1000002", "1000004"]})
    assert closing.run_resolve(
        warehouse, resolved_df, RUN_TIME, refresh_for_team="desk"
    ).counts == {"rebilled": 1, "listed": 1}
    assert rows(
        warehouse.table(upkeep.BACKUP_TABLE), "pm_sk", "processed", "processed_at"
    ) == [
        (1000001, True, datetime(2022, 1, 10)),
        (1000002, True, datetime(2022, 1, 21)),
        (1000003, False, None),
        (1000004, None, None),
    ]
    assert len(read_exported_lines(warehouse, REPORT_NAME)) == 3
    assert closing.run_resolve(warehouse, resolved_df, RUN_TIME).counts == {
        "rebilled": 0,
        "listed": 0,
    }

    confirmed_df = lines(spark, {"confirmed.txt": ["1000003"]})
    assert rows(
        closing.run_close_confirmed(warehouse, confirmed_df).rows, "processed_at"
    ) == [(datetime(2022, 1, 9),)]
    assert closing.run_close_confirmed(warehouse, confirmed_df).counts == {"closed": 0}


def test_reassignments_are_applied_sequentially(spark, build):
    warehouse = build(
        alerts=[make_alert(1, assigned=team) for team in ("A", "B", "Z", None)]
    )
    edits = {
        "a.txt": ["1|B|C|from B|", "1|A|B||code 1", "1|A|never||", "1|A|B"],
        "b.txt": ["1|B|B||"] * 9 + ["1|B|D|last|", "2|D|never||"],
    }
    assert reassignment.run_reassignment(warehouse, lines(spark, edits)).counts == {
        "reassigned": 2,
        "quarantined": 1,
    }
    assert rows(warehouse.table("alerts"), "assigned", "note", "code") == [
        ("C", "from B", None),
        ("D", "last", "code 1"),
        ("Z", "late", None),
        (None, "late", None),
    ]


def test_failed_daily_run_can_be_retried(sample_warehouse):
    warehouse = sample_warehouse
    feed_df = sample_warehouse.inbox("alerts")
    with stopped_while_writing(upkeep.BACKUP_TABLE):
        run_daily_alerts(warehouse, feed_df, "billing desk", RUN_TIME)
    published = rows(warehouse.table("alerts"))
    retry = run_daily_alerts(warehouse, feed_df, "billing desk", RUN_TIME)
    assert (retry.counts["inserted"], retry.counts["closed"]) == (0, 0)
    assert (
        rows(warehouse.table("alerts"))
        == rows(warehouse.table(upkeep.BACKUP_TABLE, upkeep.ALERTS_SCHEMA))
        == published
    )
    assert len(read_exported_lines(warehouse, REPORT_NAME)) == retry.rows.count() + 1


def test_backfill_and_undo_are_idempotent(sample_warehouse):
    total = sample_warehouse.table("alerts").count()
    assert [
        bool(upkeep.run_backfill(sample_warehouse).counts["alerts_filled"])
        for _ in range(2)
    ] == [True, False]
    first, second = (
        upkeep.run_undo_load(sample_warehouse, RUN_DATE).counts for _ in range(2)
    )
    assert first["deleted"] > 0 and first["deleted"] + first["remaining"] == total
    assert second == {"deleted": 0, "remaining": first["remaining"]}


def test_restore_uses_previous_backup_after_failed_backup(sample_warehouse):
    warehouse = sample_warehouse
    original_df = sample_warehouse.table("alerts")
    upkeep.run_backup(warehouse)
    warehouse.publish("alerts", original_df.withColumn("processed", F.lit(True)))
    with stopped_while_writing(upkeep.BACKUP_TABLE):
        upkeep.run_backup(warehouse)
    for _ in range(2):
        upkeep.run_restore(warehouse)
        assert rows(warehouse.table("alerts")) == rows(original_df)


def test_migration_creates_table_is_idempotent_and_rejects_extra_columns(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    alerts_df = table(spark, "alerts", [make_alert(1), make_alert(1)])
    warehouse.publish(
        "old",
        alerts_df.select("processed", "pm_sk", "note", "effective_date", "assigned"),
    )
    for _ in range(2):
        upkeep.run_migration(warehouse, "old")
        assert rows(warehouse.table("alerts")) == rows(alerts_df)
    assert warehouse.table("old").count() == 2

    warehouse.publish("wider", alerts_df.withColumn("priority", F.lit(1)))
    with pytest.raises(SchemaError, match="priority"):
        upkeep.run_migration(warehouse, "wider")
