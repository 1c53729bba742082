"""Tests for cleaning and correcting claim files. All claims and notes are synthetic."""

import json
from datetime import date, timedelta

import pytest

from claimflow.claims.changes import read_change_log
from claimflow.claims.cleaning import LATE_LOSS_NOTE, run_cleaning
from claimflow.claims.corrections import (
    get_latest_address_corrections,
    get_latest_name_corrections,
    parse_address_notes,
    run_corrections,
)
from claimflow.claims.edits import run_logged_changes
from claimflow.plans.outgoing_claims import run_outgoing_claims
from tests.support import (
    documents,
    read_exported_documents,
    lines,
    rows,
    stopped_while_writing,
)

RUN_DATE = date(2022, 1, 21)
ZIP9_CODES = [
    {
        "code_set": "zip9",
        "code": code,
        "info": "1 MAIN ST",
        "city": "ELDMOOR",
        "state": "GA",
    }
    for code in ("000010002", "000010001")
]
FACILITY = {
    "facility_zip": "00001",
    "facility_addr1": "1 MAIN ST",
    "facility_city": "ELDMOOR",
    "facility_state": "GA",
}


def claim(key: int, loss_date: str = "20220101", **overrides) -> dict:
    dates = {"LX01_service_date": "20220101", "vx_date_of_loss": loss_date}
    return {"vx_pm_sk": str(key), "claim_type": "837P", **dates, **overrides}


def test_cleaning_exports_valid_claims_and_logs_or_quarantines_the_rest(spark, build):
    warehouse = build(code_sets=ZIP9_CODES)
    raw_fields = {
        "send_fax_number": "(555) 555-0100",
        "dx_code_desc": " a|b ",
        "name": "O'HARE",
        "extra": None,
    }
    institutional = {
        "vx_pm_sk": "3",
        "LX001_service_date": "20211225",
        "vx_date_of_loss": "20220101",
    }
    file_lines = [
        " content",
        claim(1, **raw_fields, **FACILITY),
        claim(2, "20220102"),
        institutional,
        claim(4, "20220109"),
    ]
    file_lines += [claim(5, "20220230"), '{"vx_pm_sk": "6', " " * 7 + "{}", "(6 rows)"]

    result = run_cleaning(warehouse, lines(spark, {"claims.txt": file_lines}), RUN_DATE)

    cleaned_fields = {
        "send_fax_number": "5555550100",
        "dx_code_desc": "A|B",
        "name": "OHARE",
        "extra": None,
    }
    expected = claim(1, **cleaned_fields, **FACILITY) | {"facility_zip": "000010001"}
    assert read_exported_documents(warehouse, f"clean_claims/{RUN_DATE}") == [expected]
    assert rows(warehouse.table("quarantine/claim_lines"), "line_no", "reason") == [
        (6, "unreadable loss or service date"),
        (7, "broken JSON"),
    ]
    assert rows(read_change_log(warehouse, RUN_DATE), "pm_sk", "field", "value") == [
        (1, "facility_zip", "000010001"),
        (2, "vx_date_of_loss", "20220101"),
        (3, "vx_date_of_loss", "20211225"),
        (4, "note", LATE_LOSS_NOTE),
        (4, "status", "E"),
    ]
    assert (result.counts["claims_seen"], result.counts["held_back"]) == (6, 5)


def test_change_log_is_deduplicated_and_conflicting_changes_are_skipped(spark, build):
    warehouse = build(
        pre_billing=[
            {"pm_sk": key, "status": "PB", "content": claim(key, "20220103")}
            for key in (1, 2)
        ]
    )
    first_batch = {
        "a.txt": [claim(1, "20220103"), claim(1, "20220103"), claim(2, "20220103"), "{"]
    }
    second_batch = first_batch | {
        "b.txt": [claim(2, "20220103", LX01_service_date="20220102")]
    }
    for files, expected_logged in [(first_batch, 2), (second_batch, 1)]:
        assert (
            run_cleaning(warehouse, lines(spark, files), RUN_DATE).counts[
                "changes_logged"
            ]
            == expected_logged
        )
    assert warehouse.table("quarantine/claim_lines").count() == 1

    assert run_logged_changes(warehouse, RUN_DATE).counts == {
        "claims_edited": 1,
        "fields_disputed": 1,
    }
    assert documents(warehouse.table("pre_billing")) == {
        1: claim(1, "20220101"),
        2: claim(2, "20220103"),
    }


def test_corrections_use_latest_valid_note_without_merging_fields(spark):
    notes_df = lines(
        spark,
        {
            "a.txt": [
                "1000001 | DOE JR (changed to DOE)",
                "I1000003|x (to add zip 1, to change state to MA)",
            ],
            "b.txt": [
                "1000001 | DOE JR (changed to [unclear])",
                "1000002 | ROE (changed to ROE (SR))",
                "I1000003|x (to add zip 00002, to change city to Boston)",
                "I1000003|x (to change city to Elsewhere)",
            ],
        },
    )
    assert rows(get_latest_name_corrections(notes_df), "pm_sk", "new_name") == [
        (1000001, "DOE"),
        (1000002, "ROE (SR)"),
    ]
    assert rows(get_latest_address_corrections(parse_address_notes(notes_df))) == [
        (1000003, "00002", None, "Boston", None)
    ]


NOTES = [
    "1000001 | OHARE JR (changed to O'HARE)",
    "I1000002|no zip (to add zip 00002, to change city to Boston)",
    "I1000009|no zip (to add zip 00009)",
    "I1000008|ask the adjuster",
]


def test_address_changes_are_logged_only_when_a_claim_is_withheld(spark, build):
    warehouse = build()
    notes_df = lines(spark, {"notes.txt": NOTES})
    first_run = run_corrections(
        warehouse,
        lines(spark, {"a.txt": [claim(1000001, extra=None), {}]}),
        notes_df,
        RUN_DATE,
    )
    assert first_run.counts == {
        "kept": 1,
        "withheld": 0,
        "invalid": 1,
        "renamed": 1,
        "changes_logged": 0,
    }

    second_run = run_corrections(
        warehouse, lines(spark, {"b.txt": [claim(1000002)]}), notes_df, RUN_DATE
    )
    assert second_run.counts["withheld"] == 1
    assert rows(read_change_log(warehouse, RUN_DATE), "pm_sk", "value") == [
        (1000002, "00002"),
        (1000002, "Boston"),
        (1000009, "00009"),
    ]
    expected = claim(1000001, extra=None, vx_carrier_insured_last_name="O'HARE")
    assert read_exported_documents(warehouse, f"corrected_claims/{RUN_DATE}") == [
        expected
    ]
    assert rows(warehouse.table("quarantine/address_notes"), "line_no", "reason") == [
        (4, "no ZIP")
    ]
    assert rows(warehouse.table("quarantine/claim_lines"), "line", "reason") == [
        ("{}", "no claim key")
    ]


def test_claims_passing_both_stages_are_exported_exactly_once_after_retry(spark, build):
    warehouse = build()
    claims_df = lines(
        spark, {"a.txt": [claim(1000001), claim(1000002), claim(1000003, "20220105")]}
    )
    notes_df = lines(spark, {"notes.txt": NOTES})
    with stopped_while_writing(f"change_log/{RUN_DATE}"):
        run_outgoing_claims(warehouse, claims_df, notes_df, RUN_DATE)
    run_outgoing_claims(warehouse, claims_df, notes_df, RUN_DATE)
    outgoing = read_exported_documents(warehouse, f"outgoing_claims/{RUN_DATE}")
    assert outgoing == [claim(1000001, vx_carrier_insured_last_name="O'HARE")]
    dropped = rows(warehouse.table(f"dropped_claims/{RUN_DATE}"), "vx_pm_sk", "stage")
    assert dropped == [("1000002", "correction"), ("1000003", "cleaning")]
    assert {key for (key,) in rows(read_change_log(warehouse, RUN_DATE), "pm_sk")} == {
        1000002,
        1000003,
        1000009,
    }


def test_json_with_trailing_text_is_quarantined(spark, build):
    warehouse = build()
    valid_json = json.dumps(claim(1))
    suffixes = [
        ', "patient_zip": "1"',
        "}] junk",
        "] junk",
        ",{}]",
        ',{"end":"x"}]',
        ",",
        " 1",
    ]
    result = run_cleaning(
        warehouse,
        lines(spark, {"a.txt": [valid_json + suffix for suffix in suffixes]}),
        RUN_DATE,
    )
    assert (
        result.counts["invalid"]
        == len(suffixes)
        == warehouse.table("quarantine/claim_lines").count()
    )


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (run_cleaning, "clean_claims"),
        (run_corrections, "corrected_claims"),
        (run_outgoing_claims, "outgoing_claims"),
    ],
)
def test_runs_with_overlapping_input_export_each_line_once(spark, build, job, output):
    warehouse = build()
    notes_args = [] if job is run_cleaning else [lines(spark, {})]
    one_file = {"a.txt": [claim(1), claim(1)]}
    two_files = {"a.txt": [claim(1), claim(1)], "b.txt": [claim(2)]}
    for files, run_date in [
        (one_file, RUN_DATE),
        (two_files, RUN_DATE),
        (two_files | {"b.txt": [claim(3)]}, RUN_DATE + timedelta(days=1)),
    ]:
        job(warehouse, lines(spark, files), *notes_args, run_date)
    assert sorted(
        doc["vx_pm_sk"] for doc in read_exported_documents(warehouse, f"{output}/*")
    ) == ["1", "1", "2", "3"]
