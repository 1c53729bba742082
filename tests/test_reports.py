"""Test report and audit queries against hand-computed results for nulls, ties and duplicates. All data is synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from claimflow.catalog import get_named_queries
from claimflow.defaults import RUN_DATE
from tests.support import rows

EARLY = datetime(2021, 12, 31, 23)
LATE = datetime(2022, 1, 20, 1)


@pytest.fixture
def ask(spark, build):
    """Return a function that runs a named query against tables built from the given rows."""
    return lambda name, **tables: get_named_queries()[name](
        spark, build(**tables).source
    )


def make_records(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def inbox(folder: str, *lines: str) -> list[dict]:
    return [
        {"file_name": "a.txt", "line_no": n, "folder": folder, "line": line}
        for n, line in enumerate(lines, 1)
    ]


def test_latest_bills_computes_each_column_max_independently(ask):
    bills = [
        (1, 9, "10", EARLY),
        (1, 2, "9", None),
        (1, None, None, LATE),
        (None, None, None, None),
    ]
    result = ask(
        "latest_bills",
        billing=make_records("pm_sk cust_id pat_acct created_at", *bills, bills[-1]),
    )
    assert rows(result) == [(1, 9, "9", LATE.date(), 3), (None, None, None, None, 2)]


def test_pending_review_uses_fallbacks_for_hold_reason_and_total(ask):
    address = {
        "patient_addr1": "1 ELM",
        "patient_city": "X",
        "patient_state": "GA",
        "patient_zip": "00001",
    }
    bills = make_records(
        "id notes gross_charges created_at content",
        (
            1,
            "",
            None,
            LATE,
            address
            | {"holding_info": "", "hodling_info": "old", "total_charges": "-2.50"},
        ),
        (
            2,
            None,
            Decimal("1.25"),
            LATE + timedelta(days=3),
            address | {"reject_info": "", "hodling_info": "old"},
        ),
    )
    result = ask(
        "pending_review",
        raw_bills=[bill | {"queue": "pending", "processed": False} for bill in bills],
    )
    assert rows(
        result,
        "id",
        "hold_reason",
        "total_charges",
        "aging",
        "patient_addr",
        "facility_addr",
    ) == [
        (1, "old", -3, 1, "1 ELM, , X, GA 00001", ", , ,  "),
        (2, "", Decimal("1.25"), -2, "1 ELM, , X, GA 00001", ", , ,  "),
    ]


def test_masking_activity_sorts_null_dates_first_and_breaks_ties_by_customer(ask):
    entries = [
        (cust_id, LATE - timedelta(days=age))
        for age in range(6)
        for cust_id in (1, 2, 3)
    ] + [(2, None)] * 2
    customers = make_records("cust_id export_cohort", (1, "a"), (2, "a"), (3, None))
    result = ask(
        "masking_activity",
        mask_ledger=make_records("cust_id created_at", *entries),
        customers=customers,
    ).collect()
    assert (len(result), tuple(result[0]), tuple(result[-1])) == (
        10,
        (None, 2, 2),
        (date(2022, 1, 16), 1, 1),
    )


def test_past_fax_numbers_groups_by_normalized_number(ask):
    bills = [
        ("1-555-010-0001", "Norvane", EARLY),
        ("5550100001", "Norvane", LATE),
        ("5550100001", "NORVANE", None),
    ]
    bills += [
        ("", "Norvane", LATE),
        (None, "Norvane", LATE),
        ("5550100002", "Other", LATE),
    ]
    assert rows(
        ask(
            "past_fax_numbers",
            billing=make_records("fax insurance_name created_at", *bills),
        )
    ) == [
        ("555-010-0001", "NORVANE", None, None, 1),
        ("555-010-0001", "Norvane", None, LATE, 2),
    ]


def test_alert_status_summary_concatenates_distinct_notes_and_skips_unassigned_alerts(
    ask,
):
    alerts = [("BILLING Desk 2", True, note) for note in ("b", "b", "C", None)] + [
        ("", None, None),
        (None, True, "x"),
    ]
    result = ask(
        "alert_status_summary", alerts=make_records("assigned processed note", *alerts)
    )
    assert rows(result) == [
        ("others", None, None, 1, None),
        ("own", None, True, 4, "C;   b"),
    ]


def test_find_alerts_deduplicates_lookup_keys(ask):
    alerts = make_records("pm_sk", (5000001,), (5000001,), (5000002,), (None,))
    key_lines = inbox("resend", "5000001", "5000001 again", "5000002x", "5000009")
    assert (
        rows(ask("find_alerts", alerts=alerts, inbox_lines=key_lines), "pm_sk")
        == [(5000001,)] * 2
    )


def test_billing_history_keeps_bills_without_matching_claim(ask):
    bills = make_records(
        "bill_id pm_sk src_sk",
        (1, 1, 7000001),
        (2, 2, 7000001),
        (3, None, 7000001),
        (4, 1, None),
    )
    claims = make_records("pm_sk content", (1, {"service_date": "soon"}), (2, "broken"))
    result = ask(
        "billing_history",
        billing=bills,
        pre_billing=claims,
        inbox_lines=inbox("sources", *["7000001"] * 2),
    )
    assert rows(result, "bill_id", "service_date") == [
        (1, "soon"),
        (2, None),
        (3, None),
    ]


def test_resend_review_keeps_separators_and_reads_misspelled_phone_key(ask):
    phones = {"vx_carrier_insured_pone": "1", "patient_phone": "3"}
    contents = [phones, phones | {"vx_carrier_insured_phone": ""}, None]
    claims = make_records("pm_sk content", *enumerate(contents, 5000001))
    keys = ["5000001", "5000002", "5000003"]
    result = ask(
        "resend_review", pre_billing=claims, inbox_lines=inbox("resend", *keys)
    )
    assert rows(result, "pm_sk", "phones") == [
        (5000001, "1||3"),
        (5000002, "||3"),
        (5000003, "||"),
    ]


def test_work_comp_search_matches_accounts_and_claim_numbers_independently(ask):
    claims = make_records(
        "pm_sk pat_acct claim_num",
        (1, "01", "B"),
        (2, "1", "B"),
        (3, "01", ""),
        (4, "02", "C"),
    )
    result = ask(
        "find_work_comp_claims",
        pre_billing=claims,
        inbox_lines=inbox("searches", "01|", "|B", "|B", "02|C|"),
    )
    assert rows(result, "pm_sk", "edi_payer_id") == [(1, None)]


def test_faxed_claims_requires_fax_number_and_takes_account_from_claim(ask):
    claim_rows = [
        (key, "mine", "a NORVANE", {"send_fax_number": fax})
        for key, fax in enumerate(["5-5", "", None])
    ]
    bills = [
        (1, 0, "fax"),
        (2, 0, "fax"),
        (3, 0, "FAX"),
        (4, 1, "fax"),
        (5, 2, "fax"),
        (6, 9, "fax"),
    ]
    claims = make_records("pm_sk pat_acct insurance_name content", *claim_rows)
    result = ask(
        "faxed_claims",
        pre_billing=claims,
        billing=make_records("bill_id pm_sk sending_method", *bills),
    )
    assert rows(result, "bill_id", "billed_at", "pat_acct", "fax") == [
        (key, None, "mine", "5-5") for key in (1, 2)
    ]


def test_backfill_fills_only_nulls_and_ignores_empty_flags(ask):
    documents = [
        {"vx_carrier_lob": "AUTO", "work_comp_flag": flag} for flag in ("Y", "")
    ]
    alerts = make_records(
        "pm_sk vx_carrier_lob", (0, None), (0, None), (0, ""), (1, None), (2, None)
    )
    result = ask(
        "backfill_alert_fields",
        alerts=alerts,
        pre_billing=make_records("pm_sk content", *enumerate(documents)),
    )
    expected = [
        (0, "", "Y", 1),
        (0, "AUTO", "Y", 2),
        (0, "AUTO", "Y", 2),
        (1, "AUTO", None, 1),
        (2, None, None, 0),
    ]
    assert (
        rows(result, "pm_sk", "vx_carrier_lob", "work_comp_flag", "filled") == expected
    )


def test_file_counters_account_for_every_line(ask):
    claims = [
        {"LX001_service_date": "20220101", "vx_date_of_loss": f"2022010{day}"}
        for day in (1, 1, 8, 9, 0)
    ]
    lines = inbox("claims", "header", "", " " * 7 + "{}", "{", *map(json.dumps, claims))
    assert rows(ask("claim_file_counters", inbox_lines=lines)) == [
        ("a.txt", 9, 3, 2, 1, 1, 2, 0)
    ]


def test_missing_diagnosis_code_counts_once_per_claim_and_blocks_only_without_known_code(
    ask,
):
    code_lists = ["X.1, X1,,A1", "X1,a1,N1"]
    claims = [
        (key, 1, "PB", {"claim_type": "837P", "diagnoses": codes})
        for key, codes in enumerate(code_lists, 9000001)
    ]
    result = ask(
        "missing_diagnosis_codes",
        pre_billing=make_records("pm_sk cust_id status content", *claims),
        customers=make_records("cust_id skip_diagnoses", (1, False)),
        code_sets=make_records(
            "code_set code info", ("icd", "A1", "known"), ("icd", "N1", None)
        ),
    )
    assert rows(result) == [
        ("N1", 1, 1, 9000002),
        ("X1", 2, 1, 9000001),
        ("a1", 1, 1, 9000002),
    ]


def test_charge_total_audit_compares_exact_numeric_values(ask):
    documents = [
        {
            "total_charges": "12.5",
            "LX01_charge": "12.50",
            "LX01_non_covered_charge": "x",
        },
        {"total_charges": "5", "LX01_charge": "4"},
        {"total_charges": "5"},
        {"total_charges": "5", "LX01_charge": None},
        "broken",
    ]
    result = ask(
        "charge_total_audit",
        pre_billing=make_records("pm_sk content", *enumerate(documents)),
    )
    assert rows(result) == [
        (1, "mismatch", 5, 4, 0.25),
        (2, "mismatch", 5, 0, None),
        (3, "unreadable", 5, None, None),
    ]


def test_key_profile_distinguishes_missing_null_and_empty_values(ask):
    claims = make_records(
        "pm_sk content",
        *enumerate([{}, {"a": None}, {"a": ""}, {"a": " ", "A": "1"}, "[]", None]),
    )
    result = ask("document_key_profile", pre_billing=claims)
    assert rows(result) == [
        ("pre_billing", "A", 3, 0, 0, 1),
        ("pre_billing", "a", 1, 1, 1, 1),
    ]


def test_rule_coverage_lists_shadowed_unused_and_invalid_rules(ask):
    rules = [
        (key, "prefix", carrier, "C", None)
        for key, carrier in enumerate(["acme", "AC", "other", "(", None])
    ]
    claim = {
        "pm_sk": 1,
        "status": "PB",
        "data_modified": False,
        "insurance_name": "ACME",
        "claim_num": "C1",
    }
    rules = make_records("rule_id rule_set carrier claim_prefix fax", *rules)
    result = rows(
        ask(
            "fax_rule_coverage",
            pre_billing=[claim | {"content": {}}],
            routing_rules=rules,
        )
    )
    assert [row[2:] for row in result] == [
        (True, 1, 1),
        (True, 1, 0),
        (True, 0, 0),
        (False, 0, 0),
        (False, 0, 0),
    ]


def test_hold_issues_are_counted_once_per_bill_with_numbers_masked(ask):
    holds = [
        (1, "Total 1.50; total 7", LATE),
        (2, " TOTAL 3 ; ", EARLY),
        (3, None, LATE),
        (4, ";", LATE),
    ]
    bills = [
        bill | {"queue": "pending", "processed": False}
        for bill in make_records("id holding_info created_at", *holds)
    ]
    assert rows(ask("hold_issue_counts", raw_bills=bills)) == [
        (None, "total #", 2, 1, EARLY)
    ]


def test_aging_buckets_count_max_charge_once_per_claim(ask):
    alert_rows = [
        (1, " Coding", 29, "1234.50"),
        (1, "CODING", -3, "7"),
        (None, "coding", 0, "9"),
        (1, "coding", 30, "7"),
    ]
    alerts = [
        (key, team, RUN_DATE - timedelta(days=age), Decimal(amount), False)
        for key, team, age, amount in alert_rows
    ]
    alerts += [(2, " ", None, None, False), (3, "coding", RUN_DATE, None, None)]
    result = ask(
        "alert_aging_buckets",
        alerts=make_records("pm_sk assigned effective_date charges processed", *alerts),
    )
    assert rows(result) == [
        ("coding", "0-29", 3, 1, Decimal("1234.50"), "$1,235"),
        ("coding", "30-89", 1, 1, 7, "$7"),
        (None, "unknown", 1, 1, 0, "$0"),
    ]


def test_top_rejection_code_is_ranked_by_claim_count_not_alert_count(ask):
    result = ask(
        "carrier_rejection_rates",
        pre_billing=make_records("pm_sk", *((key,) for key in range(5))),
        billing=make_records(
            "pm_sk created_at",
            *((key, EARLY) for key in range(4)),
            (0, LATE),
            (4, None),
        ),
        alerts=make_records(
            "pm_sk code", (0, "B"), (0, "B"), (1, "A"), (2, None), (4, "B")
        ),
    )
    assert rows(result) == [(None, date(2021, 12, 1), 4, 3, 0.75, "A")]


def test_ledger_audit_allows_one_entry_per_matching_claim(ask):
    entries = [("A", "1"), ("A", "1"), ("B", ""), ("B", ""), ("C", "1"), ("A", None)]
    claims = [
        (key, account, {"vx_carrier_claim_number": number})
        for key, (account, number) in enumerate(entries[:3])
    ]
    ledger = make_records("pat_acct vx_carrier_claim_number", *entries)
    result = ask(
        "mask_ledger_audit",
        mask_ledger=ledger,
        pre_billing=make_records("pm_sk pat_acct content", *claims),
    )
    assert rows(result) == [
        ("A", None, "null_key", 1, 0),
        ("B", "", "repeated", 2, 1),
        ("C", "1", "no_claim", 1, 0),
    ]


def test_provider_enrollment_is_checked_per_customer(ask):
    claim_rows = [
        (1, "01", EARLY),
        (1, "01", LATE),
        (1, "1", None),
        (2, "01", LATE),
        (None, "7", LATE),
        (1, "", LATE),
    ]
    claims = [
        (cust_id, {"billing_provider_taxid": tax_id}, created_at)
        for cust_id, tax_id, created_at in claim_rows
    ]
    enrollment = make_records(
        "cust_id billing_provider_taxid", (2, "01"), (2, "01"), (None, "01")
    )
    result = ask(
        "unenrolled_providers",
        pre_billing=make_records("cust_id content created_at", *claims),
        enrollment=enrollment,
    )
    assert rows(result) == [(1, "01", 2, LATE, True), (1, "1", 1, None, False)]


def test_cross_check_does_not_treat_nulls_as_mismatches(ask):
    claims = make_records(
        "pm_sk pat_acct content",
        (1, "A", {"total_charges": "2.5"}),
        (2, None, {"total_charges": "x"}),
    )
    bills = [
        (1, None, Decimal("2.50"), LATE),
        (1, "", Decimal(3), LATE),
        (1, "a", None, EARLY),
    ]
    bills += [(None, "A", None, None)]
    bills, alerts = (
        make_records("pm_sk pat_acct charges created_at", *values)
        for values in (bills, [(2, "B", Decimal(1), None), (3, None, None, LATE)])
    )
    assert rows(
        ask("cross_check_claims", pre_billing=claims, billing=bills, alerts=alerts)
    ) == [
        ("alerts", 2, "never_billed", 1, None),
        ("alerts", 3, "unknown_claim", 1, LATE),
        ("billing", 1, "charges", 1, LATE),
        ("billing", 1, "pat_acct", 2, EARLY),
        ("billing", None, "no_key", 1, None),
    ]
