"""Test research queries against hand-computed results. All claims, bills and numbers are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from claimflow.alerts.summaries import compute_resolution_times
from claimflow.billing.accounts import build_account_lifecycle
from claimflow.billing.contacts import find_paid_channels, suggest_faxes
from claimflow.billing.history import find_duplicate_sends
from claimflow.claims.cases import group_cases
from claimflow.claims.lines import explode_service_lines
from tests.support import rows, settings, table

RUN_TIME = datetime(2022, 1, 21, 12)
ACCOUNT = {"cust_id": 1, "pat_acct": "A"}


def test_cases_link_transitively_by_account_and_claim_number_in_any_key_order(spark):
    links = {
        2: ("A", "1"),
        9: ("B", "1"),
        8: ("B", "2"),
        3: ("C", "2"),
        7: ("C", "3"),
        1: ("D", "3"),
    }
    links |= {4: ("", ""), 5: ("", ""), 6: (None, None)}
    claims = [
        {
            "pm_sk": key,
            "cust_id": 1,
            "pat_acct": account,
            "insurance_name": "ACME",
            "claim_num": claim_num,
        }
        for key, (account, claim_num) in links.items()
    ]
    expected = [
        (key, key, 1) if key in (4, 5, 6) else (key, 1, 6) for key in range(1, 10)
    ]
    assert rows(group_cases(table(spark, "pre_billing", claims))) == expected


def test_service_lines_with_different_labels_are_not_merged(spark):
    content = {
        "LX01_charge": "1.5",
        "LX010_units": "2",
        "LX001_note": None,
        "LX01_units": "x",
        "LX1_charge": "9",
    }
    exploded_df = explode_service_lines(
        table(spark, "pre_billing", [{"pm_sk": 1, "content": content}, {"pm_sk": 2}])
    )
    assert rows(exploded_df, "line_label", "line_no", "units", "charge") == [
        ("001", 1, None, None),
        ("01", 1, None, Decimal("1.50")),
        ("010", 10, 2, None),
    ]


def test_duplicate_sends_for_skewed_key_are_detected_across_partitions(spark):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    timestamps = [RUN_TIME] * 400 + [
        RUN_TIME + day - microsecond,
        RUN_TIME + 2 * day - microsecond,
        RUN_TIME + 3 * day,
    ]
    billing_df = table(
        spark,
        "billing",
        [
            {"bill_id": key, "pm_sk": 1, "created_at": ts}
            for key, ts in enumerate(timestamps)
        ],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        duplicates = rows(
            find_duplicate_sends(billing_df),
            "bill_id",
            "previous_bill_id",
            "gap_seconds",
        )
    assert duplicates == [(key, key - 1, 0) for key in range(1, 400)] + [
        (400, 399, 86_399),
        (401, 400, 86_400),
    ]


def test_fax_suggestions_break_recency_ties_by_usage_count_then_number(spark):
    carrier = {"insurance_name": "ACME", "claim_type": "FP"}
    faxes = [
        "5555550101",
        "555-555-0103",
        "1 555 555 0103",
        "5555550102",
        "(555) 555-0102",
        "555-0100",
    ]
    bills = [
        {"bill_id": key, "fax": fax, "sending_method": "fax", **carrier}
        for key, fax in enumerate(faxes)
    ]
    claims = [
        {"pm_sk": 1, "status": "W", **carrier},
        {"pm_sk": 2, "status": "E"},
        {"pm_sk": 3, "status": "B"},
    ]
    suggestions_df = suggest_faxes(
        table(spark, "pre_billing", claims), table(spark, "billing", bills)
    )
    assert rows(suggestions_df) == [(1, "5555550102", 2, None), (2, None, 0, None)]


def test_paid_account_is_attributed_to_each_of_its_channels(spark):
    settlements = [
        {"kind": "payment", "charges": 5},
        {"kind": "invoice", "invoiced_at": RUN_TIME},
    ]
    channels_df = find_paid_channels(
        table(
            spark,
            "billing",
            [
                {"bill_id": 1, "sending_method": "edi", **ACCOUNT},
                {"bill_id": 2, **ACCOUNT},
            ],
        ),
        table(
            spark,
            "settlements",
            [{"duplicate_payment": False, **ACCOUNT, **entry} for entry in settlements],
        ),
        table(
            spark,
            "pre_billing",
            [{"pm_sk": 1, "content": {"vx_carrier_lob": "HOME"}, **ACCOUNT}],
        ),
    )
    assert rows(channels_df) == [
        ("HOME", None, None, None, None, "--", None, None, "2022-01-21", "1-A")
    ]


def test_account_balance_uses_latest_bill_per_claim(spark):
    bill_rows = [
        (1, None, 100),
        (1, RUN_TIME, 70),
        (2, RUN_TIME, 40),
        (2, RUN_TIME, None),
        (None, RUN_TIME, 999),
    ]
    billing = [
        {
            "bill_id": key,
            "pm_sk": claim_key,
            "created_at": created_at,
            "charges": charges,
            **ACCOUNT,
        }
        for key, (claim_key, created_at, charges) in enumerate(bill_rows)
    ]
    payments = [
        {"kind": "payment", "charges": -5, "duplicate_payment": flag, **ACCOUNT}
        for flag in (False, True, None)
    ]
    tables = {
        "raw_bills": [],
        "pre_billing": [],
        "billing": billing,
        "settlements": payments,
    }
    accounts_df = build_account_lifecycle(
        *(table(spark, name, records) for name, records in tables.items())
    )
    assert rows(accounts_df) == [(1, "A", "billed", 0, 0, 5, 70, -5, 75)]


def test_percentile_ranks_are_rounded_up(spark):
    closed_alerts = [
        {
            "processed": True,
            "effective_date": date(2022, 1, 21),
            "processed_at": RUN_TIME + timedelta(days=days),
        }
        for days in [-1, *range(1, 11)]
    ]
    assert rows(compute_resolution_times(table(spark, "alerts", closed_alerts))) == [
        (None, None, 10, 5.5, 5, 9)
    ]
