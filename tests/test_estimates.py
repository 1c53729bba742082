"""Tests for the accuracy of approximate aggregates and the sort order of query results."""

from bisect import bisect_left, bisect_right

import pytest

from claimflow.billing.accounts import (
    estimate_distinct_accounts,
    build_monthly_account_sketches,
)
from claimflow.catalog import load_sql, get_named_queries
from claimflow.claims.lines import compute_charge_percentiles
from tests.support import run_sql

QUERIES = get_named_queries()


def assert_ranks_within_one_percent(row, sorted_charges: list) -> None:
    count = len(sorted_charges)
    assert row.line_count == count and row.p50 <= row.p90 <= row.p99
    for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        below = bisect_left(sorted_charges, estimate)
        at_or_below = bisect_right(sorted_charges, estimate)
        assert below < at_or_below
        assert (
            at_or_below >= (quantile - 0.01) * count - 1
            and below <= (quantile + 0.01) * count + 1
        )


def test_account_estimates_are_close_to_exact_counts(spark, samples):
    _, exact = run_sql(
        samples / "sf0.1",
        """
        SELECT insurance_name, date_trunc('month', created_at)::DATE, count(*), count(DISTINCT (cust_id, pat_acct))
        FROM billing WHERE cust_id || pat_acct || insurance_name || created_at IS NOT NULL
        GROUP BY ROLLUP (1, 2)
        """,
    )
    estimates = {
        row[:2]: row
        for row in QUERIES["approx_billed_accounts"](
            spark, str(samples / "sf0.1")
        ).collect()
    }
    assert len(estimates) == len(exact)
    for carrier, month, sends, accounts in exact:
        assert estimates[carrier, month].sends == sends
        assert estimates[carrier, month].accounts == pytest.approx(
            accounts, rel=0.05, abs=2
        )


def test_merged_sketches_do_not_double_count_accounts(spark):
    def build_sketches(start: int, end: int):
        columns = ["1L AS cust_id", "string(id) AS pat_acct", "'A' AS insurance_name"]
        bills_df = spark.range(start, end).selectExpr(
            *columns, "TIMESTAMP_NTZ '2022-01-05' AS created_at"
        )
        return build_monthly_account_sketches(bills_df)

    for row in estimate_distinct_accounts(
        build_sketches(0, 60_000).union(build_sketches(30_000, 90_000))
    ).collect():
        assert (row.sends, row.accounts) == (120_000, pytest.approx(90_000, rel=0.05))


def test_charge_percentiles_are_within_tolerance_on_sample_claims(spark, samples):
    _, exact = run_sql(
        samples / "sf0.01",
        f"""
        SELECT procedure_code, list(charge ORDER BY charge) FROM ({load_sql("service_lines")})
        WHERE procedure_code IS NOT NULL AND charge IS NOT NULL GROUP BY ALL
        """,
    )
    estimates = QUERIES["approx_line_charge_percentiles"](
        spark, str(samples / "sf0.01")
    ).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert_ranks_within_one_percent(row, dict(exact)[row.procedure_code])


def test_charge_percentiles_are_within_tolerance_for_high_volume_procedure(spark):
    lines_df = spark.range(0, 100_000, numPartitions=16).selectExpr(
        "'Y1' AS procedure_code",
        "CAST(exp(pmod(hash(id), 27000) / 1000) AS decimal(18,2)) AS charge",
    )
    assert_ranks_within_one_percent(
        compute_charge_percentiles(lines_df).first(),
        sorted(row.charge for row in lines_df.collect()),
    )


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("find_alerts", {"effective_date": "descending"}),
        ("billing_history", {"pat_acct": "ascending", "bill_sent_at": "descending"}),
        ("resend_review", {"insurance_name": "ascending"}),
        (
            "pending_review",
            {
                "created_date": "descending",
                "cust_id": "ascending",
                "pat_acct": "ascending",
            },
        ),
    ],
)
def test_query_results_are_sorted_with_null_as_greatest_value(
    spark, samples, name, order
):
    actual = QUERIES[name](spark, str(samples / "sf0.01")).collect()
    expected = list(actual)
    for column, direction in reversed(order.items()):
        expected.sort(
            key=lambda row, by=column: (row[by] is None, row[by]),
            reverse=direction == "descending",
        )
    assert actual == expected
