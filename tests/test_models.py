"""Tests for model quality on held-out data and for data leakage."""

import statistics
from datetime import date, datetime

import pytest

from claimflow import Warehouse
from claimflow.models import assignee, payment_days, rejection
from tests.support import read_records, rows, run_sql

EARLY = datetime(2021, 1, 1)
LATE = datetime(2022, 1, 1)


def test_rejection_model_ranks_holdout_claims_without_label_leakage(spark, samples):
    warehouse = Warehouse(spark, samples / "sf0.01")
    result = rejection.run_rejection_model(warehouse)
    predictions = rows(result.rows)
    _, labels = run_sql(
        warehouse.source,
        """
        SELECT pm_sk, EXISTS (SELECT * FROM alerts a WHERE a.pm_sk = c.pm_sk)
        FROM pre_billing c SEMI JOIN billing USING (pm_sk) WHERE created_at >= '2021-11-01' ORDER BY pm_sk
        """,
    )
    assert [(key, rejected) for key, _, rejected in predictions] == labels
    risks_by_label = {
        label: [risk for _, risk, rejected in predictions if rejected == label]
        for label in (True, False)
    }
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2
        for pos in risks_by_label[True]
        for neg in risks_by_label[False]
    )
    assert auc > 0.7 and result.counts["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert warehouse.history("models/rejection").complete()

    warehouse.publish(
        "alerts", warehouse.table("alerts").join(result.rows, "pm_sk", "left_anti")
    )
    predictions_without_labels = rows(rejection.run_rejection_model(warehouse).rows)
    assert [risk for _, risk, _ in predictions_without_labels] == pytest.approx(
        [risk for _, risk, _ in predictions], abs=1e-6
    )


def test_rejection_risk_is_valid_probability_with_single_class_training_data(build):
    warehouse = build(
        pre_billing=[
            {"pm_sk": 1, "created_at": EARLY, "content": {"claim_type": "837P"}},
            {"pm_sk": 2, "created_at": LATE, "insurance_name": "UNSEEN"},
        ],
        billing=[{"bill_id": key, "pm_sk": key} for key in (1, 2)],
    )
    ((key, risk, rejected),) = rows(rejection.run_rejection_model(warehouse).rows)
    assert (key, rejected) == (2, False) and 0 <= risk < 0.5


def test_payment_model_outperforms_median_baseline_on_holdout_accounts(spark, samples):
    warehouse = Warehouse(spark, samples / "sf0.1")
    result = payment_days.run_payment_model(warehouse)
    _, accounts = run_sql(
        warehouse.source,
        """
        SELECT cust_id, pat_acct, billed < '2021-09-01', if(paid >= billed, paid - billed, NULL)
        FROM (SELECT cust_id, pat_acct, min(created_at)::DATE AS billed FROM billing GROUP BY ALL)
        LEFT JOIN (
            SELECT cust_id, pat_acct, min(trans_date) AS paid FROM settlements
            WHERE kind = 'payment' AND NOT duplicate_payment AND charges > 0 GROUP BY ALL
        ) USING (cust_id, pat_acct)
        WHERE cust_id || pat_acct || billed IS NOT NULL ORDER BY ALL
        """,
    )
    predictions = rows(
        result.rows, "cust_id", "pat_acct", "false", "actual_days", "predicted_days"
    )
    assert [row[:4] for row in predictions] == [
        account for account in accounts if not account[2]
    ]
    median_days = statistics.median(
        days for *_, is_train, days in accounts if is_train and days is not None
    )
    labeled_predictions = [
        (actual, predicted)
        for *_, actual, predicted in predictions
        if actual is not None
    ]
    model_mae = statistics.mean(
        abs(actual - predicted) for actual, predicted in labeled_predictions
    )
    baseline_mae = statistics.mean(
        abs(actual - median_days) for actual, _ in labeled_predictions
    )
    assert model_mae < 0.7 * baseline_mae and all(
        predicted >= 0 for *_, predicted in predictions
    )
    assert (
        result.counts["mean_absolute_error"],
        result.counts["error_of_median"],
    ) == pytest.approx((model_mae, baseline_mae))


@pytest.mark.parametrize(
    ("paid_on", "predicted"),
    [(date(2021, 1, 11), 10), (date(2021, 1, 1), 0), (date(2020, 1, 1), None)],
)
def test_payment_model_handles_one_or_zero_training_accounts(build, paid_on, predicted):
    payment = {
        "kind": "payment",
        "duplicate_payment": False,
        "charges": 5,
        "trans_date": paid_on,
    }
    warehouse = build(
        billing=[
            {"bill_id": 1, "cust_id": 1, "pat_acct": "A", "created_at": EARLY},
            {
                "bill_id": 2,
                "cust_id": 1,
                "pat_acct": "B",
                "created_at": LATE,
                "insurance_name": "UNSEEN",
            },
        ],
        settlements=[{"cust_id": 1, "pat_acct": "A", **payment}],
    )
    assert rows(payment_days.run_payment_model(warehouse).rows) == [
        (1, "B", pytest.approx(predicted), None)
    ]


def test_assignee_model_meets_accuracy_threshold_on_holdout_alerts(spark, samples):
    warehouse = Warehouse(spark, samples / "sf0.1")
    result = assignee.run_assignee_model(warehouse)
    suggestions = {(key, note): team for key, note, team in result.rows.collect()}
    holdout_alerts = [
        alert
        for alert in read_records(warehouse.source, "alerts")
        if None not in (alert["pm_sk"], alert["note"], alert["created_at"])
        and alert["created_at"] >= assignee.TRAIN_BEFORE
    ]
    assert suggestions.keys() == {
        (alert["pm_sk"], alert["note"]) for alert in holdout_alerts
    } and all(suggestions.values())
    accuracy = statistics.mean(
        suggestions[alert["pm_sk"], alert["note"]] == team
        for alert in holdout_alerts
        if (team := (alert["assigned"] or "").strip().lower())
    )
    assert accuracy > 0.85 and result.counts["accuracy"] == pytest.approx(accuracy)


def test_unseen_note_is_classified_by_tokens_or_falls_back_to_most_frequent_team(build):
    training_examples = [
        ("modifier refused", " Coding"),
        ("zip missing", "DESK"),
        ("state missing", "desk"),
        ("other", ""),
    ]
    warehouse = build(
        alerts=[
            {"pm_sk": 1, "note": note, "assigned": team, "created_at": EARLY}
            for note, team in training_examples
        ]
        + [
            {"pm_sk": 2, "note": note, "assigned": "New", "created_at": LATE}
            for note in ("bad MODIFIER", "", "???")
        ]
    )
    suggestions = rows(
        assignee.run_assignee_model(warehouse).rows, "note", "suggested_team"
    )
    assert suggestions == [("", "desk"), ("???", "desk"), ("bad MODIFIER", "coding")]
