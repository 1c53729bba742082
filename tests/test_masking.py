"""Tests for the masked export and its ledger. All personal data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from claimflow.masking.delivery import run_delivery
from claimflow.masking.export import EXPORT_NAME, ExportError, run_export
from claimflow.masking.policy import REPLACEMENT_VALUES, MaskPolicy
from tests.support import read_exported_documents, rows, stopped_while_writing

# This is still the evening of January 20 in New York, so the run date is 2022-01-20.
RUN_TIME = datetime(2022, 1, 21, 2)
SENSITIVE_FIELDS = {
    "patient_ssn": "000000001",
    "patient_dob": "19700101",
    "LX02_charge": "1",
    "LX001_charge": "1",
}


def make_retained_fields(key: int) -> dict:
    identifiers = {
        "cust_id": str(key),
        "pat_acct": f"A{key}",
        "vx_carrier_claim_number": f"C{key}",
    }
    return identifiers | {"total_charges": "12.5", "LX010_charge": "1", "extra": None}


@pytest.fixture
def warehouse(build):
    created_at_by_key = {
        1: datetime(2021, 8, 2),
        2: RUN_TIME,
        3: RUN_TIME,
        4: datetime(2021, 8, 1, 23),
        5: RUN_TIME,
    }
    cohorts = {1: "north", 2: "south", 3: None, 4: "north", 5: "north"}
    return build(
        pre_billing=[
            {
                "pm_sk": key,
                "cust_id": key,
                "pat_acct": f"A{key}",
                "created_at": created_at,
                "content": make_retained_fields(key) | SENSITIVE_FIELDS,
            }
            for key, created_at in created_at_by_key.items()
        ],
        billing=[
            {"bill_id": bill_id, "pm_sk": key}
            for bill_id, key in enumerate([1, 1, 2, 3, 4])
        ],
        customers=[
            {"cust_id": key, "export_cohort": cohort} for key, cohort in cohorts.items()
        ],
    )


def test_exports_masked_claims_once_per_cohort(warehouse):
    assert run_export(warehouse, RUN_TIME, cohorts=["north"]).counts == {"north": 1}
    assert read_exported_documents(warehouse, EXPORT_NAME) == [
        make_retained_fields(1) | REPLACEMENT_VALUES | {"LX01_charge": "12.5"}
    ]
    assert list(
        Path(warehouse.output).glob(
            f"{EXPORT_NAME}/*/lines/run_date=2022-01-20/cohort=north/part-*"
        )
    )
    assert rows(warehouse.table("mask_ledger")) == [
        (1, "A1", Decimal("12.50"), "C1", RUN_TIME)
    ]

    assert run_export(warehouse, RUN_TIME, cohorts=["south"]).counts == {"south": 1}
    assert run_export(warehouse, RUN_TIME + timedelta(days=1)).counts == {}


@pytest.mark.parametrize("stopped_at", [EXPORT_NAME, "mask_ledger"])
@pytest.mark.parametrize("resumed_after", [timedelta(0), timedelta(days=1)])
def test_interrupted_export_resumes_without_losing_or_duplicating_claims(
    warehouse, stopped_at, resumed_after
):
    with stopped_while_writing(stopped_at):
        run_export(warehouse, RUN_TIME)
    assert warehouse.table("mask_ledger").isEmpty()
    run_export(warehouse, RUN_TIME + resumed_after)
    run_export(warehouse, RUN_TIME)
    assert sorted(
        doc["pat_acct"] for doc in read_exported_documents(warehouse, EXPORT_NAME)
    ) == ["A1", "A2"]
    assert rows(warehouse.table("mask_ledger"), "pat_acct") == [("A1",), ("A2",)]


def test_export_leaking_sensitive_data_is_not_committed_or_added_to_ledger(warehouse):
    with pytest.raises(ExportError, match="2 masked claims"):
        run_export(
            warehouse, RUN_TIME, policy=MaskPolicy(replacements={"patient_ssn": "0"})
        )
    assert not warehouse.history(EXPORT_NAME).complete()
    assert warehouse.table("mask_ledger").isEmpty()


def test_failed_delivery_can_be_retried_when_claims_are_already_in_ledger(
    warehouse, tmp_path
):
    run_export(warehouse, RUN_TIME)
    run_date = date(2022, 1, 20)
    destination = tmp_path / "destination"
    with stopped_while_writing("south_2022-01-20"):
        run_delivery(warehouse, run_date, str(destination))
    result = run_delivery(warehouse, run_date, str(destination))
    assert (
        result.counts == {"north": 1, "south": 1}
        and len(list(destination.rglob("_COMPLETE"))) == 2
    )
    assert rows(result.rows, "cohort", "line_no") == [("north", 1), ("south", 1)]
    assert run_delivery(warehouse, date(2022, 1, 21), str(destination)).counts == {}
