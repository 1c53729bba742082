"""Tests for jobs that publish a new version of the claims table. All claims are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimflow import Warehouse
from claimflow.claims.changes import read_change_log
from claimflow.claims.diagnoses import run_descriptions, assign_batches
from claimflow.claims.edits import run_edits, run_key_copy
from claimflow.claims.typed import run_typed_load
from claimflow.plans.nightly_claims import run_nightly
from claimflow.sources.deliveries import run_merge
from claimflow.sources.schemas import SchemaError
from tests.support import (
    documents,
    read_exported_lines,
    lines,
    rows,
    stopped_while_writing,
    write_table,
)

RUN_DATE = date(2022, 1, 21)


def test_edits_apply_in_order_and_are_idempotent(spark, build):
    unedited_json = '{ "a" : 1.50 }'
    warehouse = build(
        pre_billing=[
            {
                "pm_sk": 1,
                "status": "W",
                "note": "old",
                "content": {"a": "1", "b": None},
            },
            {"pm_sk": 2, "status": "W", "content": "not JSON"},
            {"pm_sk": 3, "status": "B", "content": unedited_json},
        ]
    )
    edits = {
        "b.txt": [
            "1|document|a|x | y",
            "1|column|note|",
            "2|document|a|1",
            "2|column|status|E",
        ],
        "a.txt": [
            "1|document|a|early",
            "9|column|status|E",
            "1|column|pm_sk|5",
            "1|document",
            "x|column|note|y",
        ],
    }
    for _ in range(2):
        run_edits(warehouse, lines(spark, edits))
        assert rows(
            warehouse.table("pre_billing"), "pm_sk", "status", "note", "content"
        ) == [
            (1, "W", "", '{"b":null,"a":"x | y"}'),
            (2, "E", None, "not JSON"),
            (3, "B", None, unedited_json),
        ]
    assert rows(warehouse.table("quarantine/claim_edits"), "line_no", "reason") == [
        (2, "unknown claim"),
        (3, "not an editable field"),
        (4, "fewer than four fields"),
        (5, "key is not a number"),
    ]


def test_key_copy_accepts_any_key_and_writes_null_for_missing_source(spark, build):
    contents = {
        1000001: {"from": "x", "to": "y"},
        1000002: {},
        1000003: None,
        1000004: {"from": "x"},
    }
    warehouse = build(
        pre_billing=[
            {"pm_sk": key, "content": content} for key, content in contents.items()
        ]
    )
    claim_keys_df = lines(
        spark, {"keys.txt": ["1000001", "1000001", "1000002", "1000003", "7777777"]}
    )
    assert run_key_copy(warehouse, claim_keys_df, "from", "to").counts == {
        "claims_changed": 2
    }
    expected_updates = {1000001: {"from": "x", "to": "x"}, 1000002: {"to": None}}
    assert documents(warehouse.table("pre_billing")) == contents | expected_updates


def test_descriptions_job_is_idempotent_and_reports_unknown_codes(build):
    contents = {
        1: {"claim_type": "837P", "diagnoses": "B2.0, A1.1,A1.1,Z9"},
        2: {"claim_type": "837P", "diagnoses": "Z.9"},
        3: {"claim_type": "837P", "diagnoses": "A1.1", "dx_code_desc": None},
    }
    warehouse = build(
        pre_billing=[
            {"pm_sk": key, "cust_id": 7, "status": "W", "content": doc}
            for key, doc in contents.items()
        ],
        code_sets=[
            {"code_set": "icd", "code": code, "info": info}
            for code, info in [("A11", "it's a"), ("B20", "b")]
        ],
    )
    expected = contents | {1: contents[1] | {"dx_code_desc": "A11|ITS A@B20|B"}}
    for expected_updated in (1, 0):
        assert run_descriptions(warehouse).counts == {
            "claims_updated": expected_updated,
            "without_known_code": 1,
        }
        assert documents(warehouse.table("pre_billing")) == expected
    assert rows(warehouse.table("unknown_diagnoses")) == [(2, "Z9")]


def test_assign_batches_fills_all_but_the_last_batch(spark):
    batches_df = assign_batches(
        spark.range(5).selectExpr("50 - 10 * id AS pm_sk"), batch_size=2
    )
    assert rows(batches_df) == [
        (10, 1, 1),
        (20, 1, 2),
        (30, 2, 1),
        (40, 2, 2),
        (50, 3, 1),
    ]


def test_typed_load_preserves_all_keys_and_reports_problems(build):
    content = {
        "total_charges": "1,00",
        "vx_date_of_loss": "20220101",
        "LX001_service_date": "20220102",
        "x": None,
    }
    warehouse = build(
        pre_billing=[{"pm_sk": 1, "content": content}, {"pm_sk": 2, "content": "[]"}]
    )
    run_typed_load(warehouse)
    assert rows(warehouse.table("typed_claims"), "pm_sk", "doc") == [
        (1, content),
        (2, None),
    ]
    assert rows(warehouse.table("claim_problems")) == [
        (1, "unreadable total_charges"),
        (2, "no document"),
    ]


def test_typed_load_rejects_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"pm_sk": ["1"]}), tmp_path / "pre_billing.parquet")
    with pytest.raises(ValueError, match="pm_sk should be bigint"):
        run_typed_load(Warehouse(spark, tmp_path))


def test_failed_nightly_run_resumes_from_checkpoint_and_publishes_once(
    sample_warehouse,
):
    warehouse = sample_warehouse
    before_df = warehouse.table("pre_billing")
    with stopped_while_writing("cleaned"):
        run_nightly(warehouse, RUN_DATE)
    with stopped_while_writing("pre_billing"):
        run_nightly(warehouse, RUN_DATE)
    assert rows(warehouse.table("pre_billing")) == rows(before_df)

    resumed = run_nightly(warehouse, RUN_DATE)
    rerun = run_nightly(warehouse, RUN_DATE)

    stages = [
        f"nightly/{RUN_DATE}/{stage}" for stage in ("described", "routed", "cleaned")
    ]
    assert [
        len(warehouse.history(name).complete()) for name in [*stages, "pre_billing"]
    ] == [1, 1, 1, 1]
    assert (
        resumed.counts == rerun.counts
        and resumed.counts["described"]
        and resumed.counts["routed"]
    )
    assert (
        len(read_exported_lines(warehouse, f"clean_claims/{RUN_DATE}"))
        == resumed.counts["passed"]
    )
    expected_changes = (
        resumed.counts["zips_expanded"]
        + resumed.counts["clamped"]
        + 2 * resumed.counts["errors"]
    )
    assert read_change_log(warehouse, RUN_DATE).count() == expected_changes
    after_df = warehouse.table("pre_billing")
    assert rows(after_df, "pm_sk") == rows(before_df, "pm_sk")
    assert rows(after_df.filter("status = 'B'")) == rows(
        before_df.filter("status = 'B'")
    )


def test_failed_nightly_run_restarts_if_source_table_changed(sample_warehouse):
    warehouse = sample_warehouse
    with stopped_while_writing("routed"):
        run_nightly(warehouse, RUN_DATE)
    remaining_df = warehouse.publish(
        "pre_billing", warehouse.table("pre_billing").filter("status <> 'W'")
    ).rows
    assert rows(run_nightly(warehouse, RUN_DATE).rows, "pm_sk") == rows(
        remaining_df, "pm_sk"
    )


def test_unquoted_json_numbers_preserve_original_formatting(spark, build):
    mixed_json = (
        r'{"a": "x\": 2.50", "n": {"k":[1]}, "total_charges": 12345678.90, "b":1.50}'
    )
    contents = [mixed_json, '{"total_charges": 1e2}', '{"b": 01}']
    warehouse = build(
        pre_billing=[
            {"pm_sk": key, "content": text}
            for key, text in enumerate(contents, 5000001)
        ]
    )
    typed_rows = rows(
        run_typed_load(warehouse).rows, "pm_sk", "has_document", "total_charges"
    )
    assert [row[1:] for row in typed_rows] == [
        (True, Decimal("12345678.90")),
        (True, None),
        (False, None),
    ]
    run_key_copy(warehouse, lines(spark, {"keys.txt": ["5000001"]}), "b", "c")
    expected = {
        "a": 'x": 2.50',
        "n": '{"k":[1]}',
        "total_charges": "12345678.90",
        "b": "1.50",
        "c": "1.50",
    }
    assert documents(warehouse.table("pre_billing").filter("pm_sk = 5000001")) == {
        5000001: expected
    }


def test_deliveries_are_upserted_once_and_processed_by_next_nightly_run(
    build, tmp_path
):
    content = {
        "claim_type": "837P",
        "LX01_service_date": "20220101",
        "vx_date_of_loss": "20220101",
    }
    warehouse = build(
        pre_billing=[{"pm_sk": key, "status": "B", "note": "old"} for key in (1, 2, 3)]
    )
    run_nightly(warehouse, RUN_DATE)
    new_claim = {"pm_sk": 4, "status": "PB", "content": content}
    first_delivery = [
        new_claim,
        new_claim,
        {"pm_sk": 1, "note": "first"},
        {"pm_sk": 2},
        {"pm_sk": 2, "note": "rival"},
        {"note": "no key"},
    ]
    paths = [str(tmp_path / name) for name in ("1.parquet", "2.parquet")]
    write_table(Path(paths[0]), "pre_billing", first_delivery)
    write_table(Path(paths[1]), "pre_billing", [{"pm_sk": 1}])

    with stopped_while_writing("pre_billing"):
        run_merge(warehouse, "pre_billing", ["pm_sk"], paths)
    assert run_merge(warehouse, "pre_billing", ["pm_sk"], paths).counts == {
        "inserted": 1,
        "updated": 1,
        "kept": 2,
    }
    assert run_merge(warehouse, "pre_billing", ["pm_sk"], paths[:1]).counts == {
        "inserted": 0,
        "updated": 0,
        "kept": 4,
    }
    assert rows(warehouse.table("pre_billing"), "pm_sk", "note") == [
        (1, None),
        (2, "old"),
        (3, "old"),
        (4, None),
    ]
    assert rows(warehouse.table("quarantine/pre_billing_deliveries"), "pm_sk") == [
        (2,),
        (2,),
        (None,),
    ]
    assert run_nightly(warehouse, date(2022, 1, 22)).counts["passed"] == 1
    with pytest.raises(SchemaError):
        run_merge(warehouse, "billing", ["bill_id"], paths)
