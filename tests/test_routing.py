"""Test fax routing and resends. All carriers and numbers are synthetic."""

import logging
from datetime import datetime

from claimflow.routing.faxes import DirectoryPolicy, run_routing
from claimflow.routing.resends import (
    WORK_TABLE,
    WORKERS_COMPENSATION,
    run_resend_by_edi,
    run_resend_by_fax,
)
from claimflow.routing.state_faxes import run_state_fax_upsert
from tests.support import documents, lines, rows

RUN_TIME = datetime(2022, 1, 21, 12)


def claim(key: int, carrier: str, content: dict | None = None, **overrides) -> dict:
    defaults = {
        "status": "PB",
        "data_modified": False,
        "claim_type": "FP",
        "created_at": RUN_TIME,
        "claim_num": "77-1",
    }
    return {
        "pm_sk": key,
        "insurance_name": carrier,
        "content": content or {},
        **defaults,
        **overrides,
    }


def make_rule(key: int, rule_set: str, carrier: str, **columns) -> dict:
    return {"rule_id": key, "rule_set": rule_set, "carrier": carrier, **columns}


FAX_RULES = [
    make_rule(1, "prefix", "ACME", claim_prefix="77", fax="by prefix"),
    make_rule(
        2,
        "state",
        "ACME",
        state_key="state",
        state="GA",
        needs_no_payer_id=True,
        fax="by state",
    ),
    make_rule(
        3, "state", "ACME", state_key="legacy_state", state="TX", fax="by legacy state"
    ),
    make_rule(4, "directory", "ACME EAST", fax="first party", tp_fax="third party"),
    make_rule(5, "directory", "acme east one ", fax=" single ", tp_fax=" single "),
    make_rule(6, "directory", "ACME (WEST", fax="never", tp_fax="never"),
    make_rule(7, "directory", "NORVANE", fax="skipped", tp_fax="skipped"),
]


def test_routing_uses_first_matching_tier_and_is_idempotent(build, caplog):
    both_states = {"state": "GA", "legacy_state": "TX"}
    warehouse = build(
        routing_rules=FAX_RULES,
        code_sets=[{"code_set": "bad_tax_id", "code": "12345678"}],
        pre_billing=[
            claim(1, "ACME EAST ONE", both_states),
            claim(2, "Acme East", claim_type="TP"),
            claim(3, "ACME EAST", both_states, created_at=datetime(2019, 7, 1)),
            claim(4, "ACME", both_states | {"edi_payer_id": ""}),
            claim(5, "ACME (WEST", {"w9_tax_id": "12345678"}),
            claim(6, "ACME", {"w9_tax_id": "12345678"}, status="W"),
            claim(7, "ACME EAST ONE", {"send_fax_number": "mine"}, data_modified=True),
            claim(8, "NORVANE"),
        ],
    )
    with caplog.at_level(logging.WARNING):
        assert run_routing(warehouse).counts == {
            "invalid_patterns": 1,
            "routed": 5,
            "tax_ids_repaired": 1,
        }
    assert "ACME (WEST" in caplog.text
    routed_df = warehouse.table("pre_billing")
    assert {
        key: (doc.get("send_fax_number"), doc.get("w9_tax_id"))
        for key, doc in documents(routed_df).items()
    } == {
        1: ("single", None),
        2: ("third party", None),
        3: ("by state", None),
        4: ("by legacy state", None),
        5: ("by prefix", "01-2345678"),
        6: (None, "12345678"),
        7: ("mine", None),
        8: (None, None),
    }
    assert run_routing(warehouse).counts["routed"] == 0
    assert rows(warehouse.table("pre_billing")) == rows(routed_df)


def test_dry_run_returns_changes_without_writing(build):
    warehouse = build(
        routing_rules=FAX_RULES,
        pre_billing=[claim(1, "NORVANE", {"send_fax_number": "old"})],
    )
    changes_df = run_routing(
        warehouse, dry_run=True, policy=DirectoryPolicy(skipped_carriers=())
    ).rows
    assert rows(changes_df) == [(1, "send_fax_number", 7, "old", "skipped")]
    assert not warehouse.history("pre_billing").complete()


def test_last_matching_resend_rule_takes_precedence_and_rules_override_per_claim_fax(
    spark, build
):
    edi_content = {"edi_payer_id": "1", "vx_carrier_insured_state": "GA"}
    original_docs = {
        1000001: edi_content | {"vx_claim_type": "TP"},
        1000002: edi_content | {"vx_claim_type": "FP"},
        1000003: {"edi_payer_id": None},
        1000004: {"edi_payer_id": "1"},
    }
    warehouse = build(
        pre_billing=[
            claim(key, "ACME", content) for key, content in original_docs.items()
        ],
        routing_rules=[
            make_rule(1, "resend", "acme", fp_tp="TP", fax="earlier"),
            make_rule(2, "resend", "AC|XY", fp_tp="TP", fax="later"),
            make_rule(3, "state_fax", "ACME", state="GA", fax="state"),
        ],
    )
    key_lines_df = lines(spark, {"keys.txt": map(str, original_docs)})
    run_resend_by_fax(
        warehouse,
        key_lines_df,
        lines(spark, {"faxes.txt": ["1000002|own", "1000003 | own", "oops"]}),
    )
    resend_docs = documents(warehouse.table(WORK_TABLE))
    assert {
        key: (doc.get("send_fax_number"), "edi_payer_id" in doc)
        for key, doc in resend_docs.items()
    } == {
        1000001: ("later", False),
        1000002: ("state", False),
        1000003: ("own", False),
        1000004: (None, True),
    }
    assert documents(warehouse.table("pre_billing")) == original_docs


def test_exact_carrier_name_is_not_treated_as_regex(spark, build):
    content = {"claim_type": "837P", "vx_carrier_lob": WORKERS_COMPENSATION}
    carriers = {1000001: "ACME (R)", 1000002: "acme (r)", 1000003: "OTHER"}
    warehouse = build(
        pre_billing=[claim(key, carrier, content) for key, carrier in carriers.items()],
        routing_rules=[
            make_rule(1, "work_comp", "acme", payer_id="loose"),
            make_rule(2, "work_comp", "ACME (R)", exact_name=True, payer_id="exact"),
        ],
    )
    resend_docs = documents(
        run_resend_by_edi(
            warehouse, lines(spark, {"keys.txt": map(str, carriers)})
        ).rows
    )
    assert [resend_docs[key].get("edi_payer_id") for key in carriers] == [
        "exact",
        "loose",
        None,
    ]


def test_state_faxes_are_upserted_into_existing_table(spark, build):
    rules = [
        make_rule(1, "state_fax", "X", state="GA", fax="1"),
        make_rule(2, "state_fax", "X", state="TX"),
    ]
    warehouse = build(routing_rules=rules)
    first_run = run_state_fax_upsert(
        warehouse,
        lines(spark, {"a.txt": ["GA|1", "GA | 1-555-555-0100", "AK|"]}),
        RUN_TIME,
    )
    assert first_run.counts == {
        "inserted": 0,
        "updated": 1,
        "kept": 1,
        "quarantined": 1,
    }
    run_state_fax_upsert(
        warehouse, lines(spark, {"b.txt": ["AK|5555550101"]}), RUN_TIME
    )
    assert rows(warehouse.table("state_fax")) == [
        ("AK", "555-555-0101", RUN_TIME),
        ("GA", "555-555-0100", RUN_TIME),
        ("TX", None, None),
    ]
