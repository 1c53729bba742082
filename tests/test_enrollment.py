"""Tests for loading provider rosters. All providers and identifiers are synthetic."""

from claimflow.enrollment.profiles import ADDRESS, NAME, NPI, PHONE, TAX_ID
from claimflow.enrollment.rosters import (
    LAYOUTS,
    parse_roster,
    build_enrollment_rows,
    run_roster_load,
)
from tests.support import lines, rows


def read(spark, layout_name: str, files: dict) -> list[tuple]:
    layout = LAYOUTS[layout_name]
    return rows(
        build_enrollment_rows(parse_roster(lines(spark, files), layout), layout),
        "cust_id",
        *layout.columns
    )


def test_contacts_are_deduplicated_within_but_not_across_files(spark):
    line = "00-01 | O'HARE-CARE, P.C. | 12-3 | | (555) 555-0100 | ignored"
    files = {
        "101_a.txt": [line, line.replace(" | ", "|")],
        "x1019_b.txt": [line],
        "no_customer.txt": [line],
    }
    assert (
        read(spark, "contacts", files)
        == [(101, "0001", "OHARECARE P.C.", "12-3", None, "5555550100")] * 2
    )


def test_csv_roster_skips_header_and_parses_quoted_fields(spark):
    csv_lines = [
        "provider,tax id,npi,taxonomy",
        '"ACME, P.C.",00-01, 7 ,',
        '"TOO, FEW",1,2',
    ]
    assert read(spark, "taxonomy", {"101.csv": csv_lines}) == [
        (101, "ACME P.C.", "0001", "7", None)
    ]


def test_names_roster_keeps_latest_name_per_tax_id(spark):
    assert read(
        spark, "names", {"101.txt": ["00-01|ZED", "0001|ACME", "|", "no pipe"]}
    ) == [
        (101, "", ""),
        (101, "0001", "ACME"),
    ]


def test_roster_load_refreshes_all_customer_names_but_enriches_only_loaded_customers(
    spark, build
):
    claim_providers = [
        (101, "1", "B"),
        (101, "1", "A"),
        (101, "1", "A"),
        (101, "2", "C"),
        (102, "2", "D"),
    ]
    warehouse = build(
        customers=[
            {"cust_id": 101, "cust_name": "First"},
            {"cust_id": 102, "cust_name": "Second"},
        ],
        enrollment=[
            {"cust_id": 102, "cust_name": "Stale", TAX_ID: "2"},
            {"cust_id": 101, TAX_ID: "2", ADDRESS: ""},
        ],
        pre_billing=[
            {
                "pm_sk": key,
                "cust_id": cust_id,
                "content": {TAX_ID: tax_id, NPI: npi, PHONE: ""},
            }
            for key, (cust_id, tax_id, npi) in enumerate(claim_providers)
        ],
    )
    result = run_roster_load(
        warehouse, lines(spark, {"101.txt": ["1|ACME", "oops"]}), LAYOUTS["names"]
    )
    assert result.counts == {"lines_read": 2, "lines_rejected": 1, "rows_added": 1}
    assert rows(
        warehouse.table("enrollment"), "cust_name", TAX_ID, NAME, NPI, ADDRESS, PHONE
    ) == [
        ("First", "1", "ACME", "A; B", ", ,  ", None),
        ("First", "2", None, "C", "", None),
        ("Second", "2", None, None, None, None),
    ]
    assert rows(warehouse.table("quarantine/rosters"), "line", "reason") == [
        ("oops", "too few fields")
    ]
