"""Tests for staging, repairing and closing held bills. All bills and addresses are synthetic."""

import random
from datetime import date, datetime, timedelta

from claimflow.held_bills import addresses
from claimflow.held_bills.queries import validate_street_addresses
from claimflow.held_bills.queues import run_reconciliation
from claimflow.held_bills.repair import run_repairs
from claimflow.held_bills.worklist import WORK_TABLE, build_worklist
from tests.support import documents, read_exported_lines, read_records, rows, table

RUN_DATE = date(2022, 1, 21)
RUN_TIME = datetime(2022, 1, 21, 12)
ADDRESS = {
    "patient_addr1": "1 MAIN ST",
    "patient_city": "ELDMOOR",
    "patient_state": "GA",
    "patient_zip": "00001",
}


def make_bill(key: int, content_fields: dict | None = None, **columns) -> dict:
    defaults = {
        "queue": "pending",
        "cust_id": 1,
        "pat_acct": f"A{key}",
        "processed": False,
        "created_at": RUN_TIME,
    }
    return {
        "id": key,
        "content": ADDRESS | (content_fields or {}),
        **defaults,
        **columns,
    }


def test_worklist_includes_only_recent_unresolved_bills_with_domestic_address(spark):
    eligible_bills = [
        make_bill(1, {"patient_zip": "00001-0001"}, created_at=datetime(2021, 12, 23)),
        make_bill(2, pat_acct=None),
    ]
    excluded_bills = [
        make_bill(3, created_at=datetime(2021, 12, 22, 23, 59)),
        make_bill(4, {"patient_zip": "0001"}),
        make_bill(5, {"patient_city": None}),
        make_bill(6, {"patient_addr1": "3 Calle Lumera"}),
        make_bill(7, processed=None),
        make_bill(8),
    ]
    resolved_bills = [
        make_bill(8, queue="rejected", created_at=datetime(2019, 1, 1)),
        make_bill(2, queue="accepted", pat_acct=None),
    ]
    assert rows(
        build_worklist(
            table(spark, "raw_bills", eligible_bills + excluded_bills + resolved_bills),
            RUN_DATE,
        ),
        "id",
    ) == [(1,), (2,)]


def test_repairs_release_single_issue_bills_and_record_failures(build):
    charges = {
        "LX01_charge": "60",
        "LX02_charge": "40",
        "holding_info": "total <> sum of charges",
    }
    held_bills = {
        1: {
            "holding_info": "facility name;",
            "facility": "ED_Northfield_Medical_Center",
            "facility_npi": "1",
        },
        2: {
            "holding_info": "facility name; city name",
            "facility": "Lake_Regional_Center",
            "facility_npi": "2",
        },
        3: {
            "holding_info": "facility name",
            "facility": "Old (Annex)",
            "facility_npi": "9",
        },
        4: {
            "holding_info": "facility name",
            "facility": "Nowhere",
            "facility_npi": "9",
            "patient_zip": "000010001",
        },
        5: charges | {"total_charges": "200"},
        6: charges | {"total_charges": "200.01"},
        7: {"holding_info": "state", "patient_city": "DPO", "patient_state": "AE"},
    }
    warehouse = build(
        raw_bills=[make_bill(key, fields) for key, fields in held_bills.items()],
        code_sets=[
            {
                "code_set": "npi",
                "code": "1",
                "info": "VALLEY, INC.",
                "other_name": "NORTHFIELD COMMUNITY HOSPITAL",
            },
            {"code_set": "npi", "code": "2", "info": "LAKE REGIONAL CENTER"},
            {"code_set": "facility_override", "code": "(Annex", "info": "THE ANNEX"},
            {"code_set": "zip", "code": "00001", "city": "NEWTON", "state": "AL"},
        ],
    )
    released_flags = {"holding_flag": "N", "reject_flag": "N"}
    expected_changes = {
        1: released_flags | {"facility": "NORTHFIELD MEDICAL CENTER"},
        2: {
            "facility": "LAKE REGIONAL REGIONAL CENTER",
            "patient_city": "NEWTON",
            "patient_state": "AL",
        }
        | {"holding_flag": "Y", "reject_flag": "N"},
        3: released_flags | {"facility": "THE ANNEX"},
        4: {"patient_zip": "00001"},
        5: released_flags | {"total_charges": "100.00", "balance": "100.00"},
        6: {
            "holding_flag": "N",
            "reject_flag": "Y",
            "holding_info": "",
            "reject_info": charges["holding_info"],
        },
        7: {},
    }

    counts = run_repairs(warehouse, RUN_DATE).counts

    assert documents(warehouse.table(WORK_TABLE), "id") == {
        key: ADDRESS | held_bills[key] | expected_changes[key] for key in held_bills
    }
    assert rows(warehouse.table("repair_failures"), "id", "repair") == [
        (4, "facility"),
        (6, "charges"),
    ]
    assert (
        dict(
            rows(
                warehouse.table("facility_crosswalk"), "incoming_name", "resolved_name"
            )
        )["Nowhere"]
        == ""
    )
    assert rows(warehouse.table("repair_summary"), "holding_flag", "bills") == [
        ("N", 4),
        ("Y", 1),
        (None, 2),
    ]
    assert (counts["bills"], counts["facility_fixes"], counts["rejections"]) == (
        7,
        3,
        1,
    )
    assert not warehouse.history("raw_bills").complete()


def test_reconciliation_closes_each_bill_once(build):
    accepted_at = datetime(2020, 1, 1, 0, 30)
    warehouse = build(
        raw_bills=[
            make_bill(1),
            make_bill(1, queue="rejected"),
            make_bill(1, queue="accepted", created_at=accepted_at),
            make_bill(9, queue="accepted", pat_acct="A1"),
            make_bill(2, holding_info="no zip"),
            make_bill(2, {"reject_info": "no zip"}, queue="rejected"),
            make_bill(3, holding_info="no zip"),
            make_bill(
                3, {"holding_info": "", "reject_info": "no zip"}, queue="rejected"
            ),
        ]
    )
    counts = run_reconciliation(warehouse, RUN_DATE).counts
    assert counts == {
        "pending_accepted": 1,
        "pending_rejected": 1,
        "rejected_accepted": 1,
    }
    one_hour = timedelta(hours=1)
    reconciled_df = warehouse.table("raw_bills")
    assert rows(reconciled_df.filter("processed"), "queue", "id", "processed_at") == [
        ("pending", 1, accepted_at - one_hour),
        ("pending", 2, RUN_TIME - one_hour),
        ("rejected", 1, accepted_at - one_hour),
    ]
    assert (
        sum(
            not line.startswith("id,")
            for line in read_exported_lines(warehouse, f"queue_changes/{RUN_DATE}")
        )
        == 3
    )
    assert not any(run_reconciliation(warehouse, RUN_DATE).counts.values())
    assert rows(warehouse.table("raw_bills")) == rows(reconciled_df)


def _validate_patient_addresses(warehouse):
    return validate_street_addresses(warehouse.spark, warehouse.source).filter(
        "role = 'patient'"
    )


def test_address_is_corrected_only_with_sufficient_evidence(build):
    localities = [
        "01234 ELDMOOR GA",
        "55501 TWINTON TX",
        "55577 TWINTON TX",
        "90000 FAR CA",
    ]
    cases = [
        (
            ("1 main street", "Eldmoor", "ga", "1234"),
            ("town_only", None, "ELDMOOR", "GA", "01234", None),
        ),
        (
            ("7 OAK RD", "TWINTON", "TX", "55577"),
            ("verified", None, "TWINTON", "TX", "55577", "0007"),
        ),
        (
            ("7 OAK RD", "TWINTON", "TX", "5557712"),
            ("corrected", "zip5", "TWINTON", "TX", "55577", "0007"),
        ),
        (
            ("7 OKA RD", "TWINTON", "TX", "55577"),
            ("corrected", "street", "TWINTON", "TX", "55577", "0007"),
        ),
        (
            ("8 OAK RD", "TWINTON", "TX", "55577"),
            ("town_only", None, "TWINTON", "TX", "55577", None),
        ),
        (
            ("1 MAIN ST", "ELDMORO", "GA", "01234-0001"),
            ("corrected", "city", "ELDMOOR", "GA", "01234", "0001"),
        ),
        (
            ("1 MAIN ST", "ELDMOOR", "AL", "01234"),
            ("corrected", "state", "ELDMOOR", "GA", "01234", None),
        ),
        (
            ("1 MAIN ST", "ELDMOOR", "GA", "90000-0001"),
            ("corrected", "zip5", "ELDMOOR", "GA", "01234", None),
        ),
        (
            ("1 MAIN ST", "TWINTON", "TX", "55510"),
            ("corrected", "zip5", "TWINTON", "TX", "55501", None),
        ),
        (
            ("7 Oak Road", "TWINTON", "TX", None),
            ("corrected", "zip5", "TWINTON", "TX", "55577", "0007"),
        ),
        (
            ("1 MAIN ST", "TWINTON", "TX", "77777"),
            ("ambiguous", None, "TWINTON", "TX", "77777", None),
        ),
        (
            ("7 OAK RD", "NOWHERE", "TX", "77777"),
            ("unverified", None, "NOWHERE", "TX", "77777", None),
        ),
        (
            ("1 MAIN ST", "NOWHERE", "NY", "01234"),
            ("unverified", None, "NOWHERE", "NY", "01234", None),
        ),
        (
            ("1 MAIN ST", "X" * 100_000, "GA", "01234"),
            ("corrected", "city", "ELDMOOR", "GA", "01234", None),
        ),
        (
            ("UNIT 1", "DPO", "AE", "01234"),
            ("overseas", None, "DPO", "AE", "01234", None),
        ),
        (
            (None, "ELDMOOR", "GA", "01234"),
            ("incomplete", None, "ELDMOOR", "GA", "01234", None),
        ),
    ]
    warehouse = build(
        raw_bills=[
            make_bill(key, dict(zip(ADDRESS, address)))
            for key, (address, _) in enumerate(cases)
        ],
        code_sets=[
            dict(zip(["code", "city", "state"], locality.split()), code_set="zip")
            for locality in localities
        ]
        + [
            {
                "code_set": "zip9",
                "code": "555770007",
                "info": "7 OAK RD",
                "city": "TWINTON",
                "state": "TX",
            }
        ],
    )
    actual = rows(
        _validate_patient_addresses(warehouse),
        "id",
        "status",
        "corrected",
        "city",
        "state",
        "zip5",
        "zip4",
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


def test_recovers_addresses_with_one_corrupted_field(build, samples):
    rng = random.Random(8)
    code_sets = read_records(samples / "sf0.001", "code_sets")
    localities = [
        (entry["city"], entry["state"], entry["code"])
        for entry in code_sets
        if entry["code_set"] == "zip"
    ]
    originals = rng.sample([locality for locality in localities if all(locality)], 300)

    def corrupt_one_field(city: str, state: str, zip5: str) -> tuple:
        pos = rng.randrange(len(city))
        other_zip = rng.choice(localities)[2]
        return rng.choice(
            [
                (city[:pos] + city[pos + 1 :], state, zip5),
                (city, "ZZ", zip5),
                (city, state, other_zip),
            ]
        )

    bills = [
        make_bill(key, dict(zip(ADDRESS, ["1 MAIN ST", *corrupt_one_field(*original)])))
        for key, original in enumerate(originals)
    ]
    actual = rows(
        _validate_patient_addresses(build(raw_bills=bills, code_sets=code_sets)),
        "id",
        "city",
        "state",
        "zip5",
    )
    assert sum(
        row[1:] == original for row, original in zip(actual, originals, strict=True)
    ) >= 0.97 * len(originals)


def test_corrects_city_typos_at_any_length_and_street_typos_from_postal_directory(
    build,
):
    city_by_zip = {
        f"1000{n}": ("TOWN" * 2500)[: length - 1] + "Z"
        for n, length in enumerate([100, 101, 10_000])
    }
    reference_addresses = [
        ("5 ELM ST", city, "GA", zip5) for zip5, city in city_by_zip.items()
    ]
    reference_addresses += [
        ("5 Elm  Street", "Twinton", "tx", "20000-0005"),
        ("5 ELK ST", "TWINTON", "TX", "20000"),
        (None,) * 4,
    ]
    input_addresses = [
        ("5 ELM ST", f"{city[:50]}Q{city[51:]}", "GA", None)
        for city in city_by_zip.values()
    ]
    input_addresses += [
        ("5 ELMM ST", "TWINTON", "TX", "20000"),
        ("5 ELX ST", "TWINTON", "TX", "20000"),
    ]
    warehouse = build(
        raw_bills=[
            make_bill(key, dict(zip(ADDRESS, address)))
            for key, address in enumerate(input_addresses)
        ],
        postal_addresses=[
            dict(zip(["addr1", "city", "state", "zip"], address))
            for address in reference_addresses * 2
        ],
    )
    assert [
        row[1:]
        for row in rows(
            _validate_patient_addresses(warehouse),
            "id",
            "status",
            "street",
            "city",
            "zip5",
        )
    ] == [
        *(("corrected", "5 ELM ST", city, zip5) for zip5, city in city_by_zip.items()),
        ("corrected", "5 ELM ST", "TWINTON", "20000"),
        ("ambiguous", "5 ELX ST", "TWINTON", "20000"),
    ]


def test_town_candidate_pairs_do_not_grow_with_street_count_in_multi_zip_city(
    build, monkeypatch
):
    pair_counts = []
    original_join = addresses._meeting

    def join_and_count(*args):
        candidates_df = original_join(*args)
        pair_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(addresses, "_meeting", join_and_count)
    zip_codes = [
        {"code_set": "zip", "code": str(20000 + n), "city": "TWINTON", "state": "TX"}
        for n in range(100)
    ]
    for street_count in (200, 400):
        input_addresses = [
            (f"{n} ELM ST", "TWINTON", "TX", "20000") for n in range(street_count)
        ]
        bills = [
            make_bill(key, dict(zip(ADDRESS, address)))
            for key, address in enumerate(input_addresses)
        ]
        reference_addresses = [
            dict(zip(["addr1", "city", "state", "zip"], address))
            for address in input_addresses
        ]
        validated_df = _validate_patient_addresses(
            build(
                raw_bills=bills,
                code_sets=zip_codes,
                postal_addresses=reference_addresses,
            )
        )
        assert rows(validated_df, "status") == [("verified",)] * street_count
    town_pair_counts = pair_counts[::2]
    street_pair_counts = pair_counts[1::2]
    assert town_pair_counts == [100, 100] and street_pair_counts == [200, 400]
