"""Tests for record linkage of the people named on claims. All names, numbers and dates are synthetic."""

from collections import defaultdict

from claimflow import Warehouse
from claimflow.claims.people import ROLE_FIELD_MAPPING, link_person_records
from tests.support import documents, table


def make_person(role: str, *values) -> dict:
    return {
        field_names[0]: value
        for field_names, value in zip(ROLE_FIELD_MAPPING[role].values(), values)
    }


def test_links_variants_of_same_person_but_not_relatives(spark):
    contents = {
        1: make_person(
            "provider_patient",
            "ANNA",
            "KELUROND",
            "1 Elm Street",
            "555-555-0100",
            "19800101",
        )
        | make_person(
            "carrier_patient", "Anna", "KLEUROND JR", "1 ELM ST", None, "19800101"
        )
        | make_person("insured", "BORIS", "KELUROND", "1 ELM ST", "5555550100"),
        2: make_person(
            "provider_patient",
            "ÄNNA",
            "NEWNAME",
            "9 OAK RD",
            "1 (555) 555-0100",
            "19800101",
        ),
        3: make_person(
            "provider_patient",
            "CLARA",
            "KELUROND",
            "1 ELM ST",
            "5555550100",
            "19800101",
        ),
        4: make_person(
            "provider_patient", "OTTO", "DALEN", "2 ASH LN", "5555550199", "19500505"
        ),
        5: make_person(
            "provider_patient", "OTTO", "DALEN JR", "2 ASH LN", "5555550199", "19900909"
        )
        | make_person("insured", "BORIS", "KELUROND", None, "5555550100"),
        6: make_person("insured", "JO", "DOE", "3 FIR CT", "0000000000"),
        7: make_person("insured", "JO", "DOE", "4 YEW CT", "0000000000"),
        8: None,
    }
    claims_df = table(
        spark,
        "pre_billing",
        [{"pm_sk": key, "content": doc} for key, doc in contents.items()],
    )
    records_by_person = defaultdict(list)
    for record in link_person_records(claims_df).orderBy("pm_sk", "role").collect():
        records_by_person[record.person_id].append((record.pm_sk, record.role))
    assert len(records_by_person) == 7
    assert [records for records in records_by_person.values() if len(records) > 1] == [
        [(1, "carrier_patient"), (1, "provider_patient"), (2, "provider_patient")],
        [(1, "insured"), (5, "insured")],
    ]


def test_links_patients_without_account_numbers(spark, samples):
    claims_df = Warehouse(spark, samples / "sf0.01").table("pre_billing")
    parsed_docs = documents(claims_df.filter("content IS NOT NULL"))
    patient_by_claim = {
        key: (doc.get("patient_firstname"), doc.get("patient_dob"))
        for key, doc in parsed_docs.items()
    }
    account_by_claim = {
        row.pm_sk: (row.cust_id, row.pat_acct)
        for row in claims_df.drop("content").collect()
    }
    no_account_df = claims_df.selectExpr(
        "pm_sk", "cust_id", "string(NULL) AS pat_acct", "content"
    )
    person_ids_by_account = defaultdict(set)
    patients_by_person_id = defaultdict(set)
    for record in (
        link_person_records(no_account_df).filter("role <> 'insured'").collect()
    ):
        person_ids_by_account[account_by_claim[record.pm_sk]].add(record.person_id)
        patients_by_person_id[record.person_id].add(patient_by_claim[record.pm_sk])
    for groups in (person_ids_by_account, patients_by_person_id):
        assert sum(len(group) == 1 for group in groups.values()) / len(groups) > 0.98
