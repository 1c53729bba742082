"""Entity resolution for the people named on claims.

A claim names the insured, the patient in the carrier's records, and the patient in the provider's.
Two records resolve to the same person if they share a match key, directly or transitively. Each key
combines enough attributes to distinguish members of a household, and each omits a different attribute,
so that a single typo, address change or new last name doesn't split a person. A key is ignored if its
records conflict on birth date or Social Security number, as with a parent and child of the same name or
a placeholder name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.addresses import standard_street, normalize_words
from claimflow.functions.text import digits_only, empty_to_null, extract_or_null
from claimflow.functions.values import read_date
from claimflow.operators.components import connected_components, link_by_shared_key
from claimflow.operators.documents import doc, with_document
from claimflow.sources.scratch import stage

DISPLAY_ATTRIBUTES = ["first_name", "last_name", "address", "phone"]
PERSON_ATTRIBUTES = [*DISPLAY_ATTRIBUTES, "birth_date", "ssn"]

# Document keys to read for each role and attribute. The first non-empty value is used.
ROLE_FIELD_MAPPING = {
    "provider_patient": {
        "first_name": ["patient_firstname"],
        "last_name": ["patient_lastname"],
        "address": ["patient_addr1"],
        "phone": ["patient_phone"],
        "birth_date": ["patient_dob"],
        "ssn": ["patient_ssn"],
    },
    "carrier_patient": {
        "first_name": ["vx_carrier_patient_first_name"],
        "last_name": ["vx_carrier_patient_last_name"],
        "address": ["vx_carrier_patient_address_1"],
        "phone": ["vx_carrier_patient_phone"],
        "birth_date": ["vx_carrier_patient_dob"],
    },
    "insured": {
        "first_name": ["vx_carrier_insured_first_name"],
        "last_name": ["vx_carrier_insured_last_name"],
        "address": ["vx_carrier_insured_address_1"],
        "phone": ["vx_carrier_insured_phone", "vx_carrier_insured_pone"],
    },
}

# Combinations of normalized attributes that identify a person.
MATCH_KEYS = [
    ["first", "last", "pm_sk"],
    ["first", "soundex(last)", "street"],
    ["first", "soundex(last)", "phone_digits"],
    ["first", "street", "phone_digits"],
    ["first", "born", "street"],
    ["first", "born", "phone_digits"],
    ["first", "born", "ssn_digits"],
    ["last", "born", "ssn_digits"],
    ["first", "last", "born", "cust_id"],
    ["first", "born", "cust_id", "pat_acct"],
    ["soundex(first)", "last", "born", "cust_id", "pat_acct"],
]


def _build_person_struct(role_index: int, role: str) -> Column:
    def first_non_empty(keys: list[str]) -> Column:
        return F.coalesce(
            *(empty_to_null(doc(key)) for key in keys), F.lit(None).cast("string")
        )

    # Claim keys have at most 18 digits, so encoding the role index can't overflow a bigint.
    node_id = F.col("pm_sk") * len(ROLE_FIELD_MAPPING) + role_index
    attributes = (
        first_non_empty(ROLE_FIELD_MAPPING[role].get(name, [])).alias(name)
        for name in PERSON_ATTRIBUTES
    )
    return F.struct(node_id.alias("node"), F.lit(role).alias("role"), *attributes)


def extract_person_records(claims: DataFrame) -> DataFrame:
    """Return one row per claim and role that has a name, address or phone, with a unique ``node`` ID."""
    keys = [
        key
        for role_fields in ROLE_FIELD_MAPPING.values()
        for source_keys in role_fields.values()
        for key in source_keys
    ]
    records = F.array(
        *(
            _build_person_struct(index, role)
            for index, role in enumerate(ROLE_FIELD_MAPPING)
        )
    )
    return (
        with_document(claims, keys)
        .select(
            "pm_sk",
            "cust_id",
            empty_to_null("pat_acct").alias("pat_acct"),
            F.inline(records),
        )
        .dropna(how="all", subset=DISPLAY_ATTRIBUTES)
    )


def _normalize_name(column: str) -> Column:
    """Normalize a name to letters only, removing any generational suffix."""
    return empty_to_null(
        F.regexp_replace(normalize_words(column), r" (JR|SR|II|III|IV)\z|\P{L}", "")
    )


def _normalize_digits(column: str, length: int) -> Column:
    """Return the last ``length`` digits, or null if there are too few or they are all the same (a placeholder)."""
    return extract_or_null(digits_only(column), rf"((?!(\d)\2*\z)\d{{{length}}})\z")


def _normalize_records(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "first": _normalize_name("first_name"),
            "last": _normalize_name("last_name"),
            "street": standard_street("address"),
            "phone_digits": _normalize_digits("phone", 10),
            "born": read_date("birth_date"),
            "ssn_digits": _normalize_digits("ssn", 9).cast("int"),
        }
    )


def _build_match_key(key_index: int, attributes: list[str]) -> Column:
    """Build the match key as a string, or null if any of its attributes is null."""
    return F.expr(
        " || '|' || ".join(f"string({part})" for part in [key_index, *attributes])
    )


def link_person_records(claims: DataFrame) -> DataFrame:
    """Return all person records, assigning the same ``person_id`` to records of the same person."""
    records = stage(_normalize_records(extract_person_records(claims)))
    match_keys = F.array(
        *(
            _build_match_key(index, attributes)
            for index, attributes in enumerate(MATCH_KEYS)
        )
    )
    keyed_records = records.withColumn("key", F.explode(match_keys)).filter(
        "key IS NOT NULL"
    )
    is_consistent = F.expr(
        "min(born) <=> max(born) AND min(ssn_digits) <=> max(ssn_digits)"
    )
    components = connected_components(
        link_by_shared_key(keyed_records, is_trusted=is_consistent)
    )
    return records.join(components, "node", "left").selectExpr(
        "pm_sk", "role", *DISPLAY_ATTRIBUTES, "coalesce(component, node) AS person_id"
    )
