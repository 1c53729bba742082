"""Edge-case tests for column expressions."""

import csv
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.functions import addresses, dates, documents, text, values
from claimflow.sources.text_files import csv_fields
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_cases(function, cases: dict, input_type: str = "string") -> None:
        input_df = create_df(spark, f"line {input_type}", [(value,) for value in cases])
        assert dict(input_df.select("line", function(F.col("line"))).collect()) == cases

    return assert_cases


def test_read_amount_returns_null_for_invalid_input(check):
    invalid = [
        "",
        " 1",
        "1\n",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "+1",
        "1,000",
        "9" * 13,
        None,
    ]
    valid = {
        "12.5": Decimal("12.50"),
        "-0.01": Decimal("-0.01"),
        "9" * 12: Decimal("9" * 12),
    }
    check(values.read_amount, valid | dict.fromkeys(invalid))


def test_read_date_accepts_only_valid_yyyymmdd_dates(check):
    invalid = [
        "20210229",
        "2022012",
        "2022-01-21",
        "20221301",
        "00000101",
        "20220121 ",
        None,
    ]
    check(values.read_date, {"20200229": date(2020, 2, 29)} | dict.fromkeys(invalid))


def test_read_key_accepts_at_most_eighteen_digits(check):
    check(
        values.read_key,
        {"007": 7, "9" * 18: int("9" * 18), "9" * 19: None, "-1": None, "": None},
    )


def test_format_dollars_rounds_half_away_from_zero(check):
    amounts = [
        Decimal("1234.50"),
        Decimal("2.50"),
        Decimal("-1000.50"),
        Decimal("-0.40"),
        None,
    ]
    check(
        values.format_dollars,
        dict(zip(amounts, ["$1235", "$3", "$-1001", "$0", "$"])),
        values.MONEY_TYPE,
    )
    grouped_cases = dict(zip(amounts, ["$1,235", "$3", "$-1,001", "$0", "$"]))
    check(
        lambda amount: values.format_dollars(amount, grouped=True),
        grouped_cases,
        values.MONEY_TYPE,
    )


def test_format_fax_keeps_last_ten_characters(check):
    check(
        text.format_fax,
        {
            "1-555-555-0100": "555-555-0100",
            "55501": "555-01-5501",
            "": "--",
            None: "--",
        },
    )


def test_strip_removes_only_ascii_whitespace(check):
    check(text.strip, {"\t a b\r\n\v\f": "a b", " a": " a", " ": ""})


def test_extract_or_null_distinguishes_empty_match_from_no_match(check):
    check(
        lambda line: text.extract_or_null(line, r"\((.*)\)"),
        {"a (b)": "b", "a ()": "", "a": None},
    )


def test_list_items_drops_blank_items(check):
    check(
        text.list_items,
        {"city name; ;\tstate ": ["city name", "state"], ";": [], None: None},
    )


def test_is_recent_uses_exclusive_calendar_day_cutoff(check):
    cases = {
        datetime(2021, 12, 23): True,
        datetime(2021, 12, 22, 23, 59, 59): False,
        datetime(2030, 1, 1): True,
        None: None,
    }
    check(
        lambda timestamp: dates.is_recent(timestamp, 30, date(2022, 1, 21)),
        cases,
        "timestamp_ntz",
    )


def test_to_local_date_handles_daylight_saving_time(check):
    cases = {
        datetime(2022, 1, 21, 4, 30): date(2022, 1, 20),
        datetime(2021, 7, 21, 4, 30): date(2021, 7, 21),
    }
    check(
        lambda timestamp: dates.to_local_date(timestamp, "America/New_York"),
        cases,
        "timestamp_ntz",
    )


def test_csv_fields_matches_stdlib_csv_reader(check):
    records = [
        '"ACME, P.C.",1,,x',
        "a,b,",
        ",",
        '"say ""hi""",2',
        'a"b,c',
        '"open,1,2',
        '"a"b,c',
        '"",""',
    ]
    check(
        lambda _: csv_fields(),
        {record: next(csv.reader([record])) for record in records},
    )


def test_standard_street_normalizes_addresses(check):
    cases = {
        " 12 north  Élm Street., Apartment 4": "12 N ELM ST APT 4",
        "1 O'Hare Ct": "1 OHARE CT",
        " ": None,
    }
    check(addresses.standard_street, cases)


def test_decode_matches_strict_parser_on_truncated_and_malformed_json(check):
    # Synthetic JSON, deliberately corrupted for this test.
    full_json = r' {"a": "1", "b": null, "q": "x\"}]\\", "a": "é", "c": "2", "c": null}'
    edge_cases = [
        full_json + full_json,
        full_json + "}",
        full_json + ",",
        f"[{full_json}]",
        "null",
        "7",
        "{'a': '1'}",
        '{"a": "1",}',
        "{}",
    ]

    def parse_strict(candidate):
        try:
            parsed = json.loads(candidate)
        except ValueError:
            return None
        return parsed if isinstance(parsed, dict) else None

    cases = {
        candidate: parse_strict(candidate)
        for candidate in [full_json[:n] for n in range(len(full_json) + 1)] + edge_cases
    }
    check(documents.decode, cases)
    projected_cases = {
        raw: None if doc is None else (doc.get("a"), doc.get("c"))
        for raw, doc in cases.items()
    }
    check(lambda line: documents.decode_keys(line, ["a", "c"]), projected_cases)


def test_transform_document_preserves_null_values_and_non_object_input(check):
    def set_key(line):
        return documents.transform_document(
            line, lambda doc: documents.merge(doc, documents.build_patch({"a": "new"}))
        )

    check(
        set_key,
        {
            '{"a": "1", "b": null}': '{"b":null,"a":"new"}',
            "{}": '{"a":"new"}',
            "[]": "[]",
            None: None,
        },
    )


def test_sum_line_charges_excludes_non_covered_charges(check):
    cases = {
        '{"LX01_charge": "60", "LX002_charge": "40.5", "LX01_non_covered_charge": "x"}': Decimal(
            "100.50"
        ),
        '{"total_charges": "5"}': Decimal(0),
        '{"LX01_charge": "60", "LX02_charge": null}': None,
    }
    check(lambda line: documents.sum_line_charges(documents.decode(line)), cases)
