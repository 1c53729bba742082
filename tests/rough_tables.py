"""Generate a fuzzed copy of the sample tables. All corruption is synthetic.

Covers worst-case data quality issues: nulls and empty strings, duplicate rows, tied timestamps, skewed keys,
JSON documents that are truncated or have duplicate keys, and malformed lines in every inbox folder.
"""

import json
import random
from pathlib import Path

from claimflow.sources.schemas import SCHEMAS
from tests.support import read_records, write_tables

NON_NULLABLE_COLUMNS = {
    "pre_billing": {"pm_sk"},
    "billing": {"bill_id"},
    "raw_bills": {"id", "queue"},
    "settlements": {"kind"},
    "inbox_lines": {"file_name", "line_no", "folder", "line"},
    "db_sessions": {"snapshot_id", "pid", "observer_pid"},
    "customers": {"cust_id"},
    "routing_rules": {"rule_id", "rule_set"},
    "code_sets": {"code_set", "code"},
}
TABLES_ALLOWING_DUPLICATES = ["alerts", "settlements", "mask_ledger", "enrollment"]

# To simulate skew, each column group is copied from a single row into 20% of the rows.
SKEWED_COLUMNS = {
    "pre_billing": [["cust_id"], ["insurance_name"]],
    "billing": [
        ["pm_sk", "sending_method", "charges"],
        ["created_at"],
        ["cust_id", "pat_acct"],
    ],
    "raw_bills": [["cust_id", "pat_acct"]],
    "alerts": [["pm_sk"], ["note", "assigned"]],
    "enrollment": [["cust_id"]],
}

EDGE_CASE_AMOUNTS = [
    "0",
    "-0.50",
    "-12.5",
    "999999999999.99",
    "1e3",
    "12.345",
    " 7",
    "7\n",
]
EDGE_CASE_DATES = ["00010101", "15821010", "99991231", "20220230", "2022012"]
EDGE_CASE_VALUES = [
    None,
    None,
    "",
    " ",
    'O\'É "x"\\',
    "😀\u2028",
    *EDGE_CASE_AMOUNTS,
    *EDGE_CASE_DATES,
]
INVALID_DOCUMENTS = [
    "",
    "null",
    "[]",
    '[{"claim_type": "837P"}]',
    '"text"',
    "{'claim_type': '837P'}",
    "12",
]


def _fuzz_document(text: str, rng: random.Random) -> str:
    draw = rng.random()
    if draw < 0.02:
        return rng.choice(
            [
                text[: rng.randrange(len(text))],
                text + text,
                text + "}",
                "{}",
                *INVALID_DOCUMENTS,
            ]
        )
    entries = [
        (key, rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.04 else value)
        for key, value in json.loads(text).items()
        if rng.random() > 0.02
    ]
    if draw < 0.15:
        duplicates = [
            (key, rng.choice(EDGE_CASE_VALUES))
            for key, _ in rng.sample(entries, len(entries) // 4)
        ]
        entries = duplicates + entries if draw < 0.1 else entries + duplicates
    if draw > 0.95:
        entries += [
            (key, "1")
            for key in (
                "LX010_charge",
                "LX1_charge",
                "LX0001_units",
                "LX07_",
                "lx01_charge",
            )
        ]
        entries += [
            ("dx_code_desc", None),
            ("edi_payer_id", None),
            ("Claim_Type", "837I"),
            ("", ""),
        ]
    return (
        "{"
        + ", ".join(f"{json.dumps(key)}: {json.dumps(value)}" for key, value in entries)
        + "}"
    )


def _fuzz_line(line: str, rng: random.Random) -> str:
    if line.lstrip().startswith("{"):
        is_complete = line.rstrip().endswith("}")
        return " " * rng.randrange(8) + (
            _fuzz_document(line, rng) if is_complete else line
        )
    if rng.random() > 0.2:
        return line
    offset = rng.randrange(len(line) + 1)
    inserted = (
        line[:offset]
        + rng.choice(["|", ",", "-", " ", "\t", ")", "'", " > ", "0"])
        + line[offset:]
    )
    return rng.choice(
        [
            inserted,
            inserted,
            line[:offset],
            "0" + line,
            "9" * 14 + line,
            line + "|",
            line.lower(),
            "",
        ]
    )


def _fuzz_table(name: str, records: list[dict], rng: random.Random) -> list[dict]:
    for columns in SKEWED_COLUMNS.get(name, []):
        template = dict(rng.choice(records))
        for record in rng.sample(records, len(records) // 5):
            record.update({column: template[column] for column in columns})
    for record in records:
        if record.get("content"):
            record["content"] = _fuzz_document(record["content"], rng)
        if name == "inbox_lines":
            record["line"] = _fuzz_line(record["line"], rng)
        for lock in record.get("locks") or []:
            if rng.random() < 0.06:
                lock[rng.choice(["granted", "locktype"])] = None
            elif rng.random() < 0.1:
                lock["granted"] = not lock["granted"]
        for column, value in record.items():
            if column not in NON_NULLABLE_COLUMNS.get(name, ()) and rng.random() < 0.04:
                allow_empty = isinstance(value, str) and column != "carrier"
                record[column] = rng.choice([None, ""]) if allow_empty else None
    return (
        records + rng.sample(records, len(records) // 10)
        if name in TABLES_ALLOWING_DUPLICATES
        else records
    )


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    """Write a fuzzed copy of the tables in ``source_dir`` to ``target_dir``."""
    rng = random.Random(seed)
    write_tables(
        target_dir,
        {
            name: _fuzz_table(name, read_records(source_dir, name), rng)
            for name in SCHEMAS
        },
    )
