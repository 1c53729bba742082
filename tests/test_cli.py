"""End-to-end CLI tests using files on disk. All claims and alerts are synthetic."""

import inspect
import json
from datetime import datetime
from pathlib import Path

import pytest

from claimflow import cli
from tests.support import read_exported_documents, rows, write_table


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a CLI job against a warehouse and parses the metrics it prints."""

    def invoke(warehouse, command: str, *options) -> dict:
        cli.main(
            [
                command,
                "--tables",
                warehouse.source,
                "--output",
                warehouse.output,
                *map(str, options),
            ],
            spark,
        )
        return json.loads(capsys.readouterr().out)

    return invoke


def test_every_required_job_parameter_has_a_cli_option(capsys):
    parser = cli.build_parser()
    option_names = {
        "lines": "input",
        "stream": "input",
        "notes": "corrections",
        "warehouse": "tables",
    }
    for job_name, job in cli.JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([job_name, "--help"])
        usage = capsys.readouterr().out
        for param_name, param in inspect.signature(job.function).parameters.items():
            if param.default is param.empty and param_name not in job.fixed:
                assert (
                    f"--{option_names.get(param_name, param_name).replace('_', '-')}"
                    in usage
                ), (job_name, param_name)


def test_claims_and_notes_are_read_from_text_files(build, run, tmp_path):
    warehouse = build()
    claim = {"vx_pm_sk": "1000001", "vx_carrier_insured_last_name": "DOÉ JR"}
    (tmp_path / "claims.txt").write_text(f" content\n {json.dumps(claim)}\n(1 row)\n")
    notes = "1000001 | x (changed to ROE)\n1000001 | x (changed to DOÉ)\n"
    (tmp_path / "notes.txt").write_text(notes, encoding="utf-8")
    file_options = [
        "--input",
        tmp_path / "claims.txt",
        "--corrections",
        tmp_path / "notes.txt",
    ]
    assert (
        run(warehouse, "correct-claims", *file_options, "--run-date", "2022-01-21")[
            "renamed"
        ]
        == 1
    )
    corrected = read_exported_documents(warehouse, "corrected_claims/2022-01-21")
    assert corrected == [claim | {"vx_carrier_insured_last_name": "DOÉ"}]


def test_stream_processes_only_new_files_on_each_run(build, run, tmp_path):
    warehouse = build()
    for bill_id in (1, 2):
        bill = {"bill_id": bill_id, "created_at": datetime(2022, 1, 5)}
        write_table(tmp_path / "bills" / f"{bill_id}.parquet", "billing", [bill])
        assert run(warehouse, "stream-totals", "--input", tmp_path / "bills") == {
            "batches": 1
        }
        assert rows(warehouse.table("daily_sends"), "sends") == [(bill_id,)]


def test_query_accepts_parameters_and_writes_csv(spark, build, tmp_path):
    carriers = enumerate(["ACME, INC", "OTHER"], 1)
    directory_rules = [
        {"rule_id": rule_id, "rule_set": "directory", "carrier": name}
        for rule_id, name in carriers
    ]
    warehouse = build(routing_rules=directory_rules)
    options = [
        "--tables",
        warehouse.source,
        "--patterns",
        "^acme",
        "--output",
        warehouse.output,
        "--format",
        "csv",
    ]
    cli.main(["query", "find_carriers", *options], spark)
    (part_file,) = Path(warehouse.output).glob("part-*")
    assert part_file.read_text().splitlines() == [
        "rule_id,carrier,fax,tp_fax",
        '1,"ACME, INC",,',
    ]
