"""Test versioned tables, scratch storage and text file ingestion."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from claimflow import Warehouse
from claimflow.sources import inbox, jdbc, parallelism, scratch
from claimflow.sources.schemas import SchemaError
from claimflow.sources.text_files import parse_key_list, read_lines
from tests.support import lines, rows, settings, stopped_while_writing, table


def customers(spark, *cust_ids):
    return table(spark, "customers", [{"cust_id": cust_id} for cust_id in cust_ids])


def collect_cust_ids(df) -> list[int]:
    return [cust_id for (cust_id,) in rows(df, "cust_id")]


def test_table_reads_latest_snapshot_plus_subsequent_appends(spark, build):
    warehouse = build(customers=[{"cust_id": 1}])
    original_df = warehouse.table("customers")
    warehouse.append("customers", customers(spark, 2))
    assert collect_cust_ids(warehouse.table("customers")) == [1, 2]
    warehouse.publish("customers", customers(spark, 3))
    warehouse.append("customers", customers(spark, 4))
    assert collect_cust_ids(warehouse.table("customers")) == [3, 4]
    assert collect_cust_ids(original_df) == [1]


def test_note_columns_are_returned_by_publish_but_excluded_from_table_schema(
    spark, build
):
    warehouse = build()
    customers_df = customers(spark, 1)
    annotated_df = customers_df.selectExpr("*", "'new' AS remark", "0 AS working")
    published_df = warehouse.publish("customers", annotated_df, notes=["remark"]).rows
    assert published_df.columns == [*customers_df.columns, "remark"]
    assert rows(published_df, "cust_id", "remark") == [(1, "new")]
    assert warehouse.table("customers").columns == customers_df.columns
    warehouse.check_layout("customers")


def test_interrupted_write_leaves_previous_version_intact(spark, build):
    warehouse = build(customers=[{"cust_id": 1}])
    with stopped_while_writing("customers"):
        warehouse.publish("customers", customers(spark, 2), run="monday")
    assert collect_cust_ids(warehouse.table("customers")) == [1]
    warehouse.publish("customers", customers(spark, 3), run="monday")
    assert collect_cust_ids(warehouse.table("customers")) == [3]


def test_append_with_same_run_id_is_idempotent_and_returns_original_counts(
    spark, build
):
    warehouse = build()
    for batch_df in (customers(spark, 1, 2), customers(spark, 9)):
        result = warehouse.append(
            "customers", batch_df, {"rows": F.count("*")}, run="batch-7"
        )
        assert (collect_cust_ids(result.rows), result.counts) == ([1, 2], {"rows": 2})
    assert collect_cust_ids(warehouse.table("customers")) == [1, 2]


def test_sandbox_warehouse_reads_published_versions_and_isolates_writes(spark, build):
    source_dir = build(customers=[{"cust_id": 1}]).source
    in_place = Warehouse(spark, source_dir, f"file://{source_dir}/.")
    in_place.append("customers", customers(spark, 2))
    assert collect_cust_ids(in_place.table("customers")) == [1, 2]
    sandbox = Warehouse(spark, source_dir)
    sandbox.append("customers", customers(spark, 3))
    assert collect_cust_ids(sandbox.table("customers")) == [1, 2, 3]
    assert collect_cust_ids(Warehouse(spark, source_dir).table("customers")) == [1, 2]


def test_publish_rejects_schema_mismatch(spark, build):
    invalid_df = customers(spark, 1).drop("cust_name").withColumn("cust_id", F.lit("1"))
    with pytest.raises(
        SchemaError,
        match="cust_id should be bigint but is string; cust_name .* missing",
    ):
        build().publish("customers", invalid_df)


def test_missing_table_raises_file_not_found(build):
    with pytest.raises(FileNotFoundError, match="alerts_backup"):
        build().table("alerts_backup")


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = scratch.stage(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = parallelism.run_concurrently(
            spark, lambda: scratch.stage(spark.range(3))
        )
        path = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists() and path.is_relative_to(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not path.exists() and unscoped_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert scratch.get_checkpoint_dir(configured_spark) == "hdfs:///shared"


def test_only_tables_within_size_thresholds_are_repartitioned(
    sample_warehouse, monkeypatch
):
    claims_df = sample_warehouse.table("pre_billing")
    assert parallelism.repartition_if_small(claims_df, ["pm_sk"]) is claims_df
    monkeypatch.setattr(parallelism, "SPREAD_TASK_BYTES", 100)
    assert rows(parallelism.repartition_if_small(claims_df, ["pm_sk"])) == rows(
        claims_df
    )
    monkeypatch.setattr(parallelism, "SMALLEST_SPLIT_BYTES", 100)
    assert parallelism.repartition_if_small(claims_df, ["pm_sk"]) is claims_df


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long.txt": [f"line {n}" * (n % 4) for n in range(2_000)],
        "two words + é.txt": ["  first", "", "third"],
        "packed.txt.gz": ["a", "b"],
    }
    (tmp_path / "long.txt").write_text("\n".join(lines_by_file["long.txt"]) + "\n")
    (tmp_path / "two words + é.txt").write_bytes(
        "\r\n".join(lines_by_file["two words + é.txt"]).encode()
    )
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"a\nb\n"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "10",
        },
    ):
        assert rows(read_lines(spark, str(tmp_path))) == rows(
            lines(spark, lines_by_file)
        )


def test_inbox_ingests_each_file_once(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, tmp_path)
    inbox.run_filing(warehouse, lines(spark, {"a.txt": ["1", "1"]}), "resend")
    inbox.run_filing(
        warehouse, lines(spark, {"a.txt": ["1", "1"], "b.txt": ["2"]}), "resend"
    )
    assert rows(warehouse.inbox("resend")) == [
        ("a.txt", 1, "1"),
        ("a.txt", 2, "1"),
        ("b.txt", 1, "2"),
    ]


def test_jdbc_import_partitions_by_key_range_and_conforms_to_schema(
    spark, build, monkeypatch
):
    warehouse, captured_options = build(), []

    # Stub the database: this verifies the JDBC read options but not the connection.
    def fake_options(reader, **options):
        captured_options.append(options)
        columns = (
            ["3 AS low", "9 AS high"]
            if "query" in options
            else ["'x' AS extra", "3 AS cust_id"]
        )
        return SimpleNamespace(load=lambda: spark.range(1).selectExpr(*columns))

    monkeypatch.setattr(DataFrameReader, "options", fake_options)
    result = jdbc.run_import(
        warehouse, "jdbc:made-up", "clients", "customers", "cust_id", connections=4
    )
    assert rows(result.rows) == [(3, None, None, None)]
    expected = {
        "dbtable": "clients",
        "partitionColumn": "cust_id",
        "lowerBound": 3,
        "upperBound": 10,
        "numPartitions": 4,
    }
    assert captured_options[-1].items() >= expected.items()


def test_parse_key_list_skips_invalid_lines_and_deduplicates(spark):
    key_lines = [
        "5000001",
        "5000001 again",
        "0000002\tnote",
        "123456",
        " 5000003",
        "5000004,",
        "9" * 19,
        "",
    ]
    assert rows(parse_key_list(lines(spark, {"keys.txt": key_lines}))) == [
        (2,),
        (5000001,),
    ]
