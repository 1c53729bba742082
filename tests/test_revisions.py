"""Test copy-on-write revisions: a small update rewrites only the files that contain affected rows."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimflow import Warehouse
from claimflow.defaults import RUN_TIME
from claimflow.sources import warehouse as warehouses
from claimflow.sources.deliveries import run_merge
from claimflow.sources.versions import REPLACE, REVISE
from claimflow.streaming import alerts, claims, runner
from tests.support import (
    documents,
    create_df,
    rows,
    settings,
    stopped_while_writing,
    table,
    write_table,
)

LAST_WEEK = datetime(2022, 1, 14)


@pytest.fixture
def scattered(spark, build):
    """Return a factory for warehouses in which one table is stored as one file per row."""

    def make_warehouse(name: str, records: list[dict], **other_tables) -> Warehouse:
        warehouse = build(**other_tables)
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            warehouse.publish(name, table(spark, name, records))
        return warehouse

    return make_warehouse


def get_write_modes(warehouse, table_name: str) -> list[str]:
    return [version.mode for version in warehouse.history(table_name).complete()]


def read_last_written_keys(warehouse, table_name: str) -> list[int]:
    version_dir = (
        warehouse.history(table_name).complete()[-1].path.removeprefix("file:")
    )
    return sorted(pq.read_table(version_dir)["pm_sk"].to_pylist())


def increment_src_sk(warehouse, key: int, run_id: str | None = None):
    keys_df = create_df(warehouse.spark, "pm_sk bigint", [(key,), (key,), (None,)])
    incremented = F.expr(f"src_sk + if(pm_sk = {key}, 1, 0)")
    return warehouse.revise(
        "alerts",
        keys_df,
        lambda df: df.withColumn("src_sk", incremented),
        {"n": F.count("*")},
        run_id,
    )


def test_revisions_accumulate_and_are_visible_to_batch_and_stream_readers(
    spark, scattered
):
    warehouse = scattered(
        "alerts", [{"pm_sk": key, "src_sk": 0} for key in (1, 1, 2, None)]
    )
    assert increment_src_sk(warehouse, 1).counts == {"n": 2}
    warehouse.append("alerts", table(spark, "alerts", [{"pm_sk": 3, "src_sk": 0}]))
    assert [increment_src_sk(warehouse, key).counts["n"] for key in (3, 9, 1)] == [
        1,
        0,
        2,
    ]

    reader = Warehouse(spark, warehouse.output)
    streamed_rows = []
    stream = runner.read_source_table_stream(reader, "alerts")
    runner.run_stream(
        reader,
        "all",
        stream,
        lambda batch_df, _: streamed_rows.extend(rows(batch_df, "pm_sk", "src_sk")),
    )
    assert (
        rows(reader.table("alerts"), "pm_sk", "src_sk")
        == streamed_rows
        == [(1, 2), (1, 2), (2, 0), (3, 1), (None, 0)]
    )


def test_revision_is_atomic_and_idempotent(scattered):
    warehouse = scattered("alerts", [{"pm_sk": key, "src_sk": 0} for key in (1, 2)])
    with stopped_while_writing("alerts"):
        increment_src_sk(warehouse, 1, "night")
    assert rows(warehouse.table("alerts"), "pm_sk", "src_sk") == [(1, 0), (2, 0)]
    for _ in range(2):
        assert rows(
            increment_src_sk(warehouse, 1, "night").rows, "pm_sk", "src_sk"
        ) == [(1, 1), (2, 0)]


def test_table_is_fully_rewritten_on_first_revision_and_at_version_limit(
    build, monkeypatch
):
    monkeypatch.setattr(warehouses, "VERSIONS_PER_REPLACEMENT", 3)
    warehouse = build(alerts=[{"pm_sk": 1, "src_sk": 0}])
    for _ in range(4):
        assert rows(increment_src_sk(warehouse, 9).rows, "pm_sk", "src_sk") == [(1, 0)]
    assert get_write_modes(warehouse, "alerts") == [REPLACE, REVISE, REVISE, REPLACE]


def test_edit_and_merge_rewrite_only_affected_claims(spark, scattered, tmp_path):
    warehouse = scattered(
        "pre_billing", [{"pm_sk": key, "content": {"a": "old"}} for key in (1, 2, 3)]
    )
    (tmp_path / "edits").mkdir()
    (tmp_path / "edits" / "first.txt").write_text("2|document|a|edited\n")
    claims.stream_edits(
        warehouse, runner.read_text_stream(spark, str(tmp_path / "edits"))
    )
    assert read_last_written_keys(warehouse, "pre_billing") == [2]

    write_table(
        tmp_path / "new.parquet",
        "pre_billing",
        [{"pm_sk": key, "content": {"a": "new"}} for key in (3, 4)],
    )
    run_merge(warehouse, "pre_billing", ["pm_sk"], [str(tmp_path / "new.parquet")])
    assert read_last_written_keys(warehouse, "pre_billing") == [3, 4]
    claims_df = warehouse.table("pre_billing")
    assert claims_df.count() == 4
    assert documents(claims_df) == {
        1: {"a": "old"},
        2: {"a": "edited"},
        3: {"a": "new"},
        4: {"a": "new"},
    }


def test_feed_and_rebilling_streams_rewrite_only_affected_alerts(
    spark, scattered, tmp_path
):
    open_fields = {
        "processed": False,
        "effective_date": LAST_WEEK.date(),
        "created_at": LAST_WEEK,
    }
    open_alerts = [
        {"pm_sk": key, **open_fields} for key in (5000001, 5000002, 5000003, 5000004)
    ]
    warehouse = scattered(
        "alerts",
        open_alerts,
        billing=[{"bill_id": 1, "pm_sk": 5000002, "created_at": RUN_TIME}],
    )
    (tmp_path / "feed").mkdir()
    feed = "coding\n    5000001, 7000001, V1 - A7:919 > benefits used up\n"
    (tmp_path / "feed" / "alerts_20220121.txt").write_text(feed)
    alerts.stream_feed(
        warehouse, runner.read_text_stream(spark, str(tmp_path / "feed")), RUN_TIME
    )
    assert read_last_written_keys(warehouse, "alerts") == [5000001, 5000001, 5000002]

    write_table(
        tmp_path / "bills" / "1.parquet",
        "billing",
        [{"bill_id": 2, "pm_sk": 5000003, "created_at": RUN_TIME}],
    )
    alerts.stream_rebilling(
        warehouse, runner.read_parquet_stream(spark, str(tmp_path / "bills"), "billing")
    )
    assert read_last_written_keys(warehouse, "alerts") == [5000003]
    states = rows(warehouse.table("alerts"), "pm_sk - 5000000", "processed")
    assert states == [(1, False), (1, None), (2, True), (3, True), (4, False)]
