"""Helpers for building test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.sources.schemas import SCHEMAS
from claimflow.sources.versions import VersionHistory

# Disable automatic broadcast joins so small test tables exercise the same code paths as large ones.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def _to_arrow_table(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    encoded = [
        (
            {**record, "content": json.dumps(record["content"])}
            if isinstance(record.get("content"), dict)
            else record
        )
        for record in records
    ]
    unknown_columns = {name for record in encoded for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(encoded, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from dicts using the named table's schema.

    Missing columns are null, and a dict in ``content`` is serialized to JSON.
    """
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], records), SCHEMAS[name])


def create_df(spark: SparkSession, ddl: str, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and tuples."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(schema.names, row)) for row in values)),
        schema,
    )


def lines(spark: SparkSession, files: Mapping[str, Iterable]) -> DataFrame:
    """Create a DataFrame of numbered lines from a mapping of file name to lines. Dicts are serialized to JSON."""
    values = [
        (name, line_no, json.dumps(line) if isinstance(line, dict) else line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return create_df(spark, "file_name string, line_no bigint, line string", values)


def write_table(path: Path, name: str, records: Iterable[Mapping]) -> None:
    """Write dicts to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[name], records), path)


def write_tables(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> None:
    """Write every table in ``SCHEMAS`` to a directory. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))


def read_records(directory: Path | str, name: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(Path(directory) / f"{name}.parquet").to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def documents(claims_df: DataFrame, key: str = "pm_sk") -> dict:
    """Return each row's parsed JSON ``content``, indexed by the ``key`` column."""
    return {
        row[key]: row.content and json.loads(row.content) for row in claims_df.collect()
    }


def to_multiset(values: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in values)


def run_sql(directory: Path | str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{directory}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def read_exported_lines(warehouse, name: str) -> list[str]:
    """Read the lines of all committed versions of an export, in part-file order."""
    version_dirs = [
        Path(version.path.removeprefix("file:"))
        for version in warehouse.history(name).complete()
    ]
    parts = [
        part
        for path in version_dirs
        for part in sorted(path.rglob("part-*"))
        if part.suffix != ".parquet"
    ]
    return [
        line
        for part in parts
        for line in part.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def read_exported_documents(warehouse, name: str) -> list[dict]:
    """Read and parse the JSON lines of all committed versions of an export."""
    return [json.loads(line) for line in read_exported_lines(warehouse, name)]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_while_writing(name: str, skip: int = 0) -> Iterator[None]:
    """Inject a failure between writing and committing the named output, and assert that the block raises it.

    The first ``skip`` versions of that output commit normally.
    """
    original_add = VersionHistory.add

    def add_or_fail(history, mode, write, run=None):
        def write_then_fail(path):
            write(path)
            raise RuntimeError("stopped by the test")

        should_fail = (
            history.path.endswith(f"/{name}") and len(history.complete()) >= skip
        )
        return original_add(
            history, mode, write_then_fail if should_fail else write, run
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(VersionHistory, "add", add_or_fail)
        yield
