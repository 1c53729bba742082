"""Ingest received text files into the inbox table, from which the named queries read their lists and feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.joins import broadcast_if_small, lookup_join, anti_join
from claimflow.sources.schemas import SCHEMAS
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse

TABLE = "inbox_lines"


def run_filing(warehouse: Warehouse, lines: DataFrame, folder: str) -> Result:
    """Append text files to the inbox table under ``folder``, skipping file names already in the table."""
    existing = warehouse.table_or_empty(TABLE, SCHEMAS[TABLE])
    new_files = anti_join(lines.select("file_name").distinct(), existing, ["file_name"])
    new_lines = lookup_join(
        lines, broadcast_if_small(new_files), ["file_name"], "left_semi"
    )
    return warehouse.append(
        TABLE,
        new_lines.withColumn("folder", F.lit(folder)),
        {"lines_filed": F.count("*")},
    )
