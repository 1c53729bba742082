"""Import a table from the billing system into the warehouse over JDBC."""

from pyspark.sql import functions as F

from claimflow.operators.updates import conform_to_schema
from claimflow.sources.schemas import SCHEMAS
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse

FETCH_SIZE = 10_000


def run_import(
    warehouse: Warehouse,
    url: str,
    remote_table: str,
    table: str,
    split_by: str,
    connections: int = 16,
) -> Result:
    """Overwrite a table with a remote one, using a parallel read range-partitioned on an integer column.

    Columns are matched by name, and JSON columns are read as strings. The JDBC driver must be on Spark's
    classpath, and credentials come from the URL or the driver's own password file.
    """

    def read_jdbc(**options):
        reader = warehouse.spark.read.format("jdbc")
        return reader.options(
            url=url, fetchsize=FETCH_SIZE, preferTimestampNTZ=True, **options
        ).load()

    bounds_query = (
        f"SELECT min({split_by}) AS low, max({split_by}) AS high FROM {remote_table}"
    )
    min_value, max_value = read_jdbc(query=bounds_query).first()
    df = read_jdbc(
        dbtable=remote_table,
        partitionColumn=split_by,
        lowerBound=min_value or 0,
        upperBound=(max_value or 0) + 1,
        numPartitions=connections,
    )
    return warehouse.publish(
        table, conform_to_schema(df, SCHEMAS[table]), {"rows": F.count("*")}
    )
