"""Synthetic texts and edge-case DataFrames for the corpus tests."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "!?",
    "\x00 a\x00b",
    "naïve Ünïcödé 汉字 😀  end",
    "é ΟΔΟΣ İ ß",
]


def generate_words(
    rng: Random, count: int, alphabet: str = "aeioubdfgklmnprst"
) -> list[str]:
    """Generate random words of 3 to 8 letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential IDs starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3
    )


def make_edge_case_documents(
    spark: SparkSession, text: str, *conflicting_columns: str
) -> DataFrame:
    """Create documents with duplicate rows, duplicate IDs and nulls.

    ``text`` appears twice with ID 1, once with ID 2 and once with a null ID, alongside an empty text with ID 1
    and a null text. The extra column names collide with the operators' internal columns or require quoting.
    """
    extra_columns = ["a.b", "_hash", "row", "count", *conflicting_columns]
    values = [(1, text), (1, text), (1, ""), (2, text), (None, text), (3, None)]
    schema = ", ".join(
        ["doc_id int", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_df(
        spark, schema, [(*row, *["mine"] * len(extra_columns)) for row in values]
    )


def without(text: str | None, spans: Iterable) -> str | None:
    """Return the text with the given character spans removed."""
    removed_positions = {
        position for start, end in spans for position in range(start, end)
    }
    return text and "".join(
        character
        for position, character in enumerate(text)
        if position not in removed_positions
    )


def run_corpus_sql(folder: Path, query: str) -> list[tuple]:
    """Run a DuckDB query against a folder's documents and benchmark tables and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ["documents", "benchmark"]:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return sorted(connection.execute(query).fetchall())
