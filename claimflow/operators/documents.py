"""Operators that decode documents once per row, and only for the rows that need it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName
from claimflow.functions.documents import decode, decode_keys
from claimflow.operators.joins import MeasuredTable, bloom_prefilter, stage_and_measure


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    With ``withColumn``, the optimizer inlines the expression into every downstream filter that references it.
    Wrapping it in a generator prevents that.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_document(
    df: DataFrame, keys: Sequence[str] | None = None, text: ColumnOrName = "content"
) -> DataFrame:
    """Add the decoded document as ``doc``, or null if there is none. Decoding only the given ``keys`` is faster."""
    return compute_once(
        df, "doc", decode(text) if keys is None else decode_keys(text, keys)
    )


def doc(key: str) -> Column:
    """Return the value of ``key`` in the ``doc`` column, or null if absent."""
    return F.col("doc")[key]


def select_document_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Select the given columns, plus one column for each of the given document keys."""
    return with_document(df, keys).select(*columns, "doc.*")


def distinct_claim_keys(df: DataFrame) -> MeasuredTable:
    """Stage and measure the distinct pm_sk values."""
    return stage_and_measure(df.select("pm_sk").distinct())


def lookup_documents(
    claims: DataFrame, claim_keys: MeasuredTable, keys: Sequence[str]
) -> DataFrame:
    """Return pm_sk and the given document keys for the claims in ``claim_keys``, without shuffling documents.

    ``claim_keys`` must be unique on pm_sk. If it is small, it is broadcast and only matching claims are decoded.
    Otherwise, claims that pass its Bloom filter are decoded map-side and only the extracted values are shuffled.
    """
    lookup_df = claim_keys.for_join().select("pm_sk")
    if claim_keys.is_small:
        return select_document_columns(
            claims.join(lookup_df, "pm_sk", "left_semi"), ["pm_sk"], keys
        )
    return select_document_columns(
        bloom_prefilter(claims, claim_keys, ["pm_sk"]), ["pm_sk"], keys
    ).join(lookup_df, "pm_sk")
