"""Ad hoc lookups for maintaining the routing rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import matches_any, strip
from claimflow.operators.documents import distinct_claim_keys, lookup_documents
from claimflow.operators.joins import semi_join
from claimflow.operators.similarity import find_higher_weight_neighbors
from claimflow.sources.scratch import stage
from claimflow.sources.text_files import pipe_fields

WORK_COMP_KEYS = [
    "vx_accident_state",
    "vx_carrier_insured_state",
    "edi_payer_id",
    "vx_carrier_lob",
    "work_comp_flag",
]


def search_directory(rules: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the directory carriers whose name matches any of the patterns, with their fax numbers."""
    directory = rules.filter("rule_set = 'directory'")
    return directory.filter(matches_any("carrier", patterns)).select(
        "rule_id", "carrier", "fax", "tp_fax"
    )


def search_claims(claims: DataFrame, search_lines: DataFrame) -> DataFrame:
    """Return the workers' compensation fields of the claims matching ``pat_acct|claim_num`` search lines.

    The two fields are independent filters: a claim matches if it has any listed account and any listed number.
    """
    fields = pipe_fields()
    search_keys = search_lines.filter(F.size(fields) == 2).select(
        F.get(fields, 0).alias("pat_acct"), F.get(fields, 1).alias("claim_num")
    )
    matched = claims
    for column in search_keys.columns:
        matched = semi_join(matched, search_keys.filter(F.col(column) != ""), [column])
    matched = stage(
        matched.select(
            "pm_sk", "src_sk", "cust_id", "pat_acct", "claim_num", "insurance_name"
        )
    )
    return matched.join(
        lookup_documents(claims, distinct_claim_keys(matched), WORK_COMP_KEYS), "pm_sk"
    )


def find_spelling_variants(claims: DataFrame) -> DataFrame:
    """Find carrier spellings within edit distance 2 of a more frequent one, and suggest the most frequent match."""
    spelling_counts = (
        claims.groupBy("insurance_name")
        .count()
        .groupBy(F.upper(strip("insurance_name")).alias("text"))
        .agg(F.sum("count").alias("weight"))
        .filter("text <> ''")
    )
    return find_higher_weight_neighbors(spelling_counts).toDF(
        "spelling", "claims", "suggested", "suggested_claims", "distance"
    )
