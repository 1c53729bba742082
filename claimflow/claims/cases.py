"""Group claims into cases, linked by shared patient accounts and carrier claim numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.components import connected_components, link_by_shared_key
from claimflow.operators.joins import lookup_join
from claimflow.sources.schemas import ACCOUNT_KEY
from claimflow.sources.scratch import stage


def group_cases(claims: DataFrame) -> DataFrame:
    """Return each claim with its case ID (the case's lowest pm_sk) and the case's claim count.

    Null or empty values never link claims. Claims are first collapsed by account with a plain
    aggregation. Only claim numbers spanning multiple accounts remain as edges, so the iterative
    connected components step processes a small fraction of the table.
    """
    accounts = (
        claims.filter("pat_acct <> ''")
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("pm_sk").alias("first_claim"))
    )
    claim_nodes = stage(
        lookup_join(claims, accounts, ACCOUNT_KEY).selectExpr(
            "pm_sk",
            "coalesce(first_claim, pm_sk) AS node",
            "if(insurance_name <> '' AND claim_num <> '', struct(insurance_name, claim_num), NULL) AS key",
        )
    )
    components = connected_components(link_by_shared_key(claim_nodes))
    cases = stage(
        lookup_join(claim_nodes, components, ["node"]).selectExpr(
            "pm_sk", "coalesce(component, node) AS case_id"
        )
    )
    case_sizes = cases.groupBy("case_id").agg(F.count("*").alias("case_claims"))
    return lookup_join(cases, case_sizes, ["case_id"]).select(
        "pm_sk", "case_id", "case_claims"
    )
