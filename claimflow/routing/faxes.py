"""Assign fax numbers to unsent claims using four tiers of rules. The first matching rule takes precedence.

1. Carriers in the directory with one fax number for all claims.
2. Carriers in the directory with separate fax numbers for first-party and third-party claims.
3. Rules by carrier and the insured's state.
4. Rules by carrier and claim number prefix.

All rules are applied in a single pass over the unsent claims. Claim documents are not shuffled as long as
the distinct carrier names are small enough to broadcast.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.claims.status import is_ready, is_unsent, replace_unsent
from claimflow.functions import is_true
from claimflow.functions.dates import timestamp
from claimflow.functions.documents import encode, merge, build_patch
from claimflow.functions.text import strip
from claimflow.operators.documents import compute_once, doc, with_document
from claimflow.operators.joins import lookup_join
from claimflow.operators.patterns import (
    case_insensitive_pattern,
    is_valid_pattern,
    with_matching_rules,
)
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.text_files import csv_writer
from claimflow.sources.warehouse import Warehouse

FAX_RULE_SETS = ["directory", "state", "prefix"]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DirectoryPolicy:
    """Exclusions from directory routing: claims up to a cutoff date, and carriers that are routed separately."""

    claims_after: datetime = datetime(2019, 7, 1)
    skipped_carriers: tuple[str, ...] = ("NORVANE",)


DEFAULT_POLICY = DirectoryPolicy()


def validate_patterns(rules: DataFrame) -> DataFrame:
    """Return the fax rules with a ``valid_pattern`` flag."""
    fax_rules = rules.filter(F.col("rule_set").isin(FAX_RULE_SETS))
    return fax_rules.withColumn(
        "valid_pattern", is_valid_pattern(case_insensitive_pattern("carrier"))
    )


def build_tiered_rules(rules: DataFrame, policy: DirectoryPolicy) -> DataFrame:
    """Normalize the rules of all tiers to one schema, with the precedence columns first."""
    is_skipped = F.exists(
        F.lit(list(policy.skipped_carriers)), F.col("carrier").contains
    )
    in_directory = (F.col("rule_set") == "directory") & ~is_skipped
    tier = (
        F.when(in_directory & F.expr("fax = tp_fax"), 1)
        .when(in_directory & F.expr("fax <> tp_fax"), 2)
        .when(F.expr("rule_set = 'state'"), 3)
        .when(F.expr("rule_set = 'prefix'"), 4)
    )

    def strip_if_tier_1(column: str) -> Column:
        return F.when(F.expr("tier = 1"), strip(column)).otherwise(F.col(column))

    created_after = F.when(F.expr("tier <= 2"), timestamp(policy.claims_after)).when(
        F.expr("tier = 3"), F.col("created_after")
    )
    return (
        rules.withColumn("tier", tier)
        .filter("tier IS NOT NULL")
        .select(
            "tier",
            "rule_id",
            case_insensitive_pattern(strip_if_tier_1("carrier")).alias("pattern"),
            strip_if_tier_1("fax").alias("fax"),
            created_after.alias("created_after"),
            "tp_fax",
            "state_key",
            "state",
            "needs_no_payer_id",
            "claim_prefix",
        )
    )


def _rule_applies(rule: Column) -> Column:
    """Return whether the claim meets a rule's conditions other than the carrier pattern."""
    state_matches = F.col("states")[rule["state_key"]] == rule["state"]
    payer_id_condition = (
        ~is_true(rule["needs_no_payer_id"]) | doc("edi_payer_id").isNull()
    )
    tier = rule["tier"]
    tier_condition = (
        F.when(tier == 3, state_matches & payer_id_condition)
        .when(tier == 2, F.col("claim_type").isin("FP", "TP"))
        .when(
            tier == 4, is_ready() & F.col("claim_num").startswith(rule["claim_prefix"])
        )
        .otherwise(True)
    )
    return tier_condition & (
        rule["created_after"].isNull() | (F.col("created_at") > rule["created_after"])
    )


def _is_routable() -> Column:
    return is_unsent() & ~F.col("data_modified")


def _with_rule_matches(
    claims: DataFrame, rules: DataFrame, policy: DirectoryPolicy
) -> DataFrame:
    """Add ``matches``, the applicable rules in precedence order, and decode ``doc`` for the claims that need it."""
    with_rules = with_matching_rules(
        claims,
        "insurance_name",
        build_tiered_rules(rules, policy),
        scope=_is_routable(),
    )
    decoded = with_document(
        with_rules, text=F.when(F.isnotnull("rules") | is_ready(), F.col("content"))
    )
    # A carrier may have a hundred state rules but only a few distinct state keys, so look up each key once.
    state_keys = F.array_compact(F.array_distinct("rules.state_key"))
    states = F.map_from_arrays(
        state_keys, F.transform(state_keys, lambda key: F.col("doc")[key])
    )
    matches = F.filter("rules", _rule_applies)
    return compute_once(
        compute_once(decoded, "states", states), "matches", matches
    ).drop("rules", "states")


def route_claims(
    claims: DataFrame,
    rules: DataFrame,
    bad_tax_ids: DataFrame,
    policy: DirectoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return all claims after routing, with the applied ``rule_id`` and the old and new values of changed fields.

    Also restores the missing leading zero on ready claims whose tax id is in ``bad_tax_ids``. Routed claims
    are flagged ``data_modified`` and are not routed again.
    """
    matched = _with_rule_matches(claims, rules, policy).withColumns(
        {
            "winner": F.get("matches", 0),
            "old_tax_id": F.when(is_ready(), doc("w9_tax_id")),
        }
    )
    tax_id_repairs = bad_tax_ids.selectExpr(
        "code AS old_tax_id",
        "concat('0', left(code, 1), '-', substring(code, 2)) AS new_tax_id",
    )
    with_new_values = lookup_join(matched, tax_id_repairs, ["old_tax_id"]).selectExpr(
        "*",
        "winner.rule_id",
        "doc.send_fax_number AS old_fax",
        "if(winner.tier = 2 AND claim_type = 'TP', winner.tp_fax, winner.fax) AS new_fax",
    )
    is_routed = F.isnotnull("rule_id")
    is_repaired = F.isnotnull("new_tax_id")
    patched_doc = merge(
        "doc",
        build_patch({"send_fax_number": F.col("new_fax")}, only_if=is_routed),
        build_patch({"w9_tax_id": F.col("new_tax_id")}, only_if=is_repaired),
    )
    updated = with_new_values.withColumns(
        {
            "content": F.coalesce(
                F.when(is_routed | is_repaired, encode(patched_doc)), "content"
            ),
            "data_modified": is_routed | F.col("data_modified"),
        }
    )
    return updated.selectExpr(
        *claims.columns, "rule_id", "old_fax", "new_fax", "old_tax_id", "new_tax_id"
    )


def rule_coverage(
    claims: DataFrame, rules: DataFrame, policy: DirectoryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count, per rule, the claims it matches and the claims for which it is the highest-precedence match."""
    match_counts = (
        _with_rule_matches(claims.filter(_is_routable()), rules, policy)
        .selectExpr("posexplode(matches.rule_id) AS (place, rule_id)")
        .groupBy("rule_id")
        .agg(F.count("*").alias("matching"), F.expr("count_if(place = 0)").alias("won"))
    )
    return (
        validate_patterns(rules)
        .join(match_counts, "rule_id", "left")
        .selectExpr(
            "rule_id",
            "rule_set",
            "valid_pattern",
            "coalesce(matching, 0) AS matching_claims",
            "coalesce(won, 0) AS won_claims",
        )
    )


def routing_counters() -> dict[str, Column]:
    """Return aggregate expressions that count the changes made by ``route_claims``."""
    return {"routed": F.count("rule_id"), "tax_ids_repaired": F.count("new_tax_id")}


def check_and_route(
    warehouse: Warehouse, claims: DataFrame, policy: DirectoryPolicy = DEFAULT_POLICY
) -> Result:
    """Log a warning for each rule with an invalid pattern, then route claims using the valid rules."""
    rules = warehouse.table("routing_rules")
    invalid_count = 0
    for rule in (
        validate_patterns(rules)
        .filter("NOT valid_pattern")
        .select("rule_id", "carrier")
        .toLocalIterator()
    ):
        logger.warning(
            "Fax rule %s matches nothing: %r is not a valid pattern",
            rule.rule_id,
            rule.carrier,
        )
        invalid_count += 1
    return Result(
        route_claims(claims, rules, warehouse.code_set("bad_tax_id"), policy),
        {"invalid_patterns": invalid_count},
    )


def explode_changes(routed: DataFrame) -> DataFrame:
    """Return one row per document key set by ``route_claims``, with its old and new values."""
    unpivoted = routed.selectExpr(
        "pm_sk",
        """stack(2,
            'send_fax_number', rule_id IS NOT NULL, rule_id, old_fax, new_fax,
            'w9_tax_id', new_tax_id IS NOT NULL, NULL, old_tax_id, new_tax_id
        ) AS (field, is_set, rule_id, old_value, new_value)""",
    )
    return unpivoted.filter("is_set").drop("is_set")


def run_routing(
    warehouse: Warehouse,
    dry_run: bool = False,
    policy: DirectoryPolicy = DEFAULT_POLICY,
) -> Result:
    """Assign fax numbers to unsent claims and repair known bad tax ids. Returns all claims with the applied rule.

    A dry run publishes no table. It returns the proposed changes and exports them as a CSV report.
    """
    routed = check_and_route(warehouse, warehouse.claims().filter(is_unsent()), policy)
    if dry_run:
        changes = stage_with_counters(
            explode_changes(routed.rows), {"changes": F.count("*")}
        )
        warehouse.export("reports/fax_routing_dry_run", csv_writer(changes.rows))
        return Result(changes.rows, routed.counts | changes.counts)
    all_claims = replace_unsent(warehouse.table("pre_billing"), routed.rows)
    published = warehouse.publish(
        "pre_billing", all_claims, routing_counters(), notes=["rule_id"]
    )
    return Result(published.rows, routed.counts | published.counts)
