"""Prepare listed claims for resending. Changes go to a work table; the claims table is not modified."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import (
    PROFESSIONAL_FORM,
    drop_keys,
    encode,
    merge,
    build_patch,
)
from claimflow.functions.text import format_template, empty_to_null, strip
from claimflow.functions.values import read_key
from claimflow.operators.documents import (
    compute_once,
    doc,
    select_document_columns,
    with_document,
)
from claimflow.operators.joins import (
    broadcast_if_small,
    stage_and_measure,
    inner_lookup_join,
)
from claimflow.operators.patterns import (
    exact_match_pattern,
    case_insensitive_pattern,
    with_matching_rules,
)
from claimflow.operators.sequences import last_per_key
from claimflow.operators.updates import update_where
from claimflow.sources.scratch import Result
from claimflow.sources.text_files import LINE_ORDER, parse_key_list, pipe_fields
from claimflow.sources.warehouse import Warehouse

WORK_TABLE = "resend_claims"
WORKERS_COMPENSATION = "WORKERS COMP & EMPLOYERS LIABILITY"

# Equivalent document keys from the insured's record and the carrier's and provider's patient records.
COMPARISON_KEYS = {
    "first_names": [
        "vx_carrier_insured_first_name",
        "vx_carrier_patient_first_name",
        "patient_firstname",
    ],
    "last_names": [
        "vx_carrier_insured_last_name",
        "vx_carrier_patient_last_name",
        "patient_lastname",
    ],
    "addresses": [
        "vx_carrier_insured_address_1",
        "vx_carrier_patient_address_1",
        "patient_addr1",
    ],
    "phones": ["vx_carrier_insured_phone", "vx_carrier_patient_phone", "patient_phone"],
}
_ROUTING_KEYS = [
    "vx_carrier_lob",
    "vx_carrier_insured_state",
    "send_fax_number",
    "edi_payer_id",
]
_VISIT_KEYS = [
    "vx_accident_state",
    "vx_date_of_loss",
    "admission_date",
    "discharge_date",
    "facility_code",
    "claim_filing_indicator",
]


def _load_listed_claims(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    return inner_lookup_join(
        warehouse.table("pre_billing"),
        stage_and_measure(parse_key_list(lines)),
        ["pm_sk"],
    )


def _with_last_matching_rule(
    claims: DataFrame, rules: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Add ``doc`` and ``winner``, the last rule that matches the carrier and satisfies ``predicate``."""
    carrier_matches = with_matching_rules(claims, "insurance_name", rules)
    last_rule = F.when(
        F.isnotnull("doc"), F.try_element_at(F.filter("rules", predicate), F.lit(-1))
    )
    return compute_once(with_document(carrier_matches), "winner", last_rule)


def assign_payer_ids(claims: DataFrame, rules: DataFrame) -> DataFrame:
    """Set the carrier's payer ID on professional workers' compensation claims and add the matching ``rule_id``."""
    pattern = F.when(F.col("exact_name"), exact_match_pattern("carrier")).otherwise(
        case_insensitive_pattern("carrier")
    )
    payer_rules = rules.filter("rule_set = 'work_comp'").select(
        "rule_id", "payer_id", pattern.alias("pattern")
    )
    is_eligible = (doc("claim_type") == PROFESSIONAL_FORM) & (
        doc("vx_carrier_lob") == WORKERS_COMPENSATION
    )
    matched = _with_last_matching_rule(claims, payer_rules, lambda _: is_eligible)
    content = encode(
        merge("doc", build_patch({"edi_payer_id": F.col("winner.payer_id")}))
    )
    updated = update_where(matched, F.isnotnull("winner"), {"content": content})
    return updated.selectExpr(*claims.columns, "winner.rule_id")


def _matches_state_or_party(rule: Column) -> Column:
    matches_party = rule["fp_tp"].isNull() | (rule["fp_tp"] == doc("vx_claim_type"))
    return F.when(rule["is_by_party"], matches_party).otherwise(
        rule["state"] == doc("vx_carrier_insured_state")
    )


def switch_to_fax(
    claims: DataFrame, rules: DataFrame, claim_faxes: DataFrame | None = None
) -> DataFrame:
    """Replace each claim's payer ID with a fax number and add the matching ``rule_id``.

    Carrier-and-party rules take precedence over carrier-and-state rules. If no rule matches, fall back
    to ``claim_faxes``, an optional table with one fax number per pm_sk.
    """
    fax_rules = rules.filter("rule_set IN ('state_fax', 'resend')").select(
        F.expr("rule_set = 'resend' AS is_by_party"),
        "rule_id",
        "state",
        "fp_tp",
        "fax",
        case_insensitive_pattern("carrier").alias("pattern"),
    )
    matched = _with_last_matching_rule(claims, fax_rules, _matches_state_or_party)
    if claim_faxes is None:
        matched = matched.withColumn("fax", F.lit(None).cast("string"))
    else:
        matched = matched.join(broadcast_if_small(claim_faxes), "pm_sk", "left")
    without_payer = drop_keys("doc", lambda key: key == "edi_payer_id")
    content = encode(
        merge(
            without_payer,
            build_patch(
                {"send_fax_number": F.expr("if(winner IS NULL, fax, winner.fax)")}
            ),
        )
    )
    should_switch = F.expr(
        "doc IS NOT NULL AND (winner IS NOT NULL OR fax IS NOT NULL)"
    )
    return update_where(matched, should_switch, {"content": content}).selectExpr(
        *claims.columns, "winner.rule_id"
    )


def parse_claim_faxes(lines: DataFrame) -> DataFrame:
    """Parse ``pm_sk|fax`` lines and return the last fax number for each claim."""
    fields = pipe_fields()
    pm_sk = read_key(strip(F.get(fields, 0)))
    fax = empty_to_null(strip(F.get(fields, 1)))
    valid = lines.select(pm_sk.alias("pm_sk"), fax.alias("fax"), *LINE_ORDER).dropna()
    return last_per_key(valid, ["pm_sk"], LINE_ORDER).drop(*LINE_ORDER)


def build_review_report(claims: DataFrame) -> DataFrame:
    """Return routing fields with the three versions of name, address and phone, sorted by carrier."""
    comparison_keys = [key for keys in COMPARISON_KEYS.values() for key in keys]
    id_columns = ["cust_id", "pat_acct", "claim_num", "insurance_name"]
    extracted = select_document_columns(
        claims,
        ["pm_sk", "created_at", *id_columns],
        [
            "claim_type",
            "vx_claim_type",
            "vx_carrier_insured_pone",
            *_ROUTING_KEYS,
            *comparison_keys,
            *_VISIT_KEYS,
        ],
    )
    # Some documents store the insured's phone under a misspelled key.
    phone = F.coalesce("vx_carrier_insured_phone", "vx_carrier_insured_pone")
    report = extracted.withColumn("vx_carrier_insured_phone", phone).select(
        "pm_sk",
        F.to_date("created_at").alias("created_date"),
        *id_columns,
        F.col("claim_type").alias("form"),
        F.col("vx_claim_type").alias("fp_tp"),
        *_ROUTING_KEYS,
        *(
            format_template("{}|{}|{}", *keys).alias(name)
            for name, keys in COMPARISON_KEYS.items()
        ),
        *_VISIT_KEYS,
    )
    return report.orderBy(F.asc_nulls_last("insurance_name"), "pm_sk")


def run_resend_review(warehouse: Warehouse, lines: DataFrame) -> Result:
    """Copy the listed claims to the work table and return a report to review before resending."""
    published = warehouse.publish(
        WORK_TABLE, _load_listed_claims(warehouse, lines), {"claims": F.count("*")}
    )
    return Result(build_review_report(published.rows), published.counts)


def _publish_work_table(warehouse: Warehouse, claims: DataFrame) -> Result:
    return warehouse.publish(
        WORK_TABLE, claims, {"claims": F.count("*"), "matched": F.count("rule_id")}
    )


def run_resend_by_edi(warehouse: Warehouse, lines: DataFrame) -> Result:
    """Overwrite the work table with the listed claims, assigning payer IDs to workers' compensation claims."""
    claims = _load_listed_claims(warehouse, lines)
    return _publish_work_table(
        warehouse, assign_payer_ids(claims, warehouse.table("routing_rules"))
    )


def run_resend_by_fax(
    warehouse: Warehouse, lines: DataFrame, fax_lines: DataFrame | None = None
) -> Result:
    """Overwrite the work table with the listed claims, switched from EDI to fax."""
    claim_faxes = None if fax_lines is None else parse_claim_faxes(fax_lines)
    claims = _load_listed_claims(warehouse, lines)
    return _publish_work_table(
        warehouse, switch_to_fax(claims, warehouse.table("routing_rules"), claim_faxes)
    )
