"""Turning an incoming facility name such as ``ED_Norbrin_Medical_Center`` into its registered name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import collapse_whitespace, contains_ignoring_case
from claimflow.held_bills.worklist import hold_reason, has_hold_reason
from claimflow.operators.documents import compute_once, doc
from claimflow.operators.joins import lookup_join
from claimflow.operators.patterns import literal_pattern, with_matching_rules

# A registered name is truncated at the first of these words or phrases.
COMPANY_MARKERS = [
    "DBA",
    "INC",
    "LLC",
    "CO",
    "CORP",
    "CORPORATION",
    "A CAMPUS OF",
    "A COMPANY OF",
]

# Generic phrases that describe the facility type but do not identify the facility. They are removed in this order.
STOP_PHRASES = [
    "COMMUNITY HOSPITAL",
    "CENTER",
    "CTR",
    "MEDICAL",
    "MEDICAL CENTER",
    "REGIONAL CENTER",
    "HOSPITAL COMPANY",
    "HOSPITAL CENTER",
    "COMMUNITY",
    "HSP",
    "HEALTH CENTER",
    "HEALTH CTR",
]


def _to_base_name(name: Column) -> Column:
    cleaned_name = collapse_whitespace(
        F.regexp_replace(name, r"[\p{Punct}&&[^&]]", " ")
    )
    base_name = F.regexp_replace(
        cleaned_name, rf"(?s)(\A| )({'|'.join(COMPANY_MARKERS)})( .*|\z)", ""
    )
    for phrase in STOP_PHRASES:
        base_name = F.replace(F.replace(base_name, F.lit(f"{phrase}S")), F.lit(phrase))
    return collapse_whitespace(base_name)


def extract_base_names(registry: DataFrame) -> DataFrame:
    """Reduce each registered provider's legal and other name to its identifying words."""
    return registry.select(
        F.col("code").alias("npi"),
        _to_base_name(F.col("info")).alias("legal_base"),
        _to_base_name(F.expr("coalesce(other_name, '')")).alias("other_base"),
    )


def _resolve_registry_name(search_name: Column) -> Column:
    """Pick the base name with more words in ``search_name`` and append the longest stop phrase found there."""
    legal_base = F.col("legal_base")
    other_base = F.col("other_base")

    def count_matching_words(base_name: Column) -> Column:
        return F.size(
            F.filter(F.split(base_name, " "), lambda word: search_name.contains(word))
        )

    base_name = F.when(
        (other_base != "")
        & (count_matching_words(other_base) > count_matching_words(legal_base)),
        other_base,
    ).otherwise(legal_base)
    longest_first = sorted(STOP_PHRASES, key=len, reverse=True)
    facility_type = F.get(
        F.filter(F.lit(longest_first), lambda phrase: search_name.contains(phrase)), 0
    )
    return F.when(
        legal_base.isNotNull() & search_name.isNotNull(),
        F.trim(F.concat_ws(" ", base_name, facility_type)),
    )


def with_facility_repair(
    bills: DataFrame, registry: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Add ``resolved_name`` and ``facility_outcome`` (fixed or failed) to bills held for a facility name issue.

    An override that matches a substring of the incoming name takes precedence over the registry.
    """
    is_held = has_hold_reason("facility name")
    with_names = bills.withColumns(
        {"incoming_name": F.when(is_held, doc("facility")), "npi": doc("facility_npi")}
    )
    override_rules = overrides.select(
        "code", "info", literal_pattern("code").alias("pattern")
    )
    with_overrides = with_matching_rules(with_names, "incoming_name", override_rules)
    # Drop short tokens from the incoming name: they are department codes, such as ED.
    search_name = F.expr(
        "upper(array_join(filter(split(incoming_name, '_'), piece -> length(piece) > 3), ' '))"
    )
    joined = compute_once(
        lookup_join(with_overrides, extract_base_names(registry), ["npi"]),
        "probe",
        search_name,
    )
    resolved_name = F.when(
        F.isnull("rules"), _resolve_registry_name(F.col("probe"))
    ).otherwise(F.expr("element_at(rules, -1).info"))
    outcome = F.when(is_held, F.expr("if(resolved_name IS NULL, 'failed', 'fixed')"))
    return joined.select(
        *bills.columns, resolved_name.alias("resolved_name")
    ).withColumn("facility_outcome", outcome)


def build_crosswalk(bills: DataFrame) -> DataFrame:
    """Map each customer's incoming names and NPIs to resolved names, given the output of ``with_facility_repair``.

    ``n_bills`` counts the bills held for the same incoming name across all customers and NPIs.
    """
    facility_key = ["incoming_name", "facility_npi"]
    with_names = bills.withColumns(
        {"incoming_name": doc("facility"), "facility_npi": doc("facility_npi")}
    )
    entries = (
        with_names.filter(contains_ignoring_case(hold_reason(), "facility name"))
        .groupBy("cust_id", *facility_key)
        .count()
    )
    name_counts = entries.groupBy("incoming_name").agg(F.sum("count").alias("n_bills"))
    resolved_names = (
        with_names.filter("resolved_name IS NOT NULL")
        .select(*facility_key, "resolved_name")
        .distinct()
    )
    with_counts = lookup_join(entries, name_counts, ["incoming_name"], match_nulls=True)
    return lookup_join(with_counts, resolved_names, facility_key).selectExpr(
        "cust_id",
        *facility_key,
        "coalesce(resolved_name, '') AS resolved_name",
        "n_bills",
    )
