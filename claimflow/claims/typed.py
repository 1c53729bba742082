"""A typed copy of the claims table with pre-parsed documents, so that analysts need not parse JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import first_service_date
from claimflow.functions.text import empty_to_null
from claimflow.functions.values import read_amount, read_date
from claimflow.operators.documents import doc, with_document
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse

VALIDATED_COLUMNS = ["total_charges", "loss_date", "first_service_date"]
TYPED_COLUMNS = [
    "has_document",
    "key_count",
    "form",
    *VALIDATED_COLUMNS,
    "insured_state",
]


def typed_claims(claims: DataFrame) -> DataFrame:
    """Replace ``content`` with the ``doc`` map, and add the most commonly used keys as typed columns."""
    state = F.coalesce(
        empty_to_null(doc("vx_carrier_insured_state")), doc("cms_7_insured_state")
    )
    columns = {
        "has_document": F.isnotnull("doc"),
        "key_count": F.array_size(F.map_keys("doc")),
        "form": doc("claim_type"),
        "total_charges": read_amount(doc("total_charges")),
        "loss_date": read_date(doc("vx_date_of_loss")),
        "first_service_date": read_date(first_service_date(F.col("doc"))),
        "insured_state": state,
    }
    return with_document(claims).withColumns(columns).drop("content")


def problems(typed: DataFrame) -> DataFrame:
    """Return one row per validation error: a missing document, or a missing or unparseable value."""
    value_errors = F.array(
        *(F.when(F.isnull(name), f"unreadable {name}") for name in VALIDATED_COLUMNS)
    )
    errors = F.when(F.col("has_document"), value_errors).otherwise(
        F.array(F.lit("no document"))
    )
    return typed.select("pm_sk", F.explode(errors).alias("problem")).dropna()


def run_typed_load(warehouse: Warehouse) -> Result:
    """Validate the claims table's schema, overwrite its typed copy, and publish the validation errors."""
    warehouse.check_layout("pre_billing")
    counters = {
        "claims": F.count("*"),
        "without_document": F.expr("count_if(NOT has_document)"),
    }
    typed = warehouse.publish(
        "typed_claims", typed_claims(warehouse.claims()), counters
    )
    errors = warehouse.publish(
        "claim_problems", problems(typed.rows), {"problems": F.count("*")}
    )
    return Result(typed.rows, typed.counts | errors.counts)
