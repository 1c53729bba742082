"""Extract service lines from flattened document keys such as ``LX01_charge`` and ``LX002_units``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.documents import sum_line_charges
from claimflow.functions.values import read_amount, parse_count, read_date, relative_gap
from claimflow.operators.documents import compute_once, doc, with_document
from claimflow.sources.scratch import Result
from claimflow.sources.warehouse import Warehouse

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def _sorted_line_entries(document: str) -> Column:
    """Return service line entries as (prefix, key, value), sorted so that each line's keys are contiguous."""
    line_fields = F.map_filter(
        document, lambda key, _: key.startswith("LX") & key.rlike(r"(?s)\ALX\d{2,3}_.")
    )

    def with_prefix(entry: Column) -> Column:
        return F.struct(
            F.substring_index(entry["key"], "_", 1).alias("prefix"),
            entry["key"],
            entry["value"],
        )

    return F.sort_array(F.transform(F.map_entries(line_fields), with_prefix))


def explode_service_lines(claims: DataFrame) -> DataFrame:
    """Return one typed row per claim and service line.

    Lines are sliced from the sorted entries within each row. This avoids both a shuffle and rescanning
    a long document for every line.
    """
    entries = F.col("entries")
    bounds = F.col("bounds")

    def is_boundary(index: Column) -> Column:
        return ~F.get(entries, index - 1)["prefix"].eqNullSafe(
            F.get(entries, index)["prefix"]
        )

    def slice_to_next_boundary(start: Column, index: Column) -> Column:
        return F.slice(entries, start + 1, F.get(bounds, index + 1) - start)

    def get_field(name: str) -> Column:
        return F.col("fields")[F.concat("prefix", F.lit(f"_{name}"))]

    lines = (
        compute_once(with_document(claims), "entries", _sorted_line_entries("doc"))
        .withColumn(
            "bounds", F.filter(F.sequence(F.lit(0), F.array_size(entries)), is_boundary)
        )
        .withColumn("line", F.explode(F.transform(bounds, slice_to_next_boundary)))
        .filter("line IS NOT NULL")
        .selectExpr(
            "pm_sk",
            "line[0].prefix AS prefix",
            "map_from_arrays(line.key, line.value) AS fields",
        )
    )
    label = F.expr("substring(prefix, 3)")
    return lines.select(
        "pm_sk",
        label.alias("line_label"),
        label.cast("int").alias("line_no"),
        get_field("procedure_code").alias("procedure_code"),
        read_date(get_field("service_date")).alias("service_date"),
        parse_count(get_field("units")).alias("units"),
        read_amount(get_field("charge")).alias("charge"),
        read_amount(get_field("non_covered_charge")).alias("non_covered_charge"),
    )


def run_service_lines(warehouse: Warehouse) -> Result:
    """Rebuild the ``service_lines`` table."""
    lines = explode_service_lines(warehouse.claims())
    return warehouse.publish("service_lines", lines, {"lines": F.count("*")})


def compute_charge_percentiles(lines: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 charges per procedure, using sketches that merge across tasks."""
    percentiles = F.percentile_approx("charge", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        lines.groupBy("procedure_code")
        .agg(F.count("charge").alias("line_count"), percentiles.alias("p"))
        .filter("procedure_code IS NOT NULL AND line_count > 0")
        .selectExpr(
            "procedure_code", "line_count", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def find_total_mismatches(claims: DataFrame) -> DataFrame:
    """Return claims whose stated total differs from the sum of their line charges, or where either is unparseable."""
    with_line_sum = compute_once(
        with_document(claims).filter("doc IS NOT NULL"),
        "line_sum",
        sum_line_charges("doc"),
    )
    return (
        with_line_sum.withColumn("total_charges", read_amount(doc("total_charges")))
        .filter("(total_charges = line_sum) IS NOT TRUE")
        .select(
            "pm_sk",
            F.expr("if(total_charges <> line_sum, 'mismatch', 'unreadable')").alias(
                "finding"
            ),
            "total_charges",
            "line_sum",
            relative_gap("total_charges", "line_sum").alias("relative_gap"),
        )
    )
