"""Named queries about claims and their documents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimflow.claims import (
    cases,
    changes,
    cleaning,
    corrections,
    diagnoses,
    edits,
    key_profile,
    lines,
    people,
    typed,
)
from claimflow.defaults import RUN_DATE
from claimflow.sources.text_files import LINE_ORDER
from claimflow.sources.warehouse import Warehouse


def clean_claims(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each line of the claim files after cleaning, with its outcome (passed or withheld)."""
    warehouse = Warehouse(spark, data_dir)
    cleaned = cleaning.run_cleaning(warehouse, warehouse.inbox("claims"), run_date).rows
    return cleaned.select(
        *LINE_ORDER, "vx_pm_sk", "outcome", "gap_days", *cleaning.CLEANED_KEYS
    )


def claim_file_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each claim file by cleaning outcome."""
    warehouse = Warehouse(spark, data_dir)
    return cleaning.count_outcomes_by_file(
        warehouse.inbox("claims"), warehouse.code_set("zip9")
    )


def log_cleaning_changes(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Run cleaning and return the log of deferred claim changes for the run date."""
    warehouse = Warehouse(spark, data_dir)
    cleaning.run_cleaning(warehouse, warehouse.inbox("claims"), run_date)
    return changes.read_change_log(warehouse, run_date)


def parse_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest last-name correction for each claim from free-text notes."""
    return corrections.get_latest_name_corrections(
        Warehouse(spark, data_dir).inbox("corrections")
    )


def parse_address_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest ZIP, street, city and state correction for each claim from free-text notes."""
    warehouse = Warehouse(spark, data_dir)
    return corrections.load_address_corrections(
        warehouse, warehouse.inbox("corrections")
    )


def _run_corrections(warehouse: Warehouse, run_date: date) -> DataFrame:
    claims = warehouse.inbox("claims")
    notes = warehouse.inbox("corrections")
    return corrections.run_corrections(warehouse, claims, notes, run_date).rows


def correct_claims(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply correction notes and return each claim line with its outcome and whether it was renamed."""
    corrected = _run_corrections(Warehouse(spark, data_dir), run_date)
    return corrected.selectExpr(
        *LINE_ORDER, "vx_pm_sk", "decision AS outcome", "last_name", "renamed"
    )


def log_address_changes(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Run corrections and return the log of deferred address changes for the run date."""
    warehouse = Warehouse(spark, data_dir)
    _run_corrections(warehouse, run_date)
    return changes.read_change_log(warehouse, run_date)


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit files to the claims table and return each updated field's old and new value."""
    warehouse = Warehouse(spark, data_dir)
    return edits.run_edits(warehouse, warehouse.inbox("changes")).rows


def apply_logged_changes(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply a cleaning run's deferred claim changes and return each updated field's old and new value."""
    warehouse = Warehouse(spark, data_dir)
    cleaning.run_cleaning(warehouse, warehouse.inbox("claims"), run_date)
    return edits.run_logged_changes(warehouse, run_date).rows


def copy_loss_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the date of loss to the first service date for the listed claims and return the changes."""
    warehouse = Warehouse(spark, data_dir)
    return edits.run_key_copy(warehouse, warehouse.inbox("loss_dates")).rows


def describe_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims that lacked a diagnosis description, with one filled in where a code is known."""
    return diagnoses.run_descriptions(Warehouse(spark, data_dir)).rows


def _load_claims_missing_descriptions(warehouse: Warehouse) -> DataFrame:
    return diagnoses.find_claims_missing_descriptions(
        warehouse.table("pre_billing"), warehouse.table("customers")
    )


def unknown_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims that can't get a description because none of their codes is in the ICD code set."""
    warehouse = Warehouse(spark, data_dir)
    return diagnoses.without_known_code(
        diagnoses.add_descriptions(
            _load_claims_missing_descriptions(warehouse), warehouse.code_set("icd")
        )
    )


def missing_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagnosis codes missing from the ICD code set, ranked by number of affected claims."""
    warehouse = Warehouse(spark, data_dir)
    return diagnoses.find_unknown_codes(
        _load_claims_missing_descriptions(warehouse), warehouse.code_set("icd")
    )


def diagnosis_work_batches(
    spark: SparkSession, data_dir: str, *, batch_size: int = diagnoses.BATCH_SIZE
) -> DataFrame:
    """Split the full backlog of claims without diagnosis descriptions into work batches."""
    return diagnoses.assign_batches(
        _load_claims_missing_descriptions(Warehouse(spark, data_dir)), batch_size
    )


def load_claim_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most commonly used document keys of each claim as validated, typed columns."""
    return typed.run_typed_load(Warehouse(spark, data_dir)).rows.select(
        "pm_sk", *typed.TYPED_COLUMNS
    )


def service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the service lines encoded in document key names into one row per line."""
    return lines.run_service_lines(Warehouse(spark, data_dir)).rows


def approx_line_charge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate charge percentiles per procedure, as a baseline for spotting outlier bills."""
    return lines.compute_charge_percentiles(
        lines.explode_service_lines(Warehouse(spark, data_dir).claims())
    )


def charge_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims whose stated total differs from the sum of their service lines."""
    return lines.find_total_mismatches(Warehouse(spark, data_dir).claims())


def document_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how often each key is absent, null, empty or populated in claim and incoming bill documents."""
    warehouse = Warehouse(spark, data_dir)
    tables = {
        "pre_billing": warehouse.claims(),
        "raw_bills": warehouse.table("raw_bills"),
    }
    return key_profile.profile_keys(tables)


def claim_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claims into cases by shared patient accounts and carrier claim numbers."""
    return cases.group_cases(Warehouse(spark, data_dir).table("pre_billing"))


def link_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's insured record and both patient records, each with its resolved person id."""
    return people.link_person_records(Warehouse(spark, data_dir).claims())
