"""Schema definitions for the tables that the jobs read."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INTEGER = IntegerType()
STRING = StringType()
BOOLEAN = BooleanType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a stored table doesn't match its declared schema."""


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOCK_SCHEMA = layout(
    granted=BOOLEAN,
    locktype=STRING,
    db_id=LONG,
    relation_id=LONG,
    page_no=INTEGER,
    tuple_no=INTEGER,
    virtualxid=STRING,
    transactionid=LONG,
    classid=LONG,
    objid=LONG,
    objsubid=INTEGER,
)

SCHEMAS = {
    # One row per claim, unique by pm_sk. claim_type is FP or TP here, but 837P or 837I in the document.
    "pre_billing": layout(
        pm_sk=LONG,
        src_sk=LONG,
        cust_id=LONG,
        pat_acct=STRING,
        claim_num=STRING,
        claim_type=STRING,
        insurance_name=STRING,
        status=STRING,
        note=STRING,
        data_modified=BOOLEAN,
        created_at=TIMESTAMP,
        content=STRING,
    ),
    # One row per claim submission, unique by bill_id.
    "billing": layout(
        bill_id=LONG,
        pm_sk=LONG,
        src_sk=LONG,
        cust_id=LONG,
        pat_acct=STRING,
        claim_num=STRING,
        claim_type=STRING,
        charges=AMOUNT,
        patient_name=STRING,
        policy_number=STRING,
        insurance_name=STRING,
        sending_method=STRING,
        fax=STRING,
        accident_state=STRING,
        bill_sent_at=TIMESTAMP,
        created_at=TIMESTAMP,
    ),
    # Incoming bills in the pending, rejected and accepted queues, unique by queue and id.
    "raw_bills": layout(
        id=LONG,
        queue=STRING,
        cust_id=LONG,
        pat_acct=STRING,
        gross_charges=AMOUNT,
        notes=STRING,
        holding_info=STRING,
        is_exception_corrected=BOOLEAN,
        processed=BOOLEAN,
        processed_at=TIMESTAMP,
        created_at=TIMESTAMP,
        content=STRING,
    ),
    # Claim issues reported by carriers. processed is false (open), true (closed) or null (not enriched).
    "alerts": layout(
        pm_sk=LONG,
        src_sk=LONG,
        cust_id=LONG,
        pat_acct=STRING,
        claim_num=STRING,
        charges=AMOUNT,
        claim_type=STRING,
        patient_name=STRING,
        policy_number=STRING,
        insurance_name=STRING,
        vx_carrier_lob=STRING,
        work_comp_flag=STRING,
        note=STRING,
        code=STRING,
        effective_date=DATE,
        processed=BOOLEAN,
        processed_at=TIMESTAMP,
        assigned=STRING,
        created_at=TIMESTAMP,
    ),
    # Payments and invoice lines per account.
    "settlements": layout(
        cust_id=LONG,
        pat_acct=STRING,
        kind=STRING,
        charges=AMOUNT,
        trans_date=DATE,
        invoiced_at=TIMESTAMP,
        duplicate_payment=BOOLEAN,
    ),
    # Claims included in a masked export; created_at is UTC.
    "mask_ledger": layout(
        cust_id=LONG,
        pat_acct=STRING,
        total_charges=AMOUNT,
        vx_carrier_claim_number=STRING,
        created_at=TIMESTAMP,
    ),
    # Providers being enrolled, per customer.
    "enrollment": layout(
        cust_id=LONG,
        cust_name=STRING,
        billing_provider=STRING,
        billing_provider_taxid=STRING,
        billing_provider_npi=STRING,
        billing_provider_addr=STRING,
        billing_provider_phone=STRING,
        billing_provider_taxonomy=STRING,
    ),
    # Received text files, one row per line, unique by file_name and line_no.
    "inbox_lines": layout(file_name=STRING, line_no=LONG, folder=STRING, line=STRING),
    # Exported snapshots of SQL sessions, unique by snapshot_id and pid.
    "db_sessions": layout(
        snapshot_id=LONG,
        pid=LONG,
        observer_pid=LONG,
        usename=STRING,
        state=STRING,
        application_name=STRING,
        query_text=STRING,
        backend_start=TIMESTAMP,
        xact_start=TIMESTAMP,
        query_start=TIMESTAMP,
        state_change=TIMESTAMP,
        locks=ArrayType(LOCK_SCHEMA),
    ),
    # Unique by cust_id.
    "customers": layout(
        cust_id=LONG, cust_name=STRING, export_cohort=STRING, skip_diagnoses=BOOLEAN
    ),
    # The carrier directory and the ordered routing rules, unique by rule_id.
    "routing_rules": layout(
        rule_id=LONG,
        rule_set=STRING,
        carrier=STRING,
        exact_name=BOOLEAN,
        fp_tp=STRING,
        state_key=STRING,
        state=STRING,
        claim_prefix=STRING,
        created_after=TIMESTAMP,
        needs_no_payer_id=BOOLEAN,
        fax=STRING,
        tp_fax=STRING,
        payer_id=STRING,
        created_at=TIMESTAMP,
    ),
    # Lookup lists (diagnoses, providers, ZIP codes and more), unique by code_set and code.
    "code_sets": layout(
        code_set=STRING,
        code=STRING,
        info=STRING,
        other_name=STRING,
        city=STRING,
        state=STRING,
    ),
    # The postal directory of deliverable street addresses, unique by address_id.
    "postal_addresses": layout(
        address_id=LONG, addr1=STRING, city=STRING, state=STRING, zip=STRING
    ),
}

# Composite key of a patient's account with a customer. An account may have multiple claims.
ACCOUNT_KEY = ["cust_id", "pat_acct"]


def check_layout(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    mismatches = [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
        for column in SCHEMAS[table]
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"Table {table}: {'; '.join(mismatches)}")
