"""Masking rules for claim documents.

The default policy does not de-identify claims: names, addresses, accounts and diagnoses are all retained.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from claimflow.functions.documents import drop_keys, merge, build_patch

CONFIDENTIAL_KEYS = (
    "patient_ssn",
    "patient_dob",
    "vx_carrier_patient_dob",
    "vx_carrier_patient_birth_year",
)

# Placeholder payer and procedure values, so a masked claim can't be routed to a real carrier.
REPLACEMENT_VALUES = {
    "edi_payer_id": "12345",
    "vx_carrier_name": "EXAMPLE PAYER",
    "vx_carrier_address_1": "1 SAMPLE RD",
    "vx_carrier_address_2": "",
    "vx_carrier_city": "ELDMOOR",
    "vx_carrier_state": "GA",
    "vx_carrier_zip": "00001",
    "vx_carrier_phone": "5555550100",
    "LX01_procedure_code": "99285",
}


@dataclass(frozen=True)
class MaskPolicy:
    """Document keys to drop or overwrite. Only the first service line is kept, with its charge set to the total."""

    dropped_keys: tuple[str, ...] = CONFIDENTIAL_KEYS
    dropped_prefix: str = "LX"
    kept_prefix: str = "LX01"
    replacements: Mapping[str, str] = field(default_factory=REPLACEMENT_VALUES.copy)

    def drops(self, key: Column) -> Column:
        """Return whether a key must be dropped from a masked document."""
        has_dropped_prefix = key.startswith(self.dropped_prefix) & ~key.startswith(
            self.kept_prefix
        )
        return key.isin(*self.dropped_keys) | has_dropped_prefix

    def mask(self, document: Column) -> Column:
        """Apply the policy to a document."""
        patch = build_patch(
            {**self.replacements, "LX01_charge": document["total_charges"]}
        )
        return merge(drop_keys(document, self.drops), patch)


DEFAULT_POLICY = MaskPolicy()
