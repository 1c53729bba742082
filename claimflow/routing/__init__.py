"""Claim routing: rule-based assignment of carrier fax numbers and payer ids."""
