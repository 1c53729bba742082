"""Enrollment of customers' providers for electronic billing, based on rosters and claim data."""
