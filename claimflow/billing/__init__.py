"""Billing history analysis: sends, fax numbers, payments and account balances."""
