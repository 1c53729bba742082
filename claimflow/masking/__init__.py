"""Masked exports of billed claims for non-production use, and the ledger that tracks exported claims."""
