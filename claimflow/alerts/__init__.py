"""Ingest, update and report on claim-status alerts, which carriers raise to flag problems with claims."""
