"""Scheduled pipelines that chain several jobs and are safe to rerun after an interruption."""
