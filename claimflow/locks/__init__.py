"""Lock contention analysis for the billing system, based on exported session and lock snapshots."""
