"""Claims and their documents: cleaning, corrections, edits, diagnoses, audits and grouping."""
