"""Default parameter values.

Batch jobs take the run time as an argument, so that every run is reproducible. Named queries default to
a fixed date; the CLI and streaming jobs default to the current time.
"""

from datetime import UTC, datetime

RUN_TIME = datetime(2022, 1, 21, 12, 0)
RUN_DATE = RUN_TIME.date()
TEAM = "billing desk"


def utc_now() -> datetime:
    """Return the current UTC time truncated to seconds. Like all stored timestamps, it is timezone-naive."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)
