"""Parse the daily claim-status feed: text files with indented alert lines under each team header.

Billing Desk
    5000118, 7000116, V564031 - A7:919 > benefits used up
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import remove_characters, extract_or_null, strip
from claimflow.functions.values import read_date, read_key
from claimflow.operators.sequences import with_nearest_non_null
from claimflow.operators.updates import update_where
from claimflow.sources.scratch import Result, stage_with_counters
from claimflow.sources.text_files import line_block
from claimflow.sources.warehouse import Warehouse

ALERT_KEY = ["pm_sk", "src_sk", "pat_acct", "note", "code"]

# Status codes are prefixed with the X12 claim-status transaction number.
CODE_PREFIX = "277-"


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each alert line into a row, taking the team from its section and the date from its file name.

    Any non-alert line, even a blank one, starts a new section. Malformed alert lines get a ``reason``
    and null ``ALERT_KEY`` columns.
    """
    is_alert = F.col("line").rlike(r"\A\s+\d{7}")
    team = F.when(~is_alert, strip("line"))
    lines_with_team = with_nearest_non_null(
        lines, "assigned", team, by=["file_name"], order=["line_no"], block=line_block()
    )

    ids = F.split(F.substring_index("line", "-", 1), ",")
    message = strip(remove_characters(F.get(F.split("line", "-", 2), 1), "-"))
    parsed = lines_with_team.filter(is_alert).withColumns(
        {
            "effective_date": read_date(F.regexp_extract("file_name", r"\d+", 0)),
            "pm_sk": read_key(strip(F.get(ids, 0))),
            "src_sk": read_key(strip(F.get(ids, 1))),
            "pat_acct": strip(F.get(ids, 2)),
            "note": F.regexp_replace(message, r"\s+>\s+", " - "),
        }
    )
    reason = (
        F.when(F.isnull("effective_date"), "file name has no date")
        .when(F.isnull("note"), "no hyphen before the message")
        .when(F.isnull("pat_acct"), "fewer than three ids")
        .when(F.isnull("pm_sk") | F.isnull("src_sk"), "key is not a number")
        .when(F.isnull("code"), "message has no status code")
    )
    validated = (
        parsed.withColumn(
            "code",
            F.concat(F.lit(CODE_PREFIX), extract_or_null("note", r"(?s)\A(.*) -")),
        )
        .withColumn("reason", reason)
        .withColumn("valid", F.isnull("reason"))
    )
    return update_where(
        validated, ~F.col("valid"), dict.fromkeys(ALERT_KEY, F.lit(None))
    )


def load_feed(warehouse: Warehouse, lines: DataFrame) -> Result:
    """Stage the parsed feed so it is computed only once, and quarantine malformed lines."""
    feed = stage_with_counters(
        parse_feed(lines),
        {"feed_lines": F.count("*"), "malformed_lines": F.count("reason")},
    )
    warehouse.quarantine("alert_feed", feed.rows)
    return feed
