"""Text cleaning and formatting. Only ASCII characters count as digits or whitespace."""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName, as_column

WHITESPACE = " \t\n\v\f\r"
IGNORE_CASE = "(?iu)"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, not just spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and replace each internal run of whitespace with a single space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def remove_characters(text: ColumnOrName, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character)),
        characters,
        as_column(text),
    )


def digits_only(text: ColumnOrName) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(text, r"\D+", "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group. Return null if there is no match, to distinguish it from an empty group."""
    text = as_column(text)
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def matches_any(text: ColumnOrName, patterns: Iterable[str]) -> Column:
    """Return whether any of the regular expressions matches anywhere in the text, ignoring case."""
    text = as_column(text)
    return reduce(
        or_, (text.rlike(IGNORE_CASE + pattern) for pattern in patterns), F.lit(False)
    )


def contains_ignoring_case(text: ColumnOrName, *substrings: str) -> Column:
    """Return whether the text contains any of the literal substrings, ignoring case."""
    return matches_any(text, map(re.escape, substrings))


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Fill the template's ``{}`` placeholders. Nulls render as empty strings; the surrounding text is kept."""
    prefix, *separators = template.split("{}")
    parts = [F.lit(prefix)]
    for value, separator in zip(values, separators, strict=True):
        parts += [value, F.lit(separator)]
    return F.concat_ws("", *parts)


def list_items(text: ColumnOrName) -> Column:
    """Split a semicolon-delimited string into an array of trimmed, non-empty items."""
    return F.array_remove(F.transform(F.split(text, ";"), strip), "")


def concat_distinct(value: ColumnOrName, separator: str) -> Column:
    """Aggregate a group's distinct non-null values into a sorted, delimited string; null if there are none."""
    values = F.collect_set(value)
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), separator))


def format_fax(fax: ColumnOrName) -> Column:
    """Print the last ten characters other than hyphens as ``555-555-0100``; null gives ``--``."""
    number = F.right(remove_characters(fax, "-"), F.lit(10))
    return format_template(
        "{}-{}-{}", number.substr(1, 3), number.substr(4, 3), F.right(number, F.lit(4))
    )
