"""Claim documents: flat JSON objects whose values are strings or null.

A decoded document is a string map, which preserves unknown keys and distinguishes an absent key from a
null value. Duplicate keys resolve to the last value, and unquoted numbers keep their original text. Input
that is not exactly one JSON object decodes to null, and transformations leave such input unchanged.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from claimflow.functions import ColumnOrName, as_column
from claimflow.functions.values import MONEY_TYPE, read_amount

PROFESSIONAL_FORM = "837P"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = uuid4().hex

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Documents should be flat. Any nested array or object is skipped, up to eight levels deep.
_NESTED_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++|{inner})*+[\]}}]',
    range(8),
    "(?!)",
)
# Resume at the end of the previous match and skip complete values until a key's value is an unquoted number.
_NEXT_UNQUOTED_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":]++|:\s*+{_NESTED_PATTERN}|:(?!\s*+[-\d]))*+:\s*+)({_NUMBER_PATTERN})'


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _quote_numbers(text: Column) -> Column:
    """Quote numeric values to preserve their text. The parser would otherwise turn ``1.50`` into ``1.5``."""
    return F.when(
        text.rlike(r":\s*+[-\d]"),
        F.regexp_replace(text, _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(text)


def _parse_json(text: ColumnOrName, schema: DataType, sentinel_key: str) -> Column:
    # from_json ignores anything after the first value, so wrap the text in an array that ends with a random
    # sentinel. The text is exactly one complete object only if the sentinel is parsed as the second element.
    wrapped = F.concat(
        F.lit("["),
        _quote_numbers(as_column(text)),
        F.lit(f",{json.dumps({sentinel_key: _SENTINEL})}]"),
    )
    parsed = F.from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)
    return _evaluate_once(
        parsed,
        lambda values: F.when(
            F.get(values, 1)[sentinel_key] == _SENTINEL, F.get(values, 0)
        ),
    )


def _deduplicate_keys(document: Column) -> Column:
    keys = F.map_keys(document)
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(
            F.map_values(document), -F.array_position(F.reverse(keys), key).cast("int")
        )

    deduplicated = F.map_from_arrays(
        distinct_keys, F.transform(distinct_keys, get_last_value)
    )
    return F.when(F.size(distinct_keys) < F.size(document), deduplicated).otherwise(
        document
    )


def decode(text: ColumnOrName) -> Column:
    """Parse the whole document into a map."""
    return _evaluate_once(
        _parse_json(text, MapType(StringType(), StringType()), "end"), _deduplicate_keys
    )


def decode_keys(text: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse only the given keys into a struct. Cheaper than ``decode``, but absent keys become null."""
    schema = StructType([StructField(key, StringType()) for key in dict.fromkeys(keys)])
    return _parse_json(text, schema, schema.names[0])


def encode(document: ColumnOrName) -> Column:
    """Serialize the document as single-line JSON, including keys with null values."""
    return F.to_json(document)


def transform_document(text: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Decode the JSON text, apply ``func`` to the document, and re-encode it."""
    return F.coalesce(encode(_evaluate_once(decode(text), func)), text)


def build_patch(
    values: Mapping[str, Column | str], only_if: Column | None = None
) -> Column:
    """Build a map of keys to set from columns or string literals. It is empty if ``only_if`` is false or null."""
    entries = F.create_map(*(F.lit(part) for entry in values.items() for part in entry))
    return (
        entries
        if only_if is None
        else F.when(only_if, entries).otherwise(F.create_map())
    )


def merge(document: ColumnOrName, *patches: Column) -> Column:
    """Upsert the patches' entries into the document. The patches must not share any keys."""

    def apply_patch(patch: Column) -> Column:
        return F.map_concat(
            drop_keys(document, lambda key: F.map_contains_key(patch, key)), patch
        )

    return _evaluate_once(F.map_concat(*patches), apply_patch)


def drop_keys(document: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Remove the keys that match the predicate."""
    return F.map_filter(document, lambda key, _: ~predicate(key))


def first_service_date(document: Column) -> Column:
    """Return the first service line's date as a string.

    Line numbers have two digits on professional claims and three on all others.
    """
    is_professional = document["claim_type"] == PROFESSIONAL_FORM
    return F.when(is_professional, document["LX01_service_date"]).otherwise(
        document["LX001_service_date"]
    )


def sum_line_charges(document: ColumnOrName) -> Column:
    """Sum the covered charges of all service lines: 0 if there are none, null if any is unparseable."""
    charges = F.map_filter(
        document,
        lambda key, _: key.contains("LX")
        & key.contains("charge")
        & ~key.contains("non_covered"),
    )
    return F.aggregate(
        F.map_values(charges),
        F.lit(0).cast(MONEY_TYPE),
        lambda total, charge: (total + read_amount(charge)).try_cast(MONEY_TYPE),
    )
