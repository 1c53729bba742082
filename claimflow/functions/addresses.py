"""Normalization of street addresses and place names for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName
from claimflow.functions.text import collapse_whitespace, empty_to_null

# Postal abbreviations of common street suffixes, directions and unit designators.
ABBREVIATIONS = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
    "NORTH": "N",
    "EAST": "E",
    "SOUTH": "S",
    "WEST": "W",
    "NORTHEAST": "NE",
    "NORTHWEST": "NW",
    "SOUTHEAST": "SE",
    "SOUTHWEST": "SW",
    "APARTMENT": "APT",
    "BUILDING": "BLDG",
    "FLOOR": "FL",
    "ROOM": "RM",
    "SUITE": "STE",
}

# Accented uppercase letters and their ASCII equivalents.
_ACCENTED_CHARS = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
_UNACCENTED_CHARS = "AAAAAACEEEEIIIINOOOOOOUUUUY"


def normalize_words(text: ColumnOrName) -> Column:
    """Uppercase the text and remove accents, periods, apostrophes and commas; null if no words remain."""
    normalized = F.translate(
        F.upper(text), _ACCENTED_CHARS + ",.'", _UNACCENTED_CHARS + " "
    )
    return empty_to_null(collapse_whitespace(normalized))


def standard_street(street: ColumnOrName) -> Column:
    """Apply ``normalize_words`` and postal abbreviations: ``12 North Elm Street.`` becomes ``12 N ELM ST``."""
    abbreviation_map = F.str_to_map(
        F.lit(",".join(f"{word}:{abbr}" for word, abbr in ABBREVIATIONS.items()))
    )
    words = F.split(normalize_words(street), " ")
    return F.array_join(
        F.transform(words, lambda word: F.coalesce(abbreviation_map[word], word)), " "
    )
