"""Validate and standardize the addresses on held bills, including those with an incorrect ZIP.

No address field is trusted on its own. Candidate towns are matched on ZIP or city, and candidate streets
on street name plus either of those; each name may contain one typo. Candidates are scored on how well their
fields match the address, and the top one is accepted if it meets the minimum score and is not tied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.addresses import standard_street, normalize_words
from claimflow.functions.text import digits_only, empty_to_null
from claimflow.operators.documents import with_document
from claimflow.operators.joins import lookup_join, disable_broadcast
from claimflow.sources.scratch import stage

ADDRESS_ROLES = ["patient", "facility"]
ADDRESS_FIELDS = ["addr1", "addr2", "city", "state", "zip"]

# Post offices and state codes of military and diplomatic mail.
OVERSEAS_POST_OFFICES = ["APO", "FPO", "DPO"]
OVERSEAS_STATES = ["AA", "AE", "AP"]

# Points for an exact or fuzzy (one typo) match on each field, and the minimum total to accept a candidate.
# Two fields must match, at least one of them exactly.
ZIP_POINTS, NEAR_ZIP_POINTS = 4, 2
CITY_POINTS, NEAR_CITY_POINTS = 5, 3
STATE_POINTS = 3
STREET_POINTS, NEAR_STREET_POINTS = 5, 1
MIN_MATCH_POINTS = 6

_TOWN_COLUMNS = ["zip5", "city", "state"]
_ADDRESS_COLUMNS = [*_TOWN_COLUMNS, "street"]
_PLACE_TOWN_COLUMNS = ["place_zip5", "place_city", "place_state"]
_PLACE_COLUMNS = [*_PLACE_TOWN_COLUMNS, "place_street"]


def _normalized_address_columns() -> dict[str, Column]:
    """Return normalized address columns by name. A ZIP of invalid length is kept untruncated in ``zip5``."""
    digits = empty_to_null(digits_only("zip"))
    # Restore the leading zero that spreadsheets strip from ZIP codes.
    padded_zip = F.when(
        F.length(digits).isin(4, 8), F.concat(F.lit("0"), digits)
    ).otherwise(digits)
    is_zip9 = F.length(padded_zip) == 9
    return {
        "street": standard_street("addr1"),
        "city": normalize_words("city"),
        "state": normalize_words("state"),
        "zip5": F.when(is_zip9, padded_zip.substr(1, 5)).otherwise(padded_zip),
        "zip4": F.when(is_zip9, padded_zip.substr(6, 4)),
    }


def extract_held_addresses(raw_bills: DataFrame) -> DataFrame:
    """Return one normalized address per unprocessed pending bill and ``role``."""
    pending = with_document(
        raw_bills.filter("queue = 'pending' AND NOT processed"),
        [f"{role}_{field}" for role in ADDRESS_ROLES for field in ADDRESS_FIELDS],
    )
    stack_args = ", ".join(
        f"'{role}', " + ", ".join(f"doc.{role}_{field}" for field in ADDRESS_FIELDS)
        for role in ADDRESS_ROLES
    )
    addresses = pending.selectExpr(
        "id",
        f"stack({len(ADDRESS_ROLES)}, {stack_args}) AS (role, {', '.join(ADDRESS_FIELDS)})",
    )
    normalized_columns = (
        column.alias(name) for name, column in _normalized_address_columns().items()
    )
    return addresses.select(
        "id", "role", standard_street("addr2").alias("unit"), *normalized_columns
    )


def build_reference_places(
    zips: DataFrame, zip9: DataFrame, directory: DataFrame
) -> DataFrame:
    """Union the known ZIPs and streets, each with its city and state, into one normalized reference table."""
    entries = (
        directory.select("addr1", "city", "state", "zip")
        .union(zip9.select("info", "city", "state", "code"))
        .union(zips.select(F.lit(None), "city", "state", "code"))
    )
    return entries.select(
        *(
            column.alias(f"place_{name}")
            for name, column in _normalized_address_columns().items()
        )
    )


def _fuzzy_blocking_keys(name: str) -> str:
    """Return SQL for four blocking keys, such that names of any length within one typo share at least one.

    The keys hash the name's two halves, excluding the middle character, sized for its length and its length minus one.
    """
    lengths = [f"length({name})", f"(length({name}) - 1)"]
    halves = [(length, f"left({name}, ({length} - 1) DIV 2)") for length in lengths]
    halves += [(f"~{length}", f"right({name}, {length} DIV 2)") for length in lengths]
    return f"if({name} IS NULL, array(), array({', '.join(f'xxhash64({length}, {half})' for length, half in halves)}))"


def _is_fuzzy_match(field: str) -> Column:
    """Check whether a field matches the reference value within one substitution, deletion, insertion or transposition."""
    given = F.col(field)
    known = F.col(f"place_{field}")
    has_same_characters = F.sort_array(F.split(given, "")) == F.sort_array(
        F.split(known, "")
    )
    return (F.levenshtein(given, known, 1) >= 0) | (
        (F.levenshtein(given, known, 2) >= 0) & has_same_characters
    )


def _score_field(field: str, exact_points: int, near_points: int = 0) -> Column:
    return (
        F.when(F.col(field) == F.col(f"place_{field}"), exact_points)
        .when(_is_fuzzy_match(field), near_points)
        .otherwise(0)
    )


def _score_town() -> Column:
    zip_points = _score_field("zip5", ZIP_POINTS, NEAR_ZIP_POINTS)
    return (
        zip_points
        + _score_field("city", CITY_POINTS, NEAR_CITY_POINTS)
        + _score_field("state", STATE_POINTS)
    )


def _meeting(
    given: DataFrame, given_keys: str, known: DataFrame, known_keys: str
) -> DataFrame:
    """Join on blocking keys and return the distinct pairs of rows that share at least one."""
    exploded_known = disable_broadcast(
        known.selectExpr("*", f"explode({known_keys}) AS key")
    )
    return (
        given.selectExpr("*", f"explode({given_keys}) AS key")
        .join(exploded_known, "key")
        .drop("key")
        .distinct()
    )


def find_town_candidates(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """For each distinct ZIP, city and state, score the reference towns with the same ZIP or a fuzzy city match."""
    given = addresses.select(*_TOWN_COLUMNS).distinct()
    known = places.select(*_PLACE_TOWN_COLUMNS).distinct()
    blocking_keys = [
        f"array_append({_fuzzy_blocking_keys(f'{prefix}city')}, xxhash64({prefix}zip5))"
        for prefix in ("", "place_")
    ]
    pairs = _meeting(given, blocking_keys[0], known, blocking_keys[1]).filter(
        (F.col("zip5") == F.col("place_zip5")) | _is_fuzzy_match("city")
    )
    return pairs.withColumn("points", _score_town())


def _street_blocking_keys(street: str, *area_columns: str) -> str:
    """Return SQL for street blocking keys, scoped by house number and by ZIP or city since street names repeat across towns."""
    street_digits = f"regexp_replace({street}, '[^0-9]', '')"
    keys = (
        f"transform({_fuzzy_blocking_keys(street)}, half -> xxhash64({area}, {street_digits}, half))"
        for area in area_columns
    )
    return f"array_distinct(concat({', '.join(keys)}))"


def _select_top_candidates(candidates: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the first and last of each group's top-scoring candidates as ``best`` and ``rival``."""
    place = F.struct("points", *_PLACE_COLUMNS, "place_zip4")
    return candidates.groupBy(*group_keys).agg(
        F.min_by(
            place,
            F.struct(
                -F.col("points"), *_PLACE_COLUMNS, F.isnull("place_zip4"), "place_zip4"
            ),
        ).alias("best"),
        F.max(place).alias("rival"),
    )


def find_best_matches(addresses: DataFrame, places: DataFrame) -> DataFrame:
    """Return the ``best`` match and an ``is_tied`` flag for each distinct address that meets the minimum score."""
    null_street_columns = dict.fromkeys(
        ["place_street", "place_zip4"], F.lit(None).cast("string")
    )
    top_towns = _select_top_candidates(
        find_town_candidates(addresses, places).withColumns(null_street_columns),
        _TOWN_COLUMNS,
    )
    town_matches = stage(
        lookup_join(
            addresses.select(*_ADDRESS_COLUMNS).distinct(),
            top_towns,
            _TOWN_COLUMNS,
            "inner",
            match_nulls=True,
        )
    )
    street_matches = _meeting(
        town_matches.selectExpr(*_ADDRESS_COLUMNS, "best.place_city AS likely_city"),
        _street_blocking_keys("street", "zip5", "city", "likely_city"),
        places,
        _street_blocking_keys("place_street", "place_zip5", "place_city"),
    ).filter(_is_fuzzy_match("street"))
    candidates = street_matches.withColumn(
        "points",
        _score_town() + _score_field("street", STREET_POINTS, NEAR_STREET_POINTS),
    )
    candidates = candidates.drop("likely_city").unionByName(
        town_matches.selectExpr(*_ADDRESS_COLUMNS, "inline(array(best, rival))")
    )
    is_tied = " OR ".join(
        f"best.{column} IS DISTINCT FROM rival.{column}" for column in _PLACE_COLUMNS
    )
    top_matches = _select_top_candidates(candidates, _ADDRESS_COLUMNS).filter(
        F.col("best.points") >= MIN_MATCH_POINTS
    )
    return top_matches.selectExpr(*_ADDRESS_COLUMNS, "best", f"{is_tied} AS is_tied")


def validate_addresses(
    raw_bills: DataFrame, zips: DataFrame, zip9: DataFrame, directory: DataFrame
) -> DataFrame:
    """Standardize and, where possible, correct the patient and facility addresses of every held bill.

    With a unique match, ``status`` is corrected (the changed fields are listed in ``corrected``), verified, or
    town_only if the street is unknown; ``street_known`` makes the same distinction for corrected addresses. Otherwise
    the address is left uncorrected, with status overseas, incomplete (no street), ambiguous or unverified.
    """
    addresses = stage(extract_held_addresses(raw_bills))
    places = stage(build_reference_places(zips, zip9, directory)).dropna(
        subset=_PLACE_TOWN_COLUMNS
    )
    matched = lookup_join(
        addresses,
        find_best_matches(addresses, places),
        _ADDRESS_COLUMNS,
        match_nulls=True,
    )
    is_overseas = F.col("city").isin(OVERSEAS_POST_OFFICES) & F.col("state").isin(
        OVERSEAS_STATES
    )
    skip_reason = (
        F.when(is_overseas, "overseas")
        .when(F.isnull("street"), "incomplete")
        .when(F.isnull("best"), "unverified")
        .when(F.col("is_tied"), "ambiguous")
    )
    fields = ["street", "city", "state", "zip5"]
    changed_fields_sql = ", ".join(
        f"if({field} <=> coalesce(place.place_{field}, {field}), NULL, '{field}')"
        for field in fields
    )
    return (
        matched.withColumn("obstacle", skip_reason)
        .withColumn("place", F.expr("if(obstacle IS NULL, best, NULL)"))
        .withColumn(
            "corrected",
            F.expr(
                f"if(place IS NULL, NULL, nullif(concat_ws(',', {changed_fields_sql}), ''))"
            ),
        )
        .withColumn("street_known", F.isnotnull("place.place_street"))
        .selectExpr(
            "id",
            "role",
            "coalesce(obstacle, nvl2(corrected, 'corrected', if(street_known, 'verified', 'town_only'))) AS status",
            "corrected",
            "coalesce(place.place_street, street) AS street",
            "unit",
            "coalesce(place.place_city, city) AS city",
            "coalesce(place.place_state, state) AS state",
            "coalesce(place.place_zip5, zip5) AS zip5",
            "coalesce(place.place_zip4, if(place.place_zip5 <> zip5, NULL, zip4)) AS zip4",
            "street_known",
        )
    )
