"""Skew-resistant joins and size-checked broadcasts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import is_true
from claimflow.sources.parallelism import get_shuffle_partitions
from claimflow.sources.scratch import stage_with_counters

# Spark applies its broadcast threshold to compressed file sizes. Sizes here are measured as JSON text,
# which is usually at least this many times larger.
TEXT_BYTES_PER_STORED_BYTE = 4
TILE_ROWS = 500

# The Bloom filter is a table of 64-bit words. At four keys per word, the false positive rate is about 1 in 200.
# Exceeding the maximum filter's capacity raises that rate but never changes a join's result.
KEYS_PER_FILTER_WORD = 4
FILTER_WORDS_SETTING = "spark.claimflow.bloomFilter.maxWords"
FILTER_WORDS = 1 << 23


@dataclass(frozen=True)
class MeasuredTable:
    """A staged DataFrame with its row count and its size as JSON text."""

    rows: DataFrame
    count: int
    size_in_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
        threshold = self.rows.sparkSession._jconf.autoBroadcastJoinThreshold()
        return self.size_in_bytes <= threshold * TEXT_BYTES_PER_STORED_BYTE

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.count == 0

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")


def stage_and_measure(df: DataFrame) -> MeasuredTable:
    """Stage a narrow derived DataFrame and measure its size, which Spark could otherwise only estimate."""
    size = F.expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")
    staged = stage_with_counters(df, {"count": F.count("*"), "size": size})
    return MeasuredTable(staged.rows, staged.counts["count"], staged.counts["size"])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast one side of a join if its measured size allows, to avoid shuffling the other, wide side."""
    return stage_and_measure(df).for_join()


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Use on exploded rows, which Spark estimates to be as small as their source."""
    return df.hint("merge")


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys as strings, so equal int and bigint values get the same hash."""
    return f"xxhash64({', '.join(f'string({key})' for key in keys)})"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that is unique on the join keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no downstream
    step relies on that partitioning. A join to an aggregate on its grouping keys meets neither condition.
    Adding a hash of the keys to the join condition forces dedicated shuffles, so a hot key is always split.
    """
    helper_cols = {"_hash": F.expr(_key_hash_sql(keys))}
    if match_nulls:
        helper_cols["_key"] = F.struct(*keys)
        lookup = lookup.withColumns(helper_cols).drop(*keys)
        join_keys = list(helper_cols)
    else:
        lookup = lookup.withColumns(helper_cols)
        join_keys = [*helper_cols, *keys]
    return df.withColumns(helper_cols).join(lookup, join_keys, how).drop(*helper_cols)


def _with_bloom_flag(
    df: DataFrame, lookup: MeasuredTable, keys: Sequence[str]
) -> DataFrame:
    """Add ``_candidate``, which is true for all rows whose keys are in ``lookup`` and for a few false positives.

    ``df`` is not shuffled: it is tested against a broadcast Bloom filter, sized up to ``FILTER_WORDS_SETTING``.
    """
    max_words = int(df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(FILTER_WORDS)))
    num_words = min(lookup.count // KEYS_PER_FILTER_WORD + 1, max_words)
    key_hash = _key_hash_sql(keys)
    word_index = f"shiftrightunsigned({key_hash}, 24) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom = lookup.rows.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined = df.join(F.broadcast(bloom), F.expr(f"_word = {word_index}"), "left")
    return joined.withColumn(
        "_candidate", F.expr(f"(~coalesce(_bits, 0) & ({bitmask})) = 0")
    ).drop("_word", "_bits")


def bloom_prefilter(
    df: DataFrame, lookup: MeasuredTable, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys are in ``lookup``, plus a few false positives, without shuffling ``df``."""
    return _with_bloom_flag(df, lookup, keys).filter("_candidate").drop("_candidate")


def inner_lookup_join(
    df: DataFrame, lookup: MeasuredTable, keys: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup_join`` for wide rows with few matches, filtering out non-matches before any shuffle."""
    return lookup_join(
        df if lookup.is_small else bloom_prefilter(df, lookup, keys),
        lookup.for_join(),
        keys,
        "inner",
    )


def left_lookup_join(
    df: DataFrame,
    lookup: MeasuredTable,
    keys: Sequence[str],
    scope: Column | None = None,
) -> DataFrame:
    """Run a left ``lookup_join`` for wide rows, shuffling as few of them as possible.

    A small lookup table is broadcast. For a large one, ``df`` is scanned twice, and only rows that pass a Bloom
    filter on the lookup keys and satisfy ``scope`` are shuffled. ``scope`` must hold for every row that needs a match.
    """
    if lookup.is_small:
        return lookup_join(df, lookup.for_join(), keys)
    flagged = _with_bloom_flag(df, lookup, keys)
    may_match = F.col("_candidate") if scope is None else scope & F.col("_candidate")
    joined = lookup_join(flagged.filter(may_match), lookup.for_join(), keys)
    return joined.unionByName(
        flagged.filter(~is_true(may_match)), allowMissingColumns=True
    ).drop("_candidate")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys exist in ``other``. Handles key skew on both sides."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose keys don't exist in ``other``, including rows with a null key."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their matches across tasks.

    A hot key can have a small input but a huge output, which Spark's built-in skew handling doesn't detect.
    Its rows are hashed into slices of about ``tile_rows`` on each side, and each pair of slices (a tile) is
    joined independently. Both inputs are read twice, so stage them if they are expensive to compute.
    """
    left = left.dropna(subset=list(keys))
    right = right.dropna(subset=list(keys))
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    slice_counts = tagged_keys.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(_is_left) / {tile_rows})").alias("_left_slices"),
        F.expr(f"ceil(count_if(NOT _is_left) / {tile_rows})").alias("_right_slices"),
    )
    hot_keys = stage_and_measure(
        slice_counts.filter("greatest(_left_slices, _right_slices) > 1")
    )
    if hot_keys.is_empty:
        return left.join(disable_broadcast(right), list(keys))

    tile_keys = [*keys, "_left", "_right"]
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_slice_counts = (
            lookup_join(df, hot_keys.for_join(), keys)
            .fillna(1, ["_left_slices", "_right_slices"])
            .filter(f"{other_side}_slices > 0")
        )
        salt = F.pmod(F.xxhash64(*df.columns), f"{side}_slices")
        other_salts = F.expr(f"explode(sequence(0, {other_side}_slices - 1))")
        salted = with_slice_counts.select(
            *df.columns, salt.alias(side), other_salts.alias(other_side)
        )
        # An explicit partition count stops AQE from coalescing tiles based on their small input size.
        return salted.repartition(num_partitions, *tile_keys)

    joined = add_salt(left, "_left", "_right").join(
        disable_broadcast(add_salt(right, "_right", "_left")), tile_keys
    )
    return joined.drop("_left", "_right")
