"""Exact similarity joins on names that avoid an all-pairs comparison."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.documents import compute_once
from claimflow.operators.joins import lookup_join, disable_broadcast, tiled_join
from claimflow.operators.sequences import first_per_key
from claimflow.sources.scratch import stage


def _with_branch_points(texts: DataFrame) -> DataFrame:
    """Add the prefix lengths (``heads``) and suffix lengths (``tails``) at which each text diverges from another."""
    prefixes = (
        texts.selectExpr(
            "*", "posexplode(array(text, reverse(text))) AS (side, reading)"
        )
        .selectExpr("*", "explode(sequence(0, length(text))) AS shared")
        .selectExpr(
            "xxhash64(text) AS text_hash",
            "side",
            "shared",
            "xxhash64(side, left(reading, shared)) AS stem",
            "if(shared < length(text), ascii(substring(reading, shared + 1, 1)), -1) AS next",
        )
    )
    branch_nodes = (
        prefixes.groupBy("stem")
        .agg((F.min("next") < F.max("next")).alias("forks"))
        .filter("forks")
    )
    branch_points = (
        lookup_join(prefixes, disable_broadcast(branch_nodes), ["stem"], "inner")
        .groupBy("text_hash")
        .agg(
            F.expr("collect_set(shared) FILTER (WHERE side = 0)").alias("heads"),
            F.expr("collect_set(shared) FILTER (WHERE side = 1)").alias("tails"),
        )
    )
    return texts.withColumn("text_hash", F.xxhash64("text")).join(
        disable_broadcast(branch_points), "text_hash"
    )


def _gap_signatures(texts: DataFrame) -> DataFrame:
    """Generate two-gap signatures. Two texts share one if and only if their edit distance is at most 2.

    Even gap positions fall between characters and odd positions on a character. The first edit can always
    be placed at the end of the common prefix, and the second either directly after it or just before the
    common suffix. A text therefore needs gaps only at its branch points, regardless of its length.
    """
    first_gaps = "flatten(transform(heads, n -> array(2 * n, 2 * n + 1)))"
    second_gaps = "flatten(transform(tails, n -> array(2 * (length(text) - n) - 1, 2 * (length(text) - n))))"
    gap_pairs = (
        _with_branch_points(texts)
        .selectExpr("*", f"explode({first_gaps}) AS a")
        .selectExpr(
            "*", f"explode(array_union({second_gaps}, array(a + a % 2, a + 2))) AS b"
        )
        .filter("b BETWEEN a + a % 2 AND 2 * length(text)")
    )
    prefix = "left(text, a DIV 2)"
    middle = "substring(text, (a + 1) DIV 2 + 1, b DIV 2 - (a + 1) DIV 2)"
    suffix = "substring(text, (b + 1) DIV 2 + 1)"
    return gap_pairs.selectExpr(
        *texts.columns, f"xxhash64({prefix}, {middle}, {suffix}) AS signature"
    )


def find_higher_weight_neighbors(texts: DataFrame) -> DataFrame:
    """For each distinct ``text``, find the neighbor within edit distance 2 with the highest ``weight`` above its own.

    Weights are counts of at least 1. Ties are broken by ascending text, and texts with no such neighbor are
    omitted. A shared gap signature guarantees the distance bound, so only the best text per signature is
    kept, which avoids pairwise comparisons within large clusters of similar texts.
    """
    signatures = stage(_gap_signatures(stage(texts)))
    candidates = signatures.filter("weight > 1").selectExpr(
        "signature", "-weight AS lightness", "text AS neighbor"
    )
    best_per_signature = first_per_key(
        candidates, ["signature"], ["lightness", "neighbor"]
    )
    neighbors = (
        signatures.join(disable_broadcast(best_per_signature), "signature")
        .filter("-lightness > weight")
        .selectExpr(
            "text",
            "weight",
            "lightness",
            "neighbor",
            "levenshtein(text, neighbor, 2) AS distance",
        )
        .filter("distance > 0")
    )
    return first_per_key(
        neighbors, ["text", "weight"], ["lightness", "neighbor"]
    ).selectExpr(
        "text", "weight", "neighbor", "-lightness AS neighbor_weight", "distance"
    )


def _trigrams(column: str) -> Column:
    """Return the distinct character trigrams, using a regex lookahead to capture overlapping matches."""
    return F.array_distinct(F.regexp_extract_all(column, F.lit("(?s)(?=(.{3})).")))


def _min_ratio_sql(numerator: str, min_ratio: Fraction, denominator: str) -> str:
    return f"({numerator}) * {min_ratio.denominator} >= ({denominator}) * {min_ratio.numerator}"


def _rank_trigrams(names: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one row per name and trigram that also occurs in another name in the group.

    A name's trigrams are ranked by ascending frequency, and ``remaining`` counts those at or after the
    current rank. ``fingerprint`` is a 64-bit XOR bitmap in which each of the name's trigrams flips one bit.
    """
    trigram_keys = [*group_keys, "gram"]
    trigrams = names.filter("length(name) >= 3").withColumn(
        "gram", F.explode(_trigrams("name"))
    )
    frequencies = trigrams.groupBy(*trigram_keys).agg(F.count("*").alias("uses"))
    return (
        lookup_join(trigrams, disable_broadcast(frequencies), trigram_keys, "inner")
        .groupBy(*group_keys, "name")
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_xor(shiftleft(1L, pmod(hash(gram), 64)))").alias("fingerprint"),
            F.sort_array(F.collect_list(F.struct("uses", "gram"))).alias("grams"),
        )
        .selectExpr("*", "posexplode(grams) AS (place, entry)")
        .filter("entry.uses > 1")
        .selectExpr(
            *group_keys,
            "entry.gram",
            "name",
            "size",
            "fingerprint",
            "size - place AS remaining",
        )
    )


def find_similar_names(
    names: DataFrame, group_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Find pairs of distinct ``name`` values per group with a trigram Jaccard similarity of at least ``threshold``.

    Prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) finds
    every such pair: sufficiently similar names share one of their rarest trigrams, so the join uses only
    those and skips common endings. The Hamming distance between two fingerprints is a lower bound on the
    number of differing trigrams, which prunes nearly all false positives inside the join.
    """
    jaccard = Fraction(str(threshold))
    trigram_keys = [*group_keys, "gram"]
    prefixes = stage(
        _rank_trigrams(names, group_keys).filter(
            _min_ratio_sql("remaining", jaccard, "size")
        )
    )
    # The smaller set in a pair needs a higher overlap ratio, so a shorter prefix is enough for that side.
    short_prefixes = prefixes.filter(
        _min_ratio_sql("remaining", 2 * jaccard / (1 + jaccard), "size")
    ).selectExpr(
        *trigram_keys,
        *(
            f"{column} AS other_{column}"
            for column in ("name", "size", "fingerprint", "remaining")
        ),
    )
    size_sum = "size + other_size"
    max_overlap = f"least(remaining, other_remaining, ({size_sum} - bit_count(fingerprint ^ other_fingerprint)) DIV 2)"
    candidates = (
        tiled_join(prefixes, short_prefixes, trigram_keys)
        .filter(_min_ratio_sql(max_overlap, jaccard / (1 + jaccard), size_sum))
        .filter("other_size < size OR other_size = size AND other_name < name")
        .selectExpr(
            *group_keys,
            "least(name, other_name) AS name_a",
            "greatest(name, other_name) AS name_b",
            f"{size_sum} AS sizes",
        )
        .distinct()
    )
    overlap = F.size(F.array_intersect(_trigrams("name_a"), _trigrams("name_b")))
    return (
        compute_once(candidates, "shared", overlap.cast("bigint"))
        .filter(_min_ratio_sql("shared", jaccard, "sizes - shared"))
        .selectExpr(
            *group_keys, "name_a", "name_b", "shared / (sizes - shared) AS similarity"
        )
    )
