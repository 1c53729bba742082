"""Regex joins against a table of rules.

A regex match has no equi-join key, so every text must be tested against every pattern. Matching runs once
per distinct text rather than once per row, and each task outputs only the matches.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import ColumnOrName
from claimflow.functions.text import IGNORE_CASE
from claimflow.operators.joins import left_lookup_join, lookup_join, stage_and_measure

PATTERNS_PER_PAGE = 1_000


def case_insensitive_pattern(pattern: ColumnOrName) -> Column:
    """Return a case-insensitive version of the regex."""
    return F.concat(F.lit(IGNORE_CASE), pattern)


def literal_pattern(text: ColumnOrName) -> Column:
    """Escape the text into a regex that matches it as a literal substring."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def exact_match_pattern(text: ColumnOrName) -> Column:
    """Return an anchored regex that matches only this exact text."""
    return F.concat(F.lit(r"\A"), literal_pattern(text), F.lit(r"\z"))


def is_valid_pattern(pattern: ColumnOrName) -> Column:
    """Return whether the pattern compiles as a Java regex. Null is treated as invalid."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def _find_matching_patterns(
    texts: DataFrame, column: str, rules: DataFrame
) -> DataFrame:
    """Return one row per text and matching valid pattern. Patterns are batched into pages of bounded size."""
    page_count = max(1, ceil(rules.count() / PATTERNS_PER_PAGE))
    pattern_pages = (
        rules.filter(is_valid_pattern("pattern"))
        .groupBy(F.pmod(F.hash("pattern"), page_count).alias("page"))
        .agg(F.collect_set("pattern").alias("patterns"))
    )
    # Each text is tested against a full page of regexes, so repartitioning pays off even for a few thousand texts.
    repartitioned = texts.repartition(
        texts.sparkSession.sparkContext.defaultParallelism, column
    )
    paged_texts = repartitioned.withColumn(
        "page", F.expr(f"explode(sequence(0, {page_count - 1}))")
    )
    matching_patterns = F.filter(
        "patterns", lambda pattern: F.regexp_like(column, pattern)
    )
    joined = lookup_join(
        paged_texts,
        F.broadcast(pattern_pages) if page_count == 1 else pattern_pages,
        ["page"],
    )
    return joined.select(column, F.explode(matching_patterns).alias("pattern"))


def with_matching_rules(
    rows: DataFrame, column: str, rules: DataFrame, scope: Column | None = None
) -> DataFrame:
    """Add a ``rules`` column with the rules whose ``pattern`` matches the text in ``column``.

    The value is an array of structs of the rules' other columns, sorted by those columns from left to right.
    It is null if no rule matches or the row is outside ``scope``. A null or invalid pattern matches nothing.
    Spelling variants of a name tend to match the same patterns, so rules are stored once per distinct
    pattern set, which keeps both lookup tables small.
    """
    texts = (rows if scope is None else rows.filter(scope)).select(column).distinct()
    patterns_by_text = stage_and_measure(
        _find_matching_patterns(texts, column, rules)
        .groupBy(column)
        .agg(F.sort_array(F.collect_list("pattern")).alias("patterns"))
    )
    rule_struct = F.struct(*(name for name in rules.columns if name != "pattern"))
    rules_by_patterns = stage_and_measure(
        patterns_by_text.rows.select("patterns")
        .distinct()
        .withColumn("pattern", F.explode("patterns"))
        .join(rules, "pattern")
        .groupBy("patterns")
        .agg(F.sort_array(F.collect_list(rule_struct)).alias("rules"))
    )
    joined = left_lookup_join(
        left_lookup_join(rows, patterns_by_text, [column], scope),
        rules_by_patterns,
        ["patterns"],
        scope,
    )
    matching_rules = F.col("rules") if scope is None else F.when(scope, F.col("rules"))
    return joined.select(*rows.columns, matching_rules.alias("rules"))
