"""Tests for the shared operators, checked against brute-force implementations where available."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from claimflow.operators import (
    components,
    joins,
    patterns,
    sequences,
    similarity,
    updates,
)
from claimflow.operators.documents import doc, with_document
from claimflow.sources.schemas import LONG, STRING, layout
from tests.support import NO_BROADCAST_CONF, to_multiset, create_df, rows, settings


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    ids_df = spark.range(0, 30_000, numPartitions=8)
    facts_df = ids_df.selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    key_counts_df = facts_df.groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        result_df = (
            joins.lookup_join(facts_df, key_counts_df, ["key"])
            .groupBy("key", "count")
            .agg(F.max("text"))
        )
        assert "skew=true" in get_final_plan(result_df)


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    left_df = create_df(spark, "key string, n int", [("a", 1), (None, 2)])
    right_df = create_df(
        spark, "key string, found boolean", [("a", True), (None, True)]
    )
    assert rows(joins.lookup_join(left_df, right_df, ["key"]), "n", "found") == [
        (1, True),
        (2, None),
    ]
    assert rows(
        joins.lookup_join(left_df, right_df, ["key"], match_nulls=True), "n", "found"
    ) == [(1, True), (2, True)]
    assert rows(joins.anti_join(left_df, right_df, ["key"]), "n") == [(2,)]


def test_semi_join_matches_int_and_bigint_keys(spark):
    assert rows(
        joins.semi_join(spark.range(3), create_df(spark, "id int", [(2,)]), ["id"])
    ) == [(2,)]


def test_broadcast_if_small_respects_size_threshold(spark):
    facts_df = spark.range(10)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 100) AS padding")
    assert "BroadcastHashJoin" in get_final_plan(
        facts_df.join(joins.broadcast_if_small(lookup_df), "id", "left")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert "Broadcast" not in get_final_plan(
            facts_df.join(joins.broadcast_if_small(lookup_df), "id", "left")
        )


def test_tiled_join_distributes_skewed_key_and_matches_inner_join(spark):
    left_df = spark.range(260).selectExpr(
        "if(id < 200, 0, nullif(id % 20, 1)) AS key", "id DIV 2 AS a"
    )
    left_df = left_df.union(
        spark.range(50).selectExpr("-1 AS crowded_without_partner", "id")
    )
    right_df = spark.range(130).selectExpr(
        "if(id < 100, 0, nullif(id % 25, 1)) AS key", "id AS b"
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_rows=20).select(
        "key", "a", "b", F.spark_partition_id()
    )
    actual = joined_df.collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        left_df.join(right_df, "key").collect()
    )
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 3


def test_document_is_parsed_once_for_multiple_field_references(sample_warehouse):
    claims_df = with_document(
        sample_warehouse.table("pre_billing"), ["facility", "balance"]
    )
    filtered_df = claims_df.filter(
        (doc("facility") > "A") & (doc("balance") != "0") & F.expr("status = 'PB'")
    ).select("doc.*")
    plan = get_final_plan(filtered_df)
    assert plan.count("from_json") == 1
    assert "EqualTo(status,PB)" in plan


def test_update_and_delete_use_original_values_and_skip_null_conditions(spark):
    pairs_df = create_df(spark, "a int, b int", [(1, 2), (5, 3), (None, 4)])
    is_ascending = F.expr("a < b")
    swapped_df = updates.update_where(
        pairs_df, is_ascending, {"a": F.col("b"), "b": F.col("a")}
    )
    assert rows(swapped_df) == [(2, 1), (5, 3), (None, 4)]
    assert rows(updates.delete_where(pairs_df, is_ascending)) == [(5, 3), (None, 4)]


def test_update_fill_nulls_and_upsert_from_source(spark):
    target_df = create_df(
        spark, "key int, value string", [(1, "old"), (2, None), (2, None), (3, "old")]
    )
    source_df = create_df(
        spark, "key int, value string", [(1, None), (2, "new"), (4, "new")]
    )
    assert rows(updates.update_from(target_df, source_df, ["key"])) == [
        (1, None),
        (2, "new"),
        (2, "new"),
        (3, "old"),
    ]
    assert rows(updates.fill_nulls_from(target_df, source_df, ["key"])) == [
        (1, "old"),
        (2, "new"),
        (2, "new"),
        (3, "old"),
    ]
    assert rows(updates.upsert(target_df, source_df, ["key"])) == [
        (1, None),
        (2, "new"),
        (3, "old"),
        (4, "new"),
    ]


def test_conform_to_schema_matches_columns_by_name(spark):
    conformed_df = updates.conform_to_schema(
        create_df(spark, "b string, a int", [("x", 1)]),
        layout(a=LONG, c=STRING, b=STRING),
    )
    assert conformed_df.dtypes == [("a", "bigint"), ("c", "string"), ("b", "string")]
    assert rows(conformed_df) == [(1, None, "x")]


@pytest.mark.parametrize("following", [False, True])
def test_nearest_non_null_crosses_blocks_but_not_groups(spark, following):
    rng = random.Random(3)
    records = [
        (rng.choice(["a", "b", None]), n, n if rng.random() < 0.1 else None)
        for n in range(300)
    ]
    expected, nearest_by_group = {}, {}
    for group, n, value in reversed(records) if following else records:
        expected[n] = nearest_by_group.get(group)
        nearest_by_group[group] = expected[n] if value is None else value
    result_df = sequences.with_nearest_non_null(
        create_df(spark, "g string, n int, value int", records),
        "nearest",
        F.col("value"),
        by=["g"],
        order=["n"],
        block=F.expr("n DIV 7"),
        following=following,
    )
    assert dict(rows(result_df, "n", "nearest")) == expected


def test_rows_are_numbered_across_partitions(spark):
    keys = random.Random(4).sample(range(-10_000, 10_000), 500)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = sequences.number_rows(
            create_df(spark, "key int", zip(keys)), "place", ["key"]
        )
        assert rows(numbered_df, "place", "key") == list(enumerate(sorted(keys)))


def test_rules_match_across_pages_and_invalid_patterns_match_nothing(
    spark, monkeypatch
):
    monkeypatch.setattr(patterns, "PATTERNS_PER_PAGE", 2)
    rule_rows = [
        (1, "any", "acme"),
        (2, "any", "(west"),
        (3, "any", None),
        (4, "any", "é$"),
        (5, "any", "acme"),
    ]
    rule_rows += [(6, "part", "E (W"), (7, "whole", "ACME"), (8, "whole", "A.ME")]
    pattern = (
        F.when(F.col("kind") == "any", patterns.case_insensitive_pattern("text"))
        .when(F.col("kind") == "part", patterns.literal_pattern("text"))
        .otherwise(patterns.exact_match_pattern("text"))
    )
    rules_df = create_df(spark, "id int, kind string, text string", rule_rows).select(
        "id", pattern.alias("pattern")
    )
    names_df = create_df(
        spark,
        "name string",
        zip(["ACME", "ACME", "ACME (WEST)", "CAFÉ", "other", None]),
    )
    assert rows(
        patterns.with_matching_rules(names_df, "name", rules_df), "name", "rules.id"
    ) == [
        ("ACME", [1, 5, 7]),
        ("ACME", [1, 5, 7]),
        ("ACME (WEST)", [1, 5, 6]),
        ("CAFÉ", [4]),
        ("other", None),
        (None, None),
    ]


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(5)
    path_nodes = rng.sample(range(200), 200)
    edges = list(zip(path_nodes, path_nodes[1:])) + [
        tuple(rng.sample(range(200, 500), 2)) for _ in range(200)
    ]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    edges_df = create_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert rows(components.connected_components(edges_df)) == expected


def _misspell(name: str, rng: random.Random, alphabet: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + name[pos + rng.randrange(2) :]
        )
    return name


def _edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        current = [i]
        for j, char_b in enumerate(b, 1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (char_a != char_b),
                )
            )
        previous = current
    return previous[-1]


def test_higher_weight_neighbors_match_brute_force_for_short_and_long_strings(spark):
    rng, alphabet = random.Random(6), "ABÉ "
    base_strings = [
        "".join(rng.choices(alphabet, k=length)) for length in (2, 5, 12, 48, 49, 90)
    ] + ["A" * 20, "AB" * 9]
    spellings = sorted(
        {_misspell(base, rng, alphabet) for base in base_strings for _ in range(25)}
        - {""}
    )
    weights = {spelling: rng.randint(1, 6) for spelling in spellings}
    expected = []
    for spelling, weight in weights.items():
        candidates = [
            other
            for other in weights
            if weights[other] > weight and abs(len(other) - len(spelling)) <= 2
        ]
        if neighbors := [
            other for other in candidates if _edit_distance(spelling, other) <= 2
        ]:
            best_match = max(neighbors, key=weights.get)
            expected.append(
                (
                    spelling,
                    weight,
                    best_match,
                    weights[best_match],
                    _edit_distance(spelling, best_match),
                )
            )
    result_df = similarity.find_higher_weight_neighbors(
        create_df(spark, "text string, weight bigint", weights.items())
    )
    assert rows(result_df) == expected
    assert "Broadcast" not in get_final_plan(result_df)


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similar_names_match_brute_force_jaccard(spark, threshold):
    rng, alphabet = random.Random(7), "ABCÉ😀 "
    base_strings = [
        "".join(rng.choices(alphabet, k=length))
        for length in (3, 4, 6, 12, 25, 60, 200)
    ]
    names = sorted(
        {
            (rng.randrange(2), _misspell(base, rng, alphabet))
            for base in base_strings
            for _ in range(20)
        }
    )
    names += [(2, "AAA"), (2, "AAAA")]
    trigrams = {
        name: {name[pos : pos + 3] for pos in range(len(name) - 2)} for _, name in names
    }
    scored_pairs = [
        (group, a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for (group, a), (other_group, b) in combinations(names, 2)
        if group == other_group and trigrams[a] and trigrams[b]
    ]
    result_df = similarity.find_similar_names(
        create_df(spark, "g int, name string", names), ["g"], threshold
    )
    assert rows(result_df) == [pair for pair in scored_pairs if pair[3] >= threshold]


def test_signature_count_scales_linearly_for_long_similar_names(spark):
    def count_signatures(num_names: int) -> int:
        name_expr = "concat('THE NATIONAL MUTUAL FIRE AND CASUALTY ', id, ' INSURANCE COMPANY OF NORTH AMERICA') AS text"
        return similarity._gap_signatures(
            spark.range(1000, 1000 + num_names).selectExpr(name_expr)
        ).count()

    assert count_signatures(1000) <= 2.2 * count_signatures(500) < 100 * 1000
