"""Near-duplicate detection using an inverted-index join on the coordinates of MinHash signatures.

1. Documents with identical shingle sets are linked to the one with the lowest id, and only that one proceeds.
2. Each document is indexed by its (coordinate, value) tokens. Those with too few shared tokens are filtered out.
   For the rest, the tokens with the shortest posting lists form the *prefix*, in which similar documents must collide.
3. Documents with the same ``leader``, the lowest id in several of their posting lists, form a candidate *cluster*
   (the ``party`` column). Clusters are split into slices of bounded size, and ``minhash.cluster_tile`` self-joins
   each slice together with a small *core* sample of its cluster.
4. Clusters with enough prefix collisions are then joined with each other, two slices per tile.

Document pairs are never materialized as rows. A tile returns at most one edge per document, and a large component
connected in step 3 is not compared with itself again, so its cost is linear. Only documents that nearly match such
a component without being linked to it are compared with all of its members.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.arrays import to_list_array
from claimflow.llm.frames import (
    join_by_doc_id,
    select_texts_with_id,
    map_slices,
    deduplicate_by_doc_id,
    temp_column_name,
)
from claimflow.llm.minhash import (
    SimilarityConfig,
    cluster_tile,
    compute_shingle_sets,
    compute_signatures,
)
from claimflow.operators.components import connected_components
from claimflow.operators.joins import (
    MeasuredTable,
    left_lookup_join,
    lookup_join,
    stage_and_measure,
    inner_lookup_join,
    tiled_join,
    anti_join,
)
from claimflow.sources.scratch import stage, stage_with_counters

# A slice has a total weight of about SLICE_WEIGHT, where a document's weight is ceil(n_shingles / SHINGLES_PER_WEIGHT).
SLICE_WEIGHT = 512
SHINGLES_PER_WEIGHT = 512

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest string, tokens array<long>"


def _compute_sketches(
    resemblance: SimilarityConfig, doc_ids: pa.Array, texts: pa.Array
) -> list:
    shingle_sets = compute_shingle_sets(texts.to_pylist(), resemblance.shingle_words)
    signatures = compute_signatures(shingle_sets, resemblance.coordinates)
    token_lists = to_list_array(
        signatures.ravel(), np.arange(len(shingle_sets) + 1) * resemblance.coordinates
    )
    return [
        doc_ids,
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh128_hexdigest(shingles) for shingles in shingle_sets],
        token_lists,
    ]


def _find_exact_duplicates(sketches: DataFrame) -> MeasuredTable:
    """Return documents with the same shingle set as a lower-id document, with the lowest such id as ``root``."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("root"), F.max("doc_id").alias("last")
    )
    duplicates = lookup_join(
        sketches, id_ranges.filter("last > root"), ["digest"], "inner"
    ).filter("doc_id > root")
    return stage_and_measure(duplicates.select("doc_id", "root"))


def _compute_prefixes(sketches: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Compute ``prefix``, ``leader`` and ``weight`` for documents with enough shared tokens to be near-duplicates."""
    weight = F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight")
    postings = sketches.select("doc_id", weight, F.explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("head")
    )
    prefixes = (
        inner_lookup_join(
            postings, stage_and_measure(token_stats.filter("length > 1")), ["token"]
        )
        .groupBy("doc_id", "weight")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "token", "head"))).alias(
                "lists"
            )
        )
        .filter(F.size("lists") >= resemblance.min_matches)
        .withColumn(
            "lists", F.slice("lists", 1, F.size("lists") - resemblance.skipped_lists)
        )
        .selectExpr(
            "doc_id",
            "weight",
            "lists.token AS prefix",
            "sort_array(lists.head) AS heads",
        )
    )
    first_repeated_head = "get(filter(heads, (head, i) -> head = get(heads, i + 1)), 0)"
    return prefixes.selectExpr(
        "doc_id",
        "weight",
        "prefix",
        f"coalesce({first_repeated_head}, doc_id) AS leader",
    )


def _assign_slices(
    members: DataFrame, clusters: DataFrame, slice_weight: int
) -> DataFrame:
    """Add each member's cluster columns, the cluster's number of ``slices`` and a hash-assigned ``slice``."""
    num_slices = F.least(F.col("size"), F.ceil(F.col("total_weight") / slice_weight))
    joined = lookup_join(
        members,
        clusters.withColumn("slices", num_slices).drop("size", "total_weight"),
        ["party"],
        "inner",
    )
    return joined.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")))


def _aggregate_candidate_groups(members: DataFrame, *agg_exprs: str) -> DataFrame:
    return members.groupBy("party").agg(
        *map(F.expr, ["count(*) AS size", "sum(weight) AS total_weight", *agg_exprs])
    )


def _links(
    seated: DataFrame, tile: list[str], resemblance: SimilarityConfig
) -> DataFrame:
    """Cluster the documents of each tile and return edges to their ``root``, preferring core documents as roots.

    Unless ``is_self_join`` is set, only pairs from different sides of a tile are compared. A slice, and therefore
    a side, may be empty.
    """

    def find_tile_edges(documents: pa.Table) -> pa.Table:
        documents = documents.sort_by(
            [("is_core", "descending"), ("doc_id", "ascending")]
        )
        texts = documents["text"].to_pylist()
        prefixes = documents["prefix"].to_numpy()
        sides = (
            None
            if documents["is_self_join"][0].as_py()
            else documents["side"].to_numpy()
        )
        roots = cluster_tile(texts, prefixes, sides, resemblance)
        non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
        edges = documents.select([*tile, "doc_id"]).take(non_root_indices)
        return edges.append_column(
            "root", documents["doc_id"].take(roots[non_root_indices])
        )

    schema = ", ".join(f"{name} long" for name in [*tile, "doc_id", "root"])
    seated = seated.select(
        *tile, "doc_id", "text", "prefix", "side", "is_core", "is_self_join"
    )
    return seated.groupBy(*tile).applyInArrow(find_tile_edges, schema)


def _link_within_clusters(
    members: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Self-join each slice together with its cluster's core: the lowest-id document and 1/16 of the first slice."""
    tiled_docs = members.withColumn(
        "is_core",
        F.expr("doc_id = first_id OR pmod(xxhash64(doc_id), slices * 16) = 0"),
    )
    tiled_docs = tiled_docs.selectExpr(
        "*",
        "0 AS side",
        "explode(if(is_core, sequence(0, slices - 1), array(slice))) AS tile",
    )
    tiled_docs = tiled_docs.withColumn("is_self_join", F.lit(True))
    return _links(tiled_docs, ["party", "tile"], resemblance).select("doc_id", "root")


def _split_large_components(
    members: DataFrame, edges: DataFrame, slice_weight: int
) -> DataFrame:
    """Move each connected component whose weight exceeds ``slice_weight`` into its own cluster.

    ``is_connected`` marks clusters known to be a single component. ``is_unfinished`` marks clusters in which
    not all pairs of members have been compared.
    """
    roots = edges.groupBy("doc_id").agg(F.min("root").alias("root"))
    projected = members.selectExpr(
        "doc_id", "weight", "prefix", "party AS leader", "slices > 1 AS was_cut"
    )
    labeled = stage(
        lookup_join(projected, roots, ["doc_id"]).withColumn(
            "root", F.coalesce("root", "doc_id")
        )
    )
    component_weights = (
        labeled.filter("was_cut")
        .groupBy("root")
        .agg(F.sum("weight").alias("group_weight"))
    )
    regrouped = lookup_join(
        labeled,
        component_weights.filter(F.col("group_weight") > slice_weight),
        ["root"],
    )
    regrouped = regrouped.withColumn(
        "party", F.expr("if(group_weight IS NULL, leader, ~root)")
    )
    clusters = _aggregate_candidate_groups(
        regrouped,
        "min(root) = max(root) AS is_connected",
        "any(was_cut) AS is_unfinished",
    )
    return _assign_slices(regrouped, clusters, slice_weight)


def _candidate_cluster_pairs(
    members: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return the cluster pairs (``a``, ``b``) that may still have undiscovered edges between them."""
    postings = stage(
        members.select(
            "party", "slices", "is_connected", F.explode("prefix").alias("token")
        ).distinct()
    )
    a, b = (
        postings.toDF(name, f"{name}_slices", f"{name}_is_connected", "token")
        for name in "ab"
    )
    colliding_pairs = (
        tiled_join(a, b, ["token"])
        .filter("a < b")
        .groupBy(
            "a",
            "b",
            "a_slices",
            "b_slices",
            F.expr("a_is_connected AND b_is_connected AS are_connected"),
        )
        .count()
        .filter(F.col("count") >= resemblance.prefix_matches)
    )
    unfinished_clusters = (
        members.filter("is_unfinished AND NOT is_connected")
        .select("party", "slices")
        .distinct()
    )
    return colliding_pairs.drop("count").union(
        unfinished_clusters.selectExpr("party", "party", "slices", "slices", "false")
    )


def _link_between_clusters(
    members: DataFrame, cluster_pairs: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """For each cluster pair, join every slice of one cluster with every slice of the other."""
    tiles = cluster_pairs.selectExpr(
        "*", "explode(sequence(0L, a_slices - 1)) AS i"
    ).selectExpr(
        "a", "b", "i", "explode(sequence(if(a = b, i, 0L), b_slices - 1)) AS j"
    )
    both_slices = "array_distinct(array(struct(a AS party, i AS slice), struct(b AS party, j AS slice)))"
    tile_slices = (
        tiles.selectExpr("*", f"posexplode({both_slices}) AS (side, seat)")
        .select("*", "seat.*")
        .drop("seat")
    )
    tiled_docs = tiled_join(
        members.select("party", "slice", "doc_id", "text", "prefix"),
        tile_slices,
        ["party", "slice"],
    )
    tiled_docs = tiled_docs.selectExpr(
        "*", "false AS is_core", "a = b AND i = j AS is_self_join"
    )
    return _links(tiled_docs, tiles.columns, resemblance)


def _find_near_duplicate_edges(
    candidates: DataFrame, resemblance: SimilarityConfig, slice_weight: int
) -> DataFrame:
    """Return edges (``doc_id``, ``root``) that give the same components as the full set of similar candidate pairs."""
    clustered = candidates.withColumnRenamed("leader", "party")
    members = _assign_slices(
        clustered,
        stage(_aggregate_candidate_groups(clustered, "min(doc_id) AS first_id")),
        slice_weight,
    )
    edges = stage(_link_within_clusters(members, resemblance))

    members = stage(_split_large_components(members, edges, slice_weight))
    can_short_circuit = F.expr("are_connected AND greatest(a_slices, b_slices) > 1")
    counters = {"all": F.count("*"), "may_end_early": F.count_if(can_short_circuit)}
    staged = stage_with_counters(
        _candidate_cluster_pairs(members, resemblance), counters
    )
    cluster_pairs = staged.rows
    members = members.join(candidates.select("doc_id", "text"), "doc_id")
    if staged.counts["may_end_early"]:
        # One edge is enough to merge two connected clusters, and probing their first slices usually finds it.
        # A probe returns rows only if it links the two clusters. All remaining pairs are compared in full.
        probe_pairs = cluster_pairs.filter(can_short_circuit).selectExpr(
            "a", "b", "1 AS a_slices", "1 AS b_slices"
        )
        probe_edges = stage(_link_between_clusters(members, probe_pairs, resemblance))
        edges = edges.union(probe_edges.select("doc_id", "root"))
        cluster_pairs = anti_join(cluster_pairs, probe_edges, ["a", "b"])
    if staged.counts["all"]:
        edges = edges.union(
            _link_between_clusters(members, cluster_pairs, resemblance).select(
                "doc_id", "root"
            )
        )
    return edges


def _find_duplicates(
    texts: DataFrame,
    sketches: DataFrame,
    resemblance: SimilarityConfig,
    slice_weight: int,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every document except the lowest-id one in each component."""
    sketches = sketches.filter("n_shingles > 0")
    exact_duplicates = _find_exact_duplicates(sketches)
    edges = exact_duplicates.rows
    prefixes = stage_and_measure(
        _compute_prefixes(
            left_lookup_join(sketches, exact_duplicates, ["doc_id"]).filter(
                "root IS NULL"
            ),
            resemblance,
        )
    )
    if not prefixes.is_empty:
        edges = edges.union(
            _find_near_duplicate_edges(
                stage(inner_lookup_join(texts, prefixes, ["doc_id"])),
                resemblance,
                slice_weight,
            )
        )
    oriented_edges = edges.selectExpr(
        "greatest(doc_id, root) AS high", "least(doc_id, root) AS low"
    )
    return connected_components(oriented_edges).selectExpr(
        "node AS doc_id", "component AS component_id"
    )


def _sketches(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    return stage(
        map_slices(texts, _SKETCH_SCHEMA, partial(_compute_sketches, resemblance))
    )


def group_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest id in the document's connected component. The full ``text`` is split into
    words on ASCII whitespace, with A-Z lowercased. A null or blank text has no shingles and matches nothing.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text. Empty input
    gives empty output, and other columns are ignored.
    """
    texts = select_texts_with_id(deduplicate_by_doc_id(docs))
    sketches = _sketches(texts, resemblance)
    grouped = sketches.join(
        _find_duplicates(texts, sketches, resemblance, slice_weight), "doc_id", "left"
    )
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as ``kept``, plus rows with a null id, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    texts = select_texts_with_id(docs)
    duplicates = _find_duplicates(
        texts, _sketches(texts, resemblance), resemblance, slice_weight
    )
    marker_col = temp_column_name()
    flagged = join_by_doc_id(
        docs,
        stage_and_measure(duplicates.withColumnRenamed("component_id", marker_col)),
    )
    return flagged.filter(F.col(marker_col).isNull()).drop(marker_col)
