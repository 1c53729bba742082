"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from claimflow.llm import near_duplicates, queries
from claimflow.llm.minhash import compute_shingle_sets, compute_signatures
from claimflow.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from claimflow.llm.statements import NEAR_DUPLICATE_GROUPS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_words,
    make_edge_case_documents,
)
from tests.support import create_df, rows


def brute_force_duplicate_groups(texts: list) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and groups[a] != groups[b]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            low, high = sorted([groups[a], groups[b]])
            groups = [low if group == high else group for group in groups]
    return [
        (doc_id, len(shingles[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def edited(random: Random, words: list[str], num_edits: int) -> list[str]:
    replacements = dict(
        zip(
            random.sample(range(len(words)), num_edits),
            generate_words(random, num_edits),
        )
    )
    return [replacements.get(pos, word) for pos, word in enumerate(words)]


def test_minhash_signatures_estimate_jaccard_similarity():
    random, match_counts = Random(0), []
    for _ in range(300):
        words = generate_words(random, 104)
        first, second = compute_signatures(
            compute_shingle_sets(
                [" ".join(part).encode() for part in (words[:94], words[10:])], 5
            ),
            64,
        )
        match_counts.append((first == second).sum())
    assert np.mean(match_counts) == pytest.approx(0.8 * 64, abs=0.6) and np.std(
        match_counts
    ) == pytest.approx(3.2, abs=0.5)


def test_slicing_preserves_links_in_loose_clusters_chains_and_borderline_pairs(spark):
    random = Random(1)
    base = generate_words(random, 120)
    chain = [generate_words(random, 120)]
    borderline = generate_words(random, 104)
    long_doc = generate_words(random, 40_000)
    for _ in range(40):
        chain.append(edited(random, chain[-1], 2))
    cluster = [edited(random, base, random.randint(0, 5)) for _ in range(130)]
    cluster += [edited(random, words, 1) for words in cluster[:25]]
    others = [
        borderline,
        borderline[:84],
        borderline[21:],
        long_doc,
        edited(random, long_doc, 50),
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    texts = [
        *map(" ".join, cluster + chain + others),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.shuffle(texts)
    expected = brute_force_duplicate_groups(texts)
    assert 30 < sum(row[3] for row in expected) < 120
    assert (
        rows(group_near_duplicates(documents(spark, texts), slice_weight=16))
        == expected
    )


def test_links_long_near_duplicates_across_clusters_when_first_slice_is_empty(spark):
    random = Random(3)
    prefix = generate_words(random, 91_000)
    excerpt = generate_words(random, 9000)
    other_suffix = generate_words(random, 9000)
    # The three copies containing the excerpt cluster under it and span two slices. Their ids all hash to the second.
    copies = [
        edited(random, prefix + suffix, 1)
        for suffix in [excerpt] * 3 + [other_suffix] * 2
    ]
    ids = [
        0,
        *(
            doc_id
            for (doc_id,) in rows(
                spark.range(1, 40).filter("pmod(xxhash64(id), 2) = 1")
            )[:5]
        ),
    ]
    texts = [" ".join(words) for words in [excerpt, *copies]]
    expected = [
        (ids[i], num_shingles, ids[group], is_kept)
        for i, num_shingles, group, is_kept in brute_force_duplicate_groups(texts)
    ]
    docs = create_df(spark, "doc_id bigint, text string", zip(ids, texts))
    assert rows(group_near_duplicates(docs)) == expected
    assert rows(drop_near_duplicates(docs), "doc_id") == [(0,), (ids[1],)]


def test_large_tight_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    row_counts = []
    original_links = near_duplicates._links

    def spy_links(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    random = Random(2)
    base = generate_words(random, 200)
    docs = documents(spark, [" ".join(edited(random, base, 1)) for _ in range(3000)])
    assert rows(drop_near_duplicates(docs, slice_weight=32), "doc_id") == [(0,)]
    assert sum(row_counts) < 2 * 3000


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark, "some text", "component_id", "root")
    assert rows(group_near_duplicates(docs)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id", "component_id") == [
        (1, "mine"),
        (3, "mine"),
        (None, "mine"),
    ]
    assert rows(group_near_duplicates(docs.limit(0))) == []


def test_query_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert rows(queries.near_duplicate_groups(spark, str(data_dir))) == run_corpus_sql(
        data_dir, NEAR_DUPLICATE_GROUPS
    )
