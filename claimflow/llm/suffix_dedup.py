"""Exact deduplication of repeated passages using a sparse word-level suffix array.

A suffix's *seed* is the hash of its first words. A suffix is sampled only if its seed is the minimizer of some
minimum-length passage, so all copies of a passage sample the same one. The sampled suffixes are sorted,
adjacent ones are compared, and their matches are extended to the left and right of the seed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.arrays import (
    matrix_to_binary,
    lengths_to_offsets,
    binary_to_matrix,
    offsets_to_parent_indices,
    is_run_start,
    find_window_minimizers,
)
from claimflow.llm.frames import (
    join_by_doc_id,
    select_texts_with_id,
    map_slices,
    deduplicate_by_doc_id,
)
from claimflow.llm.spans import remove_spans
from claimflow.llm.words import Words, deterministic_randoms, ngram_hashes, mix64
from claimflow.operators.joins import stage_and_measure, inner_lookup_join
from claimflow.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class PassageConfig:
    """Settings for deduplicating passages of at least ``min_words`` words.

    The other two fields affect only performance, not the result. To limit skew, a seed with more than
    ``piece_rows`` suffixes is salted into buckets of about that size, which are sorted in several tasks.
    """

    min_words: int = 50
    seed_words: int = 25
    piece_rows: int = 256

    def __post_init__(self) -> None:
        if not 2 <= self.seed_words < self.min_words:
            raise ValueError(
                "A seed must have at least two words, and fewer than a passage"
            )

    @property
    def reach(self) -> int:
        """The maximum number of words a minimum-length passage can extend on either side of a seed."""
        return self.min_words - self.seed_words


def _sample_suffixes(
    passages: PassageConfig, doc_ids: pa.Array, texts: pa.Array
) -> list:
    words = Words.of(texts.to_pylist())
    reach = passages.reach
    hashes = words.hashes()
    doc_indices = offsets_to_parent_indices(words.bounds)

    def hash_ngrams_within_doc(size: int) -> np.ndarray:
        ngrams = ngram_hashes(hashes, size) | 1
        return np.pad(
            ngrams * (doc_indices[: len(ngrams)] == doc_indices[size - 1 :]),
            (0, len(hashes) - len(ngrams)),
        )

    seeds = hash_ngrams_within_doc(passages.seed_words)
    sampled = find_window_minimizers(seeds, reach + 1)
    # Periodic text has a tied minimizer in every period. A few suffixes suffice to cover a run with identical context.
    context_hashes = np.pad(
        hash_ngrams_within_doc(passages.min_words + reach), (reach, 0)
    )[sampled]
    is_repeat = np.pad(~is_run_start(context_hashes) & (context_hashes > 0), 1)
    sampled = sampled[
        ~(is_repeat[:-2] & is_repeat[1:-1] & is_repeat[2:])
        | is_run_start(sampled // reach)
    ]
    return [
        seeds[sampled].view(np.int64),
        doc_ids.to_numpy()[doc_indices[sampled]],
        sampled - words.bounds[doc_indices[sampled]],
    ]


def _hash_seed_context(
    passages: PassageConfig, doc_ids: pa.Array, texts: pa.Array, suffixes: pa.ListArray
) -> list:
    """Compute 32-bit hashes of the words on both sides of each seed, ordered outward and zero-padded past the text."""
    words = Words.of(texts.to_pylist())
    word_hashes = np.maximum(words.hashes().astype(np.uint32), 1)
    doc_indices = offsets_to_parent_indices(
        lengths_to_offsets(suffixes.value_lengths().to_numpy())
    )
    seeds, buckets, positions = suffixes.flatten().flatten()
    doc_start = words.bounds[doc_indices, None]
    doc_end = words.bounds[doc_indices + 1, None]

    def gather_context(offsets: np.ndarray) -> pa.Array:
        indices = doc_start + positions.to_numpy()[:, None] + offsets
        return matrix_to_binary(
            word_hashes.take(indices, mode="clip")
            * ((indices >= doc_start) & (indices < doc_end))
        )

    steps = np.arange(passages.reach)
    return [
        seeds,
        buckets,
        gather_context(passages.seed_words + steps),
        gather_context(-1 - steps),
        doc_ids.take(doc_indices),
        positions,
    ]


def _common_prefix_lengths(groups: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return each sorted row's longest common prefix (LCP) length with the previous row, or -1 at a group start."""
    matches = (contexts == np.roll(contexts, 1, axis=0)) & (contexts > 0)
    return np.where(
        is_run_start(groups), -1, np.logical_and.accumulate(matches, axis=1).sum(axis=1)
    )


def _flag_repeated_passages(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray, corpus_order: np.ndarray
) -> np.ndarray:
    """Flag, by suffix and n, whether the passage starting n words left of the seed also occurs at an earlier suffix.

    The LCP of two suffixes is the minimum LCP of the adjacent pairs between them. Right LCPs come from the
    input order, and left LCPs from a second sort.
    """
    num_suffixes, reach = left.shape
    left_order = np.lexsort([left.view(f"S{left[0].nbytes}").ravel(), groups])
    right_lcp = _common_prefix_lengths(groups, right)
    left_lcp = _common_prefix_lengths(groups[left_order], left[left_order])
    left_rank = np.argsort(left_order)
    is_duplicate = np.ones((num_suffixes, reach + 1), bool)
    for left_offset in range(reach + 1):
        class_ids = (
            np.cumsum(right_lcp < reach - left_offset) * num_suffixes
            + np.cumsum(left_lcp < left_offset)[left_rank]
        )
        is_duplicate[
            corpus_order[np.unique(class_ids[corpus_order], return_index=True)[1]],
            left_offset,
        ] = False
    return is_duplicate


def _passage_hashes(
    seeds: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Hash the passage starting n words left of the seed, by suffix and n. Out-of-bounds passages hash to 0."""
    hashes = seeds.view(np.uint64)[:, None]
    in_bounds = True
    for context, salts, direction in zip(
        [left, right], deterministic_randoms(2 * left.shape[1]).reshape(2, -1), [1, -1]
    ):
        hashes = (
            hashes
            + np.pad(np.cumsum(mix64(context + salts), axis=1), [(0, 0), (1, 0)])[
                :, ::direction
            ]
        )
        in_bounds = (
            in_bounds
            & np.pad(context > 0, [(0, 0), (1, 0)], constant_values=True)[
                :, ::direction
            ]
        )
    return ((hashes | 1) * in_bounds).view(np.int64)


def _extend_matches(passages: PassageConfig, *columns: pa.Array) -> list:
    """Return the duplicate word spans in one slice of the suffix array, with ``passage`` set to 0.

    If a seed's suffixes continue in another slice, a passage first seen here may still have an earlier copy
    there. These candidates are also returned, with their hash in ``passage``.
    """
    seeds, buckets, doc_ids, positions = (
        columns[index].to_numpy() for index in (0, 1, 4, 5)
    )
    right = binary_to_matrix(columns[2], np.uint32)
    left = binary_to_matrix(columns[3], np.uint32)
    groups = np.cumsum(is_run_start(seeds) | is_run_start(buckets))
    is_duplicate = _flag_repeated_passages(
        groups, left, right, np.lexsort([positions, doc_ids])
    )

    matched = np.flatnonzero(is_duplicate.any(axis=1))
    starts = (
        positions[matched] - passages.reach + is_duplicate[matched, ::-1].argmax(axis=1)
    )
    ends = (
        positions[matched] + passages.min_words - is_duplicate[matched].argmax(axis=1)
    )
    duplicates = [doc_ids[matched], starts, ends, np.zeros(len(matched), np.int64)]

    split_rows = np.flatnonzero(
        (buckets > 0) | (groups == groups[0]) | (groups == groups[-1])
    )
    hashes = (
        _passage_hashes(seeds[split_rows], left[split_rows], right[split_rows])
        * ~is_duplicate[split_rows]
    )
    rows, left_offsets = np.nonzero(hashes)
    starts = positions[split_rows[rows]] - left_offsets
    candidates = [
        doc_ids[split_rows[rows]],
        starts,
        starts + passages.min_words,
        hashes[rows, left_offsets],
    ]
    return [np.concatenate(column) for column in zip(duplicates, candidates)]


def _build_suffix_array(texts: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the sampled suffixes whose seed occurs more than once, sorted within each partition."""
    sampled = stage(
        map_slices(
            texts,
            "seed long, doc_id long, position int",
            partial(_sample_suffixes, passages),
        )
    )
    repeated_seeds = inner_lookup_join(
        sampled,
        stage_and_measure(sampled.groupBy("seed").count().filter("count > 1")),
        ["seed"],
    )
    num_buckets = F.ceil(F.col("count") / passages.piece_rows)
    bucket = (
        F.when(
            num_buckets > 1, 1 + F.pmod(F.xxhash64("doc_id", "position"), num_buckets)
        )
        .otherwise(0)
        .alias("piece")
    )
    suffixes_by_doc = repeated_seeds.groupBy("doc_id").agg(
        F.collect_list(F.struct("seed", bucket, "position")).alias("suffixes")
    )
    suffixes = map_slices(
        inner_lookup_join(texts, stage_and_measure(suffixes_by_doc), ["doc_id"]).select(
            "doc_id", "text", "suffixes"
        ),
        "seed long, piece long, right binary, left binary, doc_id long, position int",
        partial(_hash_seed_context, passages),
    )
    return suffixes.repartition("seed", "piece").sortWithinPartitions(
        "seed", "piece", "right"
    )


def _find_repeated_spans(texts: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return each document's ``spans`` of word indices that duplicate an earlier passage. Spans may overlap.

    A candidate that could not be resolved within its slice is a duplicate unless it is the first occurrence globally.
    """
    schema = "doc_id long, start int, end int, passage long"
    matches = stage(
        map_slices(
            _build_suffix_array(texts, passages),
            schema,
            partial(_extend_matches, passages),
        )
    )
    first_occurrences = (
        matches.filter("passage <> 0")
        .groupBy("passage")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
    )
    candidates = matches.selectExpr(
        "doc_id", "start", "end", "false AS is_first"
    ).union(
        first_occurrences.selectExpr(
            "first.doc_id", "first.start", f"first.start + {passages.min_words}", "true"
        )
    )
    duplicates = (
        candidates.groupBy("doc_id", "start", "end")
        .agg(F.max("is_first").alias("stays"))
        .filter("NOT stays")
    )
    return duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def remove_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove from the full ``text`` every run of ``min_words`` words seen earlier in the same or another document.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by ``doc_id``, then by
    offset, so the first copy is kept unless a later one overlaps it. Adds ``spans``, the ranges removed from
    the original text, and ``n_removed``, the number of characters removed.

    Null or empty texts and rows with a null id are unchanged. Rows that share an id are deduplicated, keeping
    the greatest text. Empty input gives empty output. Other columns pass through unless their name collides
    with an added column.
    """
    docs = deduplicate_by_doc_id(docs)
    return remove_spans(
        join_by_doc_id(
            docs,
            stage_and_measure(
                _find_repeated_spans(select_texts_with_id(docs), passages)
            ),
        ),
        WORD_PATTERN,
    )
