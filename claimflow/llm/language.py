"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are stored with one bit per
language in each slot, so a bitwise AND of an n-gram's slots gives all languages whose filter contains it.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.arrays import (
    lengths_to_offsets,
    segment_sum,
    offsets_to_parent_indices,
)
from claimflow.llm.frames import map_slices, sanitized_text, with_computed_columns
from claimflow.llm.words import GOLDEN_RATIO_64, mix64
from claimflow.sources.scratch import stage

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 512
SLOT_BITS = 20
NUM_HASHES = 3


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on whitespace and return the distinct words, each occurrence's dictionary index, and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(word_lists.value_lengths().to_numpy()),
    )


def _hash_ngrams(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the n-gram hashes and their per-word offsets for each n from 2 to ``MAX_NGRAM_LENGTH``.

    N-grams are extracted from runs of lowercased letters and marks, padded with a space on each side.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM]+", " ")
    padded = pc.binary_join_element_wise(" ", letters, " ", "")
    word_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
        0
    ].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.uint64)
    is_letter = code_points != ord(" ")

    hashes = mix64(code_points)
    is_valid = is_letter[:-1] | is_letter[1:]
    grams = []
    for n in range(2, MAX_NGRAM_LENGTH + 1):
        hashes = mix64(hashes[:-1] * GOLDEN_RATIO_64 + code_points[n - 1 :])
        if n > 2:
            is_valid = is_valid[:-1] & is_letter[n - 2 : -1]
        starts = np.flatnonzero(is_valid)
        grams.append((hashes[starts], np.searchsorted(starts, word_offsets)))
    return grams


def _bloom_filter_slots(grams: np.ndarray) -> list[np.ndarray]:
    return [
        (grams.view(np.int64) >> SLOT_BITS * hash_index) & ((1 << SLOT_BITS) - 1)
        for hash_index in range(NUM_HASHES)
    ]


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Per-language Bloom filters, most common language first. Bit i of ``masks[j, slot]`` belongs to language 8j + i."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's n-grams found in each language's filter, corrected for false positives."""
        words, word_indices, text_offsets = _dictionary_encode_words(texts)
        grams = [
            (_bloom_filter_slots(hashes), offsets)
            for hashes, offsets in _hash_ngrams(words)
        ]
        ngram_counts = segment_sum(
            sum(np.diff(offsets) for _, offsets in grams)[word_indices], text_offsets
        )
        hits = []
        for mask_table in self.masks:
            word_hits = 0
            for slots, offsets in grams:
                language_bits = functools.reduce(
                    np.bitwise_and, map(mask_table.take, slots)
                )
                word_hits += segment_sum(
                    np.unpackbits(language_bits, bitorder="little").reshape(-1, 8),
                    offsets,
                )
            hits.append(segment_sum(word_hits.take(word_indices, axis=0), text_offsets))
        hit_rates = (
            np.hstack(hits)[:, : len(self.languages)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def _count_ngrams(languages: pa.Array, texts: pa.Array) -> list:
    tables = []
    for language in languages.unique():
        words, word_indices, _ = _dictionary_encode_words(
            texts.filter(pc.equal(languages, language))
        )
        word_counts = np.bincount(word_indices, minlength=len(words))
        for hashes, offsets in _hash_ngrams(words):
            grams = pa.array(hashes.view(np.int64)).dictionary_encode()
            counts = np.bincount(
                grams.indices.to_numpy(),
                word_counts[offsets_to_parent_indices(offsets)],
            ).astype(np.int64)
            tables.append(
                [pa.repeat(language, len(counts)), grams.dictionary, pa.array(counts)]
            )
    return [pa.concat_arrays(column) for column in zip(*tables)]


def _build_bloom_filter(grams: pa.Table) -> pa.Table:
    bits = np.zeros(1 << SLOT_BITS, bool)
    bits[np.concatenate(_bloom_filter_slots(grams["gram"].to_numpy()))] = True
    return pa.table({"lang": grams["lang"][:1], "bits": [np.packbits(bits).tobytes()]})


def train_language_filters(
    labeled_docs: DataFrame, min_frequency: float = 1e-5, min_ratio: float = 0.25
) -> LanguageBloomFilters:
    """Train on the full ``text`` of every row with a ``lang`` and at least one letter. Duplicate rows each count.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_frequency``, which bounds the n-gram count, and at least ``min_ratio`` times its frequency in any
    other language, which excludes quotations and mislabeled text. Raises ValueError if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    texts = labeled_docs.select(
        F.col("lang").cast("string").alias("lang"), sanitized_text()
    ).dropna()
    partial_counts = map_slices(
        texts, "lang string, gram long, count long", _count_ngrams
    )
    counts = stage(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = dict(counts.groupBy("lang").sum("count").take(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")

    filters = {}
    if totals:
        language_total = F.create_map(
            *(F.lit(value) for entry in totals.items() for value in entry)
        )[F.col("lang")]
        frequent_grams = counts.withColumn(
            "frequency", F.col("count") / language_total
        ).filter(F.col("frequency") >= min_frequency)
        ratio = F.col("frequency") / F.max("frequency").over(Window.partitionBy("gram"))
        characteristic_grams = (
            frequent_grams.withColumn("ratio", ratio)
            .filter(F.col("ratio") >= min_ratio)
            .select("lang", "gram")
        )
        filters = dict(
            characteristic_grams.groupBy("lang")
            .applyInArrow(_build_bloom_filter, "lang string, bits binary")
            .collect()
        )

    languages = sorted(filters, key=lambda language: (-totals[language], language))
    masks = np.zeros(((len(languages) + 7) // 8, 1 << SLOT_BITS), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for i, language in enumerate(languages):
        bits = np.unpackbits(np.frombuffer(filters[language], np.uint8))
        masks[i // 8] |= bits << i % 8
        false_positive_rates[i] = bits.mean() ** NUM_HASHES
    return LanguageBloomFilters(languages, masks, false_positive_rates)


def detect_language(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Add ``lang_pred``, the language matching the most n-grams in ``text``, and ``score``, the fraction matched.

    Text that is null, empty or has no letters gets ``und`` and a score of 0, as does every row if no
    languages were trained. Ties are broken by most training text, then by language name. Rows are scored
    independently and without truncation, so duplicates are preserved and empty input gives empty output.
    Other columns are ignored and pass through unless an output column of the same name replaces them.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pa.Array) -> list:
        if not broadcast_filters.value.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        scores = broadcast_filters.value.shares(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(broadcast_filters.value.languages).take(
            scores.argmax(axis=1)
        )
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores.max(axis=1), 0.0),
        ]

    return with_computed_columns(
        docs, "lang_pred string, score double", predict, sanitized_text()
    )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageBloomFilters, min_score: float = 0.3
) -> DataFrame:
    """Run ``detect_language`` and keep rows that match a trained language with a score of at least ``min_score``.

    If no languages were trained, there is no score to filter on, so every row whose text has a letter is kept.
    """
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= min_score
    )
    return detect_language(docs, filters).filter(
        is_known_language if filters.languages else F.col("text").rlike(r"\pL")
    )
