"""Tests that compare the array routines against naive reference implementations."""

import re
from random import Random

import numpy as np
import pytest

from claimflow.llm.arrays import lengths_to_offsets, segment_sum, find_window_minimizers
from claimflow.llm.frames import (
    ARROW_BATCH_BYTES_CONF,
    SLICE_BYTES,
    bounded_sample,
    prepare_session,
)
from claimflow.llm.words import Words, ngram_hashes
from tests.support import rows


@pytest.mark.parametrize("width", [1, 2, 5, 26])
def test_minimizers_are_minima_of_windows_without_zeros(width):
    rng = np.random.default_rng(width)
    for size in [0, 1, width, 400]:
        values = rng.integers(0, 60, size).astype(np.uint32)
        windows = [range(start, start + width) for start in range(size - width + 1)]
        expected = {
            index
            for window in windows
            for index in window
            if values[index] == values[window].min() > 0
        }
        assert find_window_minimizers(values, width).tolist() == sorted(expected)


def test_segment_sum_is_zero_for_empty_segments():
    assert segment_sum(
        np.array([1, 2, 4]), lengths_to_offsets([0, 2, 0, 1, 0])
    ).tolist() == [0, 3, 0, 4, 0]
    assert segment_sum(np.zeros(0), lengths_to_offsets([0])).tolist() == [0]


def test_word_and_ngram_hashes_are_consistent_and_collision_free():
    rng = Random(1)
    texts = [
        bytes(rng.choices(b"aaaaaab\x00 \n", k=rng.choice([0, 1, 900])))
        for _ in range(60)
    ]
    expected = [re.findall(rb"[^ \n]+", text) for text in texts]
    words = Words.of(texts)
    flat_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    for size in [1, 2, 3, 7]:
        ngrams = list(zip(*(flat_words[offset:] for offset in range(size))))
        hashes = ngram_hashes(words.hashes(), size).tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), 40, "id"))
        for num_partitions in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 40


def test_prepare_session_limits_arrow_batch_size_unless_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(ARROW_BATCH_BYTES_CONF, "99")
    prepare_session(default_session)
    prepare_session(tuned_session)
    assert (
        int(default_session.conf.get(ARROW_BATCH_BYTES_CONF)) <= 2 * SLICE_BYTES
        and tuned_session.conf.get(ARROW_BATCH_BYTES_CONF) == "99"
    )
