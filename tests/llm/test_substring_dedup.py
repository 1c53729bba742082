"""Test chunk and passage deduplication against sequential in-memory reference implementations."""

import re
from random import Random

import numpy as np
import pytest

from claimflow.llm import queries
from claimflow.llm.chunk_dedup import (
    GEAR_TABLE,
    GEAR_SHIFT,
    chunk_texts,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from claimflow.llm.spans import merge_spans
from claimflow.llm.suffix_dedup import (
    WORD_PATTERN,
    PassageConfig,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_edge_case_documents,
    without,
)
from tests.support import NO_BROADCAST_CONF, read_records, rows, settings


def split_into_chunks(text: str) -> list[str]:
    _, starts, lengths, _ = chunk_texts([text.encode()], 64)
    return [text[start : start + length] for start, length in zip(starts, lengths)]


def find_duplicate_chunks(texts: list) -> list[list]:
    seen, result = set(), []
    for text in texts:
        spans, start = [], 0
        for chunk in split_into_chunks(text or ""):
            spans += [(start, start + len(chunk))] * (chunk in seen)
            seen.add(chunk)
            start += len(chunk)
        result.append(
            [(start, end) for start, end in merge_spans(spans) if end - start >= 100]
        )
    return result


def find_duplicate_passages(texts: list, window_size: int) -> list[list]:
    seen, result = set(), []
    for text in texts:
        matches, spans = list(re.finditer(WORD_PATTERN, text or "")), []
        words = [match[0] for match in matches]
        for pos in range(len(words) - window_size + 1):
            passage = " ".join(words[pos : pos + window_size])
            spans += [(pos, pos + window_size)] * (passage in seen)
            seen.add(passage)
        result.append(
            [
                (matches[start].start(), matches[end - 1].end())
                for start, end in merge_spans(spans)
            ]
        )
    return result


def assert_spans_removed(result_df, texts: list, expected_spans: list[list]) -> None:
    actual = rows(result_df, "doc_id", "spans", "text", "n_removed")
    assert [list(map(tuple, row[1])) for row in actual] == expected_spans and any(
        expected_spans
    )
    assert [row[2] for row in actual] == list(map(without, texts, expected_spans))
    assert [row[3] for row in actual] == [
        len(original or "") - len(row[2] or "") for original, row in zip(texts, actual)
    ]


@pytest.fixture(scope="module")
def patchwork() -> list:
    """Return texts with excerpts of one source (a third share a passage), plus periodic, long and edge-case texts."""
    random = Random(0)
    source = generate_words(random, 600, "abcdeé汉")
    texts = []
    for i in range(150):
        start = random.randrange(500)
        excerpt = source[start : start + random.randrange(100)] + source[100:170] * (
            i % 3 == 0
        )
        texts.append(
            " ".join(
                generate_words(random, random.randrange(40))
                + excerpt
                + generate_words(random, random.randrange(40))
            )
        )
    periodic = [
        "la " * 700,
        "x " + "la " * 300,
        "tick tock tuck\n" * 200 + "end",
        "=" * 3000,
    ]
    return [
        *texts,
        *periodic,
        " ".join(generate_words(random, 60_000) + source),
        texts[7],
        *EDGE_CASE_TEXTS,
    ]


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(Random(1).randbytes(300), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_are_bounded_lossless_and_stable_under_insertion(patchwork):
    for text in filter(
        None, [*patchwork, "".join(generate_words(Random(2), 500, "汉字语言文本"))]
    ):
        assert (
            "".join(split_into_chunks(text)) == text
            and max(len(chunk.encode()) for chunk in split_into_chunks(text)) <= 128
        )
    text = " ".join(generate_words(Random(3), 2000))
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(f"{text[:5000]}x{text[5000:]}"))
        )
        <= 4
    )


def test_chunk_dedup_matches_sequential_reference(spark, patchwork):
    with settings(spark, NO_BROADCAST_CONF):
        assert_spans_removed(
            remove_repeated_chunks(documents(spark, patchwork)),
            patchwork,
            find_duplicate_chunks(patchwork),
        )


def test_chunking_flags_only_second_occurrence_of_250_byte_passages():
    random = Random(4)
    for _ in range(200):
        passage = " ".join(generate_words(random, 70))[:250]
        first, second = find_duplicate_chunks(
            [
                passage.join(" ".join(generate_words(random, 30)) for _ in "ab")
                for _ in "ab"
            ]
        )
        assert not first and second


def test_passage_dedup_is_exact_when_seed_group_is_split(spark, patchwork):
    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"},
    ):
        result = remove_repeated_passages(
            documents(spark, patchwork), PassageConfig(piece_rows=16)
        )
        assert_spans_removed(result, patchwork, find_duplicate_passages(patchwork, 50))


def test_passage_dedup_is_exact_with_two_word_vocabulary_and_tied_suffixes(spark):
    random = Random(5)
    texts = [
        " ".join(random.choices("ab", [6, 1], k=random.randrange(90)))
        for _ in range(120)
    ]
    result = remove_repeated_passages(
        documents(spark, texts),
        PassageConfig(min_words=21, seed_words=9, piece_rows=200),
    )
    assert_spans_removed(result, texts, find_duplicate_passages(texts, 21))


@pytest.mark.parametrize("remove", [remove_repeated_chunks, remove_repeated_passages])
def test_handles_edge_case_and_empty_tables(spark, remove):
    text = " ".join(generate_words(Random(6), 80))
    docs = make_edge_case_documents(spark, text, "spans", "start")
    expected = [
        (1, text, "mine"),
        (2, "", "mine"),
        (3, None, "mine"),
        (None, text, "mine"),
    ]
    assert rows(remove(docs), "doc_id", "text", "_hash") == expected
    assert rows(remove(docs.limit(0))) == []


def test_queries_match_reference_on_full_table(spark, samples):
    data_dir = samples / "sf0.001"
    texts = [
        doc["text"]
        for doc in sorted(
            read_records(data_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    assert_spans_removed(
        queries.repeated_chunks(spark, str(data_dir)),
        texts,
        find_duplicate_chunks(texts),
    )
    assert_spans_removed(
        queries.repeated_passages(spark, str(data_dir)),
        texts,
        find_duplicate_passages(texts, 50),
    )
