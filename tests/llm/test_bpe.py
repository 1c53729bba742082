"""Test BPE against the tokenizers library and a brute-force merge implementation."""

import hashlib
import struct
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimflow.llm import bpe, queries
from claimflow.llm.merge_trees import MergeTable, merge_pairs_batch, merge_pairs
from claimflow.llm.tables import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_documents
from tests.support import create_df, read_records, rows


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec.load(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def test_merges_leftmost_lowest_rank_pair_first():
    random = Random(0)
    for _ in range(300):
        pairs = random.sample([(a, b) for a in range(5) for b in range(5)], 12)
        merged_ids = [random.randrange(5) for _ in pairs]
        ranks = [
            {b: rank for rank, (a, b) in enumerate(pairs) if a == token}
            for token in range(5)
        ]
        ids = random.choices(range(3), k=random.randrange(30))
        expected = list(ids)
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(pairwise(expected))
            if pair in pairs
        ]:
            rank, pos = min(candidates)
            expected[pos : pos + 2] = [merged_ids[rank]]
        assert merge_pairs(ids, ranks, merged_ids) == expected

        pieces = [
            ids,
            *(random.choices(range(3), k=length) for length in (1, 2, 31, 0, 16, 31)),
            ids,
        ]
        lengths = np.array(list(map(len, pieces)))
        table = MergeTable(ranks, merged_ids)
        batch_result = merge_pairs_batch(
            np.concatenate(pieces), lengths, table
        ).to_pylist()
        assert batch_result == [
            merge_pairs(piece, ranks, merged_ids) for piece in pieces
        ]


def test_batch_and_single_encoding_match_library_across_piece_lengths(codec, library):
    random = Random(2)
    words = [
        "".join(random.choices("aaeeinsté汉", k=length))
        for length in range(1, 300)
        for _ in range(12)
    ]
    random.shuffle(words)
    texts = [
        "",
        *(" ".join(words[offset::7]) + "<|endoftext|>" for offset in range(7)),
        "",
    ]
    expected = [library.encode(text).ids for text in texts]
    assert codec.encode_all([text.encode() for text in texts]).to_pylist() == expected
    assert codec.encode(texts[1].encode()).tolist() == expected[1]
    assert codec.encode_all([b"", b""]).to_pylist() == [[], []]


def test_edge_case_and_long_texts_match_library_and_round_trip(spark, codec, library):
    random = Random(1)
    fragments = [
        *"ab 1.\n\t'",
        "  ",
        "'s",
        "'LL",
        "é",
        "汉",
        "😀",
        "\x1c",
        "\x85",
        " ",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 60_001,
        " " * 9000 + "x",
        "word " * 200_000,
        "<|endoftext|><|endoftext|",
    ]
    texts += ["".join(random.choices(fragments, k=40)) for _ in range(300)]
    result = rows(
        bpe.decode(bpe.encode(documents(spark, texts), codec), codec),
        "doc_id",
        "token_ids",
        "decoded",
    )
    assert result == [
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(texts)
    ]


def test_pre_tokenization_matches_library_across_unicode_planes(codec, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 53),
    ]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    assert [piece.span() for piece in codec.piece.finditer(text)] == expected


def test_decoding_invalid_ids_matches_library(spark, codec, library):
    truncated_emoji_ids = library.encode("a😀").ids[:2]
    token_ids_df = create_df(
        spark,
        "n int, token_ids array<int>",
        enumerate([truncated_emoji_ids, [64, 99999, None, -1, 65], None]),
    )
    assert rows(bpe.decode(token_ids_df, codec), "n", "decoded") == [
        (0, library.decode(truncated_emoji_ids)),
        (1, "ab"),
        (2, ""),
    ]


def test_handles_edge_case_and_empty_tables(spark, codec):
    docs = make_edge_case_documents(spark, "two words", "n_tokens", "decoded")
    result = bpe.decode(bpe.encode(docs, codec), codec)
    assert (
        rows(result, "n_tokens", "decoded", "`a.b`")
        == [(0, "", "mine")] * 2 + [(2, "two words", "mine")] * 4
    )
    assert bpe.encode(docs.limit(0), codec).count() == 0


def test_full_cache_stays_bounded_and_returns_correct_values():
    cache = bpe.PieceCache(str.encode, capacity=10, longest=3)
    assert (
        all(cache[str(i)] == str(i).encode() for i in range(2000)) and len(cache) <= 10
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.load(tokenizer_path("word_bpe_49k.json"))


def test_query_returns_digests_of_ids_and_text(spark, samples, library):
    expected = []
    for doc in read_records(samples / "sf0.001", "documents"):
        ids = library.encode(doc["text"]).ids
        payloads = [struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()]
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows(queries.bpe_round_trip(spark, str(samples / "sf0.001"))) == sorted(
        expected
    )
