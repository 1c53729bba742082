"""Test token files: lossless round trips, random access by document id, and corruption detection."""

import io
import struct
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from claimflow.llm import queries
from claimflow.llm.seekable import CorruptFileError, ShardReader, ShardWriter
from claimflow.llm.tables import tokenizer_path
from claimflow.llm.token_files import (
    WordEncoder,
    read_documents_by_id,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_edge_case_documents,
)
from tests.support import create_df, read_records, rows


@pytest.fixture
def encoder():
    return WordEncoder(tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))


def serialize_shard(*id_lists: list[int]) -> bytes:
    stream = io.BytesIO()
    writer = ShardWriter(stream, id_bytes=4)
    for doc_id, ids in enumerate(id_lists):
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return stream.getvalue()


def test_per_word_encoding_matches_library(encoder, library):
    random = Random(0)
    fragments = [*"aAΣİ 1.'\n\x0b\x1c\x85\xa0́ ", "'s", "e", "<|endoftext|>", "😀"]
    all_letters_text = " ".join(
        f"A{chr(code_point)}."
        for code_point in range(0x3200)
        if chr(code_point).isalpha()
    )
    for text in [
        all_letters_text,
        *("".join(random.choices([*fragments, *"  ,É"], k=30)) for _ in range(2000)),
    ]:
        assert encoder.encode(text.encode()).tolist() == library.encode(text).ids


def test_standard_zstd_decompressor_returns_only_token_ids():
    stream = zstandard.ZstdDecompressor().stream_reader(
        serialize_shard([7, 70_000], [9]), read_across_frames=True
    )
    assert stream.readall() == struct.pack("<3I", 7, 70_000, 9)


def test_detects_corruption_and_reads_intact_frames():
    # Deliberately corrupt one token id in the second document, then truncate the file.
    content = serialize_shard([5, 6], [0x1234567], [8]).replace(
        struct.pack("<I", 0x1234567), struct.pack("<I", 3)
    )
    reader = ShardReader(pa.BufferReader(content))
    assert reader.read(0).tolist() == [5, 6] and reader.read(2).tolist() == [8]
    with pytest.raises(CorruptFileError, match="checksum"):
        reader.read(1)
    for truncated in [content[:-1], content[1:], b""]:
        with pytest.raises(CorruptFileError):
            ShardReader(pa.BufferReader(truncated))


def test_documents_round_trip_in_order_by_full_scan_and_id_lookup(
    spark, tmp_path, encoder, library
):
    random = Random(1)
    path = str(tmp_path / "my tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 300_000,
        *(" ".join(generate_words(random, 40)) for _ in range(100)),
    ]
    manifest = write_token_files(
        documents(spark, texts), path, encoder, end_id=1, shard_tokens=2000
    )
    (tmp_path / "my tokens" / "shards" / "left-by-a-lost-executor.zst").write_bytes(
        b"half"
    )

    ids = [[*library.encode(text or "").ids, 1] for text in texts]
    expected = list(
        zip(range(len(ids)), accumulate(map(len, ids), initial=0), map(len, ids), ids)
    )
    assert manifest.count() > 4 and rows(read_token_files(spark, path)) == expected
    requested_ids_df = create_df(
        spark, "doc_id int", [(77,), (0,), (77,), (None,), (-4,), (5000,), (30,)]
    )
    assert rows(read_documents_by_id(requested_ids_df, path)) == [
        expected[0],
        expected[30],
        expected[77],
    ]


def test_handles_edge_case_and_empty_tables(spark, tmp_path, encoder):
    docs = make_edge_case_documents(spark, "two words", "file", "start")
    write_token_files(docs, str(tmp_path / "odd"), encoder, end_id=70_000)
    result = rows(
        read_token_files(spark, str(tmp_path / "odd")),
        "doc_id",
        "start",
        "element_at(token_ids, -1)",
    )
    assert result == [(1, 0, 70_000), (2, 3, 70_000), (3, 6, 70_000)]
    write_token_files(docs.limit(0), str(tmp_path / "none"), encoder, end_id=1)
    assert rows(read_token_files(spark, str(tmp_path / "none"))) == []


def test_query_returns_offsets_and_checksums(spark, samples, library):
    expected, offset = [], 0
    for doc in sorted(
        read_records(samples / "sf0.001", "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*library.encode(doc["text"]).ids, 1]
        expected.append(
            (
                doc["doc_id"],
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert (
        rows(queries.token_file_round_trip(spark, str(samples / "sf0.001"))) == expected
    )
