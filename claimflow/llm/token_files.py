"""Store a tokenized corpus as seekable Zstandard files with random access to individual documents.

The output path contains ``shards``, files in the format described in ``seekable``, and ``manifest``, a Parquet
table with one row per shard. Each task attempt writes its own files, and only the attempt that Spark commits is
recorded in the manifest, so partial output from a lost executor is never visible to readers.
"""

import itertools
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from pathlib import Path
from typing import Protocol
from unicodedata import is_normalized
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm.arrays import lengths_to_offsets, to_list_array, is_run_start
from claimflow.llm.bpe import PieceCache, build_byte_alphabet
from claimflow.llm.frames import (
    select_texts_with_id,
    deduplicate_by_doc_id,
    prepare_session,
)
from claimflow.llm.seekable import ShardReader, ShardWriter
from claimflow.sources import files
from claimflow.sources.parallelism import get_shuffle_partitions

MANIFEST_SCHEMA = "file string, first_doc_id long, n_documents long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids array<int>"
TOKENS_PER_BATCH = 1 << 20


class Encoder(Protocol):
    """Interface for encoding text as token ids, implemented by ``LibraryEncoder`` and ``bpe.BytePairCodec``."""

    vocabulary_size: int

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids."""


class LibraryEncoder:
    """Encoder for any ``tokenizers`` library file, without added special tokens, truncation or padding."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids."""
        return np.array(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
            np.int32,
        )


class WordEncoder(LibraryEncoder):
    """A ``LibraryEncoder`` that yields the same ids several times faster for lowercasing byte-level tokenizers.

    The tokenizer must normalize to NFC, drop whitespace, and pre-tokenize each run of letters as one piece.
    Encodings can then be cached per word, and alphabetic words passed directly to the library's BPE model.
    """

    _SPELLING = {byte: character for character, byte in build_byte_alphabet().items()}

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(partial(self._encode_word, self._tokenizer.model.tokenize))

    def _encode_word(self, tokenize: Callable[[str], list], word: bytes) -> bytes:
        stem = word.rstrip(b"!#$%&)*,.:;?")
        letters = stem.decode()
        # Python lowercases these two capitals differently from the library, or produces non-letter characters.
        if (
            not letters.isalpha()
            or "Σ" in letters
            or "İ" in letters
            or not is_normalized("NFC", letters)
        ):
            return super().encode(word).tobytes()
        if (lowered := letters.lower().encode()) != word:
            return self._cache[lowered] + self._cache[word[len(stem) :]]
        byte_level_word = (
            letters
            if letters.isascii()
            else word.decode("latin-1").translate(self._SPELLING)
        )
        return array("I", [token.id for token in tokenize(byte_level_word)]).tobytes()

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids."""
        return np.frombuffer(
            b"".join(map(self._cache.__getitem__, text.split())), np.int32
        )


def _resolve_shard_folder(spark: SparkSession, path: str) -> str:
    """Return the shard directory as a URI that Arrow file systems can resolve on any executor."""
    return quote(files.qualify_path(spark, f"{path}/shards"), safe="/:@").replace(
        "s3a://", "s3://", 1
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Write the token ids of each full ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    Returns the manifest. The path must not already exist. A shard is closed once it reaches ``shard_tokens``
    tokens, but documents are never split, regardless of length. A null or empty text is written as just
    ``end_id``. Rows with a null id cannot be ordered and are dropped; rows that share an id are deduplicated,
    keeping the greatest text. Empty input gives an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    shards_uri = _resolve_shard_folder(spark, path)
    id_bytes = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, shards_dir = FileSystem.from_uri(shards_uri)
        rows = (
            (doc_id.as_py(), text.as_py())
            for batch in batches
            for doc_id, text in zip(*batch.columns)
        )
        for first_row in rows:
            file_name = f"{first_row[0]:020d}-{uuid4().hex}.zst"
            file_system.create_dir(shards_dir)
            with file_system.open_output_stream(
                f"{shards_dir}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                writer = ShardWriter(stream, id_bytes)
                for doc_id, text in itertools.chain([first_row], rows):
                    writer.add(
                        doc_id, np.append(broadcast_encoder.value.encode(text), end_id)
                    )
                    if writer.n_tokens >= shard_tokens:
                        break
                writer.finish()
            counts = {"n_documents": len(writer.doc_ids), "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist(
                [{"file": file_name, "first_doc_id": first_row[0], **counts}]
            )

    sorted_docs = (
        select_texts_with_id(deduplicate_by_doc_id(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard, adding ``start``, the total number of tokens in all preceding shards."""
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .withColumn("start", running_total - F.col("n_tokens"))
    )


def _read_shard(
    shards_uri: str, shard: dict, doc_ids: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    file_system, shards_dir = FileSystem.from_uri(shards_uri)
    with file_system.open_input_file(f"{shards_dir}/{shard['file']}") as file:
        reader = ShardReader(file)
        frames = (
            np.arange(len(reader.doc_ids))
            if doc_ids is None
            else np.flatnonzero(np.isin(reader.doc_ids, doc_ids))
        )
        batch_ids = np.cumsum(reader.n_tokens[frames]) // TOKENS_PER_BATCH
        for batch in np.split(frames, np.flatnonzero(is_run_start(batch_ids)))[1:]:
            token_ids, counts = (
                np.concatenate([reader.read(frame) for frame in batch]),
                reader.n_tokens[batch],
            )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[batch],
                    "start": shard["start"] + reader.starts[batch],
                    "n_tokens": counts,
                    "token_ids": to_list_array(
                        token_ids.astype(np.int32), lengths_to_offsets(counts)
                    ),
                }
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``.

    A corrupt frame or seek table fails the job with ``seekable.CorruptFileError``.
    """
    prepare_session(spark)
    shards_uri = _resolve_shard_folder(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shards_uri, shard)

    return (
        read_manifest(spark, path)
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_partition, DOCUMENT_SCHEMA)
    )


def read_documents_by_id(ids_df: DataFrame, path: str) -> DataFrame:
    """Like ``read_token_files``, but read only the frames for the ``doc_id`` values in ``ids_df``.

    Null and unknown ids produce no rows, and duplicate ids produce one. As with any file listing, the manifest
    is held in memory.
    """
    spark = ids_df.sparkSession
    prepare_session(spark)
    shards_uri = _resolve_shard_folder(spark, path)
    broadcast_manifest = spark.sparkContext.broadcast(
        read_manifest(spark, path).toArrow().sort_by("first_doc_id")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ids = broadcast_manifest.value["first_doc_id"].to_numpy()
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            shard_indices = np.searchsorted(first_ids, doc_ids, side="right") - 1
            for index in np.unique(shard_indices[shard_indices >= 0]):
                yield from _read_shard(
                    shards_uri,
                    broadcast_manifest.value.slice(index, 1).to_pylist()[0],
                    doc_ids[shard_indices == index],
                )

    distinct_ids = (
        ids_df.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
    )
    return (
        distinct_ids.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(read_partition, DOCUMENT_SCHEMA)
    )
