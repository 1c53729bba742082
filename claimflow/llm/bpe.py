"""Byte-level BPE encoding and decoding, using a segment tree to order the merges."""

import json
import re
from array import array
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.arrays import lengths_to_offsets, to_list_array
from claimflow.llm.frames import text_bytes, with_computed_columns
from claimflow.llm.merge_trees import MergeTable, merge_pairs_batch, merge_pairs
from claimflow.llm.pieces import piece_pattern

# Vectorized merge batches are sized to fit the CPU cache. Batches too small to justify the overhead use the scalar path.
_MAX_SLOTS_PER_BATCH = 1 << 16
_MIN_VECTORIZED_BATCH_SIZE = 32


class PieceCache(dict):
    """Lazily populated cache of packed token ids for short pieces of text.

    When full, it evicts the newer half of its entries, since frequent pieces tend to be seen first.
    """

    def __init__(
        self,
        encode_fn: Callable[[Hashable], bytes],
        capacity: int = 680_000,
        longest: int = 48,
    ):
        super().__init__()
        self._encode = encode_fn
        self._capacity = capacity
        self._longest = longest

    def __missing__(self, piece: str | bytes) -> bytes:
        ids = self._encode(piece)
        if len(self) >= self._capacity:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(piece) <= self._longest:
            self[piece] = ids
        return ids


def build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary file characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


@dataclass
class BytePairCodec:
    """A byte-level BPE tokenizer, defined by its vocabulary and merge rules."""

    token_bytes: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    special_ids: dict[str, int]
    piece: re.Pattern

    @classmethod
    def load(cls, path: str) -> "BytePairCodec":
        """Load a JSON tokenizer file. Raises ValueError if it needs features beyond plain byte-level BPE."""
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            [
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ],
        )
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ["single_word", "lstrip", "rstrip"]
        ]
        if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
            unsupported
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = model["vocab"]
        alphabet = build_byte_alphabet()
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        bytes_by_id = {
            vocab[token]: bytes(map(alphabet.get, token))
            for token in vocab.keys() - special_ids.keys()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        ranks, merged_ids = [{} for _ in token_bytes], []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            ranks[vocab[left]][vocab[right]] = rank
            merged_ids.append(vocab[left + right])
        byte_ids = [
            vocab[character] for character in sorted(alphabet, key=alphabet.get)
        ]
        return cls(
            token_bytes, byte_ids, ranks, merged_ids, special_ids, piece_pattern()
        )

    @property
    def vocabulary_size(self) -> int:
        """The highest token id plus one."""
        return len(self.token_bytes)

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_piece, capacity=340_000)

    @cached_property
    def _table(self) -> MergeTable:
        return MergeTable(self.ranks, self.merged_ids)

    @cached_property
    def _special(self) -> re.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.token_bytes, b""])

    def _pieces(self, text: bytes) -> list[str]:
        pieces = []
        for i, part in enumerate(self._special.split(text.decode())):
            pieces += [part] if i % 2 else self.piece.findall(part)
        return pieces

    def _encode_piece(self, piece: str) -> bytes:
        ids = (
            [self.special_ids[piece]]
            if piece in self.special_ids
            else [self.byte_ids[b] for b in piece.encode()]
        )
        return array("I", merge_pairs(ids, self.ranks, self.merged_ids)).tobytes()

    def _encode_group(self, pieces: pa.Array, is_special: bool) -> pa.ListArray:
        if is_special or len(pieces) < _MIN_VECTORIZED_BATCH_SIZE:
            return pa.array(
                [
                    np.frombuffer(self._encode_piece(piece), np.int32)
                    for piece in pieces.to_pylist()
                ]
            )
        joined = pc.binary_join(to_list_array(pieces, [0, len(pieces)]), "")[
            0
        ].as_buffer()
        ids = np.take(self.byte_ids, np.frombuffer(joined, np.uint8))
        return merge_pairs_batch(ids, pc.binary_length(pieces).to_numpy(), self._table)

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as token ids. Special token strings in the text are encoded as those tokens."""
        return np.frombuffer(
            b"".join(map(self._cache.__getitem__, self._pieces(text))), np.int32
        )

    def encode_all(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Batch version of ``encode``. Each distinct piece is encoded once, batched with pieces of similar length."""
        piece_lists = pa.array(
            map(self._pieces, texts), pa.list_(pa.string()), size=len(texts)
        )
        dict_array = piece_lists.flatten().dictionary_encode()
        distinct = dict_array.dictionary
        encoded = [pa.array([], pa.list_(pa.int32()))]
        is_special = pc.is_in(distinct, pa.array(self.special_ids, pa.string()))
        tree_heights = np.frexp(
            pc.if_else(is_special, 0, pc.binary_length(distinct)).to_numpy()
        )[1]
        for height in np.unique(tree_heights).tolist():
            bucket, batch_size = distinct.filter(tree_heights == height), max(
                _MAX_SLOTS_PER_BATCH >> height, 1
            )
            encoded += [
                self._encode_group(bucket[i : i + batch_size], height == 0)
                for i in range(0, len(bucket), batch_size)
            ]
        inverse_order = np.empty(len(tree_heights), np.int32)
        inverse_order[np.argsort(tree_heights, kind="stable")] = np.arange(
            len(tree_heights)
        )
        ids_by_piece = pa.concat_arrays(encoded).take(
            inverse_order[dict_array.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(piece_lists.offsets), ids_by_piece.flatten()
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where(
            (ids >= 0) & (ids < self.vocabulary_size), ids, self.vocabulary_size
        )
        tokens = to_list_array(
            self._spellings.take(lookup_ids),
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        return [
            joined.decode(errors="replace")
            for joined in pc.binary_join(tokens, b"").to_pylist()
        ]


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize the full ``text`` of each row and add ``token_ids`` and ``n_tokens``, without a shuffle.

    Null or empty text yields no ids, and long words are never split or truncated before merging. Rows are
    encoded independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through, including nulls, unless an output column of the same name replaces them.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_texts(texts: pa.Array) -> list:
        encoded = broadcast_codec.value.encode_all(texts.to_pylist())
        return [encoded, encoded.value_lengths()]

    return with_computed_columns(
        docs, "token_ids array<int>, n_tokens long", encode_texts, text_bytes()
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Rows and other columns are handled as in ``encode``.

    Special tokens are included in the output. A null list is treated as empty, null and unknown ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)
    return with_computed_columns(
        df,
        "decoded string",
        lambda ids: [broadcast_codec.value.decode(ids)],
        F.col("token_ids"),
    )
