"""Read and write token id shards in the Zstandard seekable format, with one frame per document.

    frame ...    a document's token ids, as little-endian unsigned integers of 2 or 4 bytes
    index        a skippable frame: the token id width in one byte, then each doc_id in 8 bytes, ascending
    seek table   a skippable frame: compressed size, decompressed size and checksum of every frame, then a footer

Decoders ignore skippable frames, so any Zstandard tool can decompress a shard to the raw stream of token ids.
"""

import struct
from array import array

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and the checksum flag of the Zstandard frame and seekable formats.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class ShardWriter:
    """Writes documents to a stream, holding 20 bytes of metadata in memory for each. Expects ascending doc_ids."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int = 3):
        self.doc_ids = array("q")
        self.n_tokens = 0
        self._stream, self._id_bytes = stream, id_bytes
        self._entries = bytearray()
        self._compressor = zstandard.ZstdCompressor(level)

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Write one document as an independently compressed frame."""
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the index and the seek table."""
        index = bytes([self._id_bytes]) + np.array(self.doc_ids, "<i8").tobytes()
        self._write_frame(_build_skippable_frame(_INDEX_MAGIC, index), b"")
        footer = _FOOTER.pack(len(self.doc_ids) + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )


class ShardReader:
    """Loads the seek table and index on construction, then reads document frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._stored_sizes, decompressed_sizes, self._checksums = self._seek_table().T
        self._offsets = np.cumsum(self._stored_sizes) - self._stored_sizes
        index = self._frame(-1)[_SKIPPABLE_HEADER.size :]
        self._id_bytes = index[0]
        self.doc_ids = np.frombuffer(index[1:], "<i8")
        self.n_tokens = decompressed_sizes[:-1] // self._id_bytes
        self.starts = np.cumsum(self.n_tokens) - self.n_tokens

    def _seek_table(self) -> np.ndarray:
        end = self._file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(self._file.read_at(_FOOTER.size, end))
            if end > 0
            else (0, 0, 0)
        )
        start = end - n_frames * _ENTRY.size
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or start < 0:
            raise CorruptFileError("The file doesn't end in a seek table")
        entries = (
            np.frombuffer(self._file.read_at(end - start, start), "<u4")
            .reshape(n_frames, 3)
            .astype(np.int64)
        )
        if entries[:, 0].sum() != start - _SKIPPABLE_HEADER.size:
            raise CorruptFileError("The seek table doesn't match the size of the file")
        return entries

    def _frame(self, frame_index: int) -> bytes:
        return self._file.read_at(
            int(self._stored_sizes[frame_index]), int(self._offsets[frame_index])
        )

    def read(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at the given index in ``doc_ids``."""
        try:
            content = self._decompressor.decompress(self._frame(doc_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"The frame of document {self.doc_ids[doc_index]} can't be decompressed"
            ) from error
        if _checksum(content) != self._checksums[doc_index]:
            raise CorruptFileError(
                f"The frame of document {self.doc_ids[doc_index]} doesn't match its checksum"
            )
        return np.frombuffer(content, f"<u{self._id_bytes}")
