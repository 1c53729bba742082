"""Text deduplication using content-defined chunking.

Chunk boundaries are placed at the sliding-window minima of a gear rolling hash. They depend only on nearby
bytes, so a passage is chunked the same way at any offset and an insertion changes only the surrounding chunks.
Using minima instead of a bitmask test bounds the chunk size without depending on the previous boundary.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    find_window_minimizers,
)
from claimflow.llm.frames import (
    join_by_doc_id,
    select_texts_with_id,
    map_slices,
    deduplicate_by_doc_id,
)
from claimflow.llm.spans import SPANS_TYPE, remove_spans
from claimflow.llm.words import NOT_SPACE, deterministic_randoms, hash_ranges
from claimflow.operators.joins import stage_and_measure

GEAR_TABLE = deterministic_randoms(256).astype(np.uint32)
GEAR_SHIFT = 2
GEAR_WINDOW_BYTES = 32 // GEAR_SHIFT

CHUNK_SCHEMA = "doc_id long, start int, length int, digest long"


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``hash = (hash << GEAR_SHIFT) + GEAR_TABLE[byte]`` at each byte.

    Each hash depends only on the last ``GEAR_WINDOW_BYTES`` bytes.
    """
    hashes, width = GEAR_TABLE.take(data), 1
    while width < GEAR_WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << GEAR_SHIFT * width
        width *= 2
    return hashes


def _find_chunk_boundaries(
    data: bytes, padding_positions: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Return chunk end offsets: after whitespace if the window has any, and never inside a UTF-8 character."""
    byte_values = np.frombuffer(data, np.uint8)
    penalty = np.frombuffer(data.translate(NOT_SPACE), np.uint8) + 2 * (
        np.roll(byte_values, -1) >> 6 == 2
    ).view(np.uint8)
    ranks = compute_gear_hashes(byte_values) >> 2 | penalty.astype(np.uint32) << 30 | 1
    ranks[padding_positions] = 0
    minimizers = find_window_minimizers(ranks, window_bytes)
    # Periodic text produces a tie at every period, so keep only one boundary per window in such a run.
    is_first = is_run_start(ranks[minimizers]) | is_run_start(
        np.searchsorted(padding_positions, minimizers)
    )
    offsets_in_run = minimizers - minimizers[is_first][np.cumsum(is_first) - 1]
    return minimizers[is_first | is_run_start(offsets_in_run // window_bytes)] + 1


def chunk_texts(texts: Sequence[bytes], window_bytes: int) -> tuple[np.ndarray, ...]:
    """Split texts into chunks and return each chunk's text index, start and length in code points, and 64-bit digest."""
    data = bytes(GEAR_WINDOW_BYTES).join([b"", *texts, b""])
    padding_starts = lengths_to_offsets(
        [len(text) + GEAR_WINDOW_BYTES for text in texts]
    )
    text_starts = padding_starts[:-1] + GEAR_WINDOW_BYTES
    text_ends = padding_starts[1:]
    boundaries = _find_chunk_boundaries(
        data,
        concat_ranges(padding_starts, np.full_like(padding_starts, GEAR_WINDOW_BYTES)),
        window_bytes,
    )
    offsets = np.sort(
        np.concatenate([text_starts, boundaries, text_ends]), kind="stable"
    )
    starts, ends = offsets[:-1], offsets[1:]
    text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    is_text = (starts < ends) & (starts < text_ends[text_indices])
    text_indices, starts, ends = text_indices[is_text], starts[is_text], ends[is_text]

    continuation_positions = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
    text_char_starts, char_starts, char_ends = (
        pos - np.searchsorted(continuation_positions, pos)
        for pos in (text_starts, starts, ends)
    )
    return (
        text_indices,
        char_starts - text_char_starts[text_indices],
        char_ends - char_starts,
        hash_ranges(data, starts, ends).view(np.int64),
    )


def _build_chunk_rows(window_bytes: int, doc_ids: pa.Array, texts: pa.Array) -> list:
    """Build the chunk rows, plus a zero-length sentinel at the end of each text that is unique to its document."""
    ids = doc_ids.to_numpy()
    text_lengths = pc.utf8_length(texts.cast(pa.string())).to_numpy()
    text_indices, starts, lengths, digests = chunk_texts(
        texts.to_pylist(), window_bytes
    )
    columns = zip(
        [ids[text_indices], starts, lengths, digests],
        [ids, text_lengths, np.zeros_like(ids), ids],
    )
    return [np.concatenate(column) for column in columns]


def _find_duplicate_spans(
    texts: DataFrame, window_bytes: int, min_chars: int
) -> DataFrame:
    """Find each document's duplicate spans: gaps of at least ``min_chars`` between its first-occurrence chunks.

    Finding first occurrences needs only aggregations, which avoids skew: partial aggregation reduces even
    the most frequent chunk to one row per task.
    """
    chunks = map_slices(texts, CHUNK_SCHEMA, partial(_build_chunk_rows, window_bytes))
    first_occurrences = chunks.groupBy("digest", "length").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    chunks_by_doc = first_occurrences.groupBy("first.doc_id").agg(
        F.expr(
            "sort_array(collect_list(shiftleft(bigint(first.start), 32) + first.start + length))"
        ).alias("own")
    )
    gaps_sql = "transform(own, (chunk, i) -> struct(int(nvl(get(own, i - 1), 0) & 4294967295), int(shiftright(chunk, 32))))"
    spans = F.filter(
        F.expr(gaps_sql).cast(SPANS_TYPE),
        lambda gap: gap["end"] - gap["start"] >= min_chars,
    )
    return chunks_by_doc.select("doc_id", spans.alias("spans")).filter(
        "size(spans) > 0"
    )


def remove_repeated_chunks(
    docs: DataFrame, window_bytes: int = 64, min_chars: int = 100
) -> DataFrame:
    """Remove runs of previously seen chunks that span at least ``min_chars`` from the full ``text`` of each row.

    Occurrences are ordered by ``doc_id``, then by offset, and the first is always kept. Adds ``spans``, the
    removed ranges in the original text, and ``n_removed``. At most ``window_bytes`` at each end of a
    duplicate passage go undetected, plus ``GEAR_WINDOW_BYTES`` at its start. The defaults therefore detect
    any duplicate of 250 ASCII bytes while leaving short common phrases intact.

    Rows with null or empty text or a null id are unchanged. Rows are deduplicated by id, keeping the one
    whose text sorts last. Empty input gives empty output. Other columns pass through unless an output
    column of the same name replaces them.
    """
    docs = deduplicate_by_doc_id(docs)
    return remove_spans(
        join_by_doc_id(
            docs,
            stage_and_measure(
                _find_duplicate_spans(
                    select_texts_with_id(docs), window_bytes, min_chars
                )
            ),
        )
    )
