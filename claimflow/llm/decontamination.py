"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton and broadcast, so documents are scanned without a shuffle.
Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.frames import text_bytes, with_computed_columns
from claimflow.llm.spans import (
    SPANS_TYPE,
    as_pairs,
    word_spans_to_offsets,
    merge_spans,
    replaced,
    with_rewritten_text,
)
from claimflow.llm.suffix_automaton import SuffixAutomaton
from claimflow.llm.words import ALPHANUMERIC
from claimflow.sources.scratch import checkpoint

WORD_PATTERN = "[0-9A-Za-z\x80-\U0010ffff]+"
_OVERLAP_SCHEMA = (
    f"n_words long, word_spans {SPANS_TYPE}, n_hit long, item_ids array<string>"
)
_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds: an overlap counts once it reaches ``match_words`` words or ``item_coverage`` of the item.

    Each automaton is built from about ``automaton_bytes`` of item text and uses roughly 100 times that much
    memory per Python worker. Larger benchmarks are matched in multiple passes, with the same result.
    """

    match_words: int = 10
    item_coverage: float = 1.0
    automaton_bytes: int = 2 << 20

    def window(self, num_item_words: int) -> int:
        """Return the number of consecutive words required to match an item of the given length."""
        return max(
            1,
            min(
                self.match_words,
                math.ceil(round(self.item_coverage * num_item_words, 9)),
            ),
        )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _build_automaton(items: DataFrame, config: OverlapConfig) -> SuffixAutomaton:
    tokenized = ((item_id, _tokenize(bytes(text))) for item_id, text in items.collect())
    return SuffixAutomaton(
        (item_id, words, config.window(len(words))) for item_id, words in tokenized
    )


def _scan_for_overlap(
    automaton: Broadcast,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> list:
    """Scan the texts with one automaton and merge its matches with those from previous passes."""
    rows = []
    for text, spans, item_ids in zip(
        texts.to_pylist(), earlier_spans.to_pylist(), earlier_items.to_pylist()
    ):
        words = _tokenize(text)
        new_spans, new_item_ids = automaton.value.find(words)
        merged_spans = merge_spans(new_spans + as_pairs(spans))
        rows.append(
            (
                len(words),
                merged_spans,
                sum(end - start for start, end in merged_spans),
                sorted({*new_item_ids, *item_ids} - {None}),
            )
        )
    return list(zip(*rows))


def _scan_and_remove_overlap(
    automaton: Broadcast, column: pa.Array, *earlier: pa.Array
) -> list:
    overlap = _scan_for_overlap(automaton, column, *earlier)
    texts = column.cast(pa.string()).to_pylist()
    spans = [
        word_spans_to_offsets(text, word_spans, WORD_PATTERN)
        for text, word_spans in zip(texts, overlap[1])
    ]
    return [*overlap, spans, list(map(replaced, texts, spans))]


def _scan_inputs() -> list[Column]:
    return [text_bytes(), F.col("word_spans"), F.col("item_ids")]


def _prepare_final_pass(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, Broadcast]:
    """Run all passes but the last, and return the documents with their matches so far and the final automaton."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_bytes()
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_passes = math.ceil(total_bytes / config.automaton_bytes)

    def broadcast_automaton(pass_index: int) -> Broadcast:
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_index
        )
        return docs.sparkSession.sparkContext.broadcast(_build_automaton(shard, config))

    docs = docs.drop("word_spans", "item_ids")
    docs = docs.withColumns(
        {
            "word_spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for pass_index in range(1, num_passes):
        docs = checkpoint(
            with_computed_columns(
                docs,
                _OVERLAP_SCHEMA,
                partial(_scan_for_overlap, broadcast_automaton(pass_index)),
                *_scan_inputs(),
            )
        )
    return docs, broadcast_automaton(0)


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Annotate each document with the overlap between its full ``text`` and benchmark items (``item_id``, ``text``).

    Adds ``n_words``, ``word_spans`` (matches as word index ranges), ``n_hit`` (the number of matched words)
    and ``item_ids`` (matched item ids as sorted strings). Null or empty text on either side has no words
    and never matches. All items containing a matched window are listed, duplicate ids are listed once,
    and items with a null id match but are not listed.

    Rows are scanned independently and without truncation, so duplicates are preserved. An empty benchmark
    matches nothing, and empty input gives empty output. Other columns pass through unless an output column
    of the same name replaces them.
    """
    docs, automaton = _prepare_final_pass(docs, benchmark, config)
    return with_computed_columns(
        docs, _OVERLAP_SCHEMA, partial(_scan_for_overlap, automaton), *_scan_inputs()
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_hit_fraction: float = 0.5,
) -> DataFrame:
    """Remove the ``find_overlap`` matches from ``text`` and add their ranges in the original text as ``spans``.

    A document is dropped if more than ``max_hit_fraction`` of its words match. Documents with no matches,
    including those with null text, are unchanged.
    """
    docs, automaton = _prepare_final_pass(docs, benchmark, config)
    cleaned_docs = with_rewritten_text(
        docs,
        f"{_OVERLAP_SCHEMA}, spans {SPANS_TYPE}",
        partial(_scan_and_remove_overlap, automaton),
        *_scan_inputs(),
    )
    return cleaned_docs.filter(F.col("n_hit") <= max_hit_fraction * F.col("n_words"))
