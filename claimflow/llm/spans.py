"""Utilities for merging, replacing and removing text spans."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.frames import (
    Kernel,
    temp_column_name,
    sanitized_text,
    with_computed_columns,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"
Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def as_pairs(spans: Iterable[Mapping] | None) -> list[Span]:
    """Convert one row's Arrow span structs to (start, end) pairs."""
    return [(span["start"], span["end"]) for span in spans or []]


def total_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def word_spans_to_offsets(
    text: str, word_spans: list[Span], word_pattern: str
) -> list[Span]:
    """Merge spans of word indices and convert them to character offsets in the text."""
    words = list(re.finditer(word_pattern, text)) if word_spans else []
    return [
        (words[start].start(), words[end - 1].end())
        for start, end in merge_spans(word_spans)
    ]


def replaced(text: str, spans: Sequence[tuple]) -> str | None:
    """Remove (start, end) spans and substitute (start, end, replacement) spans. Return None if there are no spans."""
    segments, position = [], 0
    for start, end, *replacement in sorted(spans):
        segments += [text[position:start], *replacement]
        position = max(position, end)
    return "".join(segments) + text[position:] if spans else None


def with_rewritten_text(
    docs: DataFrame, schema: str, kernel: Kernel, *inputs: Column
) -> DataFrame:
    """Apply ``with_computed_columns`` with one extra kernel output: the new ``text``, or null to leave it unchanged.

    Detection and rewriting share one kernel because each chained kernel needs its own Python worker per task.
    """
    temp_column = temp_column_name()
    rewritten = with_computed_columns(
        docs, f"{schema}, {temp_column} string", kernel, *inputs
    )
    return rewritten.withColumn("text", F.coalesce(temp_column, "text")).drop(
        temp_column
    )


def remove_spans(docs: DataFrame, word_pattern: str | None = None) -> DataFrame:
    """Remove each row's nullable ``spans`` from its ``text`` and add the removed character count as ``n_removed``.

    If ``word_pattern`` is given, the input spans are word indices and are returned as character offsets.
    """

    def remove_from_batch(text_column: pa.Array, spans_column: pa.Array) -> list:
        texts, spans = text_column.to_pylist(), list(
            map(as_pairs, spans_column.to_pylist())
        )
        if word_pattern:
            spans = [
                word_spans_to_offsets(text, row_spans, word_pattern)
                for text, row_spans in zip(texts, spans)
            ]
        return [spans, list(map(replaced, texts, spans))]

    # Null out texts without spans to avoid serializing them to the Python worker.
    affected_text = F.when(F.size("spans") > 0, sanitized_text()).alias("text")
    rewritten = with_rewritten_text(
        docs, f"spans {SPANS_TYPE}", remove_from_batch, affected_text, F.col("spans")
    )
    return rewritten.withColumn("n_removed", total_length(F.col("spans")))
