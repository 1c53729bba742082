"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level BiLSTM-CRF (``tagger``), which scans every text in
full, detects other formats, such as ``name [at] host.org`` or a phone number without its country code.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.arrays import binary_to_matrix
from claimflow.llm.frames import (
    bounded_sample,
    map_slices,
    sanitized_text,
    with_computed_columns,
)
from claimflow.llm.pii_patterns import (
    PII_KINDS,
    Finding,
    generate_non_pii_value,
    is_valid,
    generate_format_variant,
    find_pattern_spans,
    is_standalone,
)
from claimflow.llm.spans import merge_spans, replaced, with_rewritten_text
from claimflow.llm.tagger import PADDING, Tagger, fit_tagger, encode_symbols
from claimflow.sources.scratch import stage

FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"
EXCERPT_CHARS = 72
SAMPLE_ROWS = 20_000
MAX_EXCERPTS = 6000
TRAINING_STEPS = 500

_DETECTION_SCHEMA = f"base_spans {FINDINGS_TYPE}, spans {FINDINGS_TYPE}"
_EXCERPT_SCHEMA = "has_span boolean, symbols binary, labels binary"
_VALUE_SEPARATORS = [" ", " ", ", ", ". ", "\n"]


def _augment_example(text: str, findings: list[Finding]) -> tuple[str, list[Finding]]:
    """Reformat the PII values and insert them, along with non-PII values, at random positions among the other words.

    If the values kept their original positions, the tagger could overfit to their context instead of their format.
    """
    rng = Random(text)
    boundaries = [
        0,
        *chain(*merge_spans(finding[1:] for finding in findings)),
        len(text),
    ]
    words = [
        word
        for start, end in zip(boundaries[::2], boundaries[1::2])
        for word in text[start:end].split()
    ]
    variants = [
        (kind, generate_format_variant(kind, text[start:end], rng))
        for kind, start, end in findings
    ]
    tokens = [(position, None, word) for position, word in enumerate(words)]
    for kind, value in variants:
        position = rng.uniform(-1, len(words))
        tokens += [
            (position, kind, value),
            (position + rng.choice([-6, -3, 3, 6]), None, generate_non_pii_value(rng)),
        ]
    tokens.sort(key=lambda token: token[0])
    segments = [
        word + (rng.choice(_VALUE_SEPARATORS) if kind else " ")
        for _, kind, word in tokens
    ]
    starts = accumulate(map(len, segments), initial=0)
    return "".join(segments), [
        (kind, start, start + len(word))
        for (_, kind, word), start in zip(tokens, starts)
        if kind
    ]


def _label_by_patterns(texts: pa.Array) -> list:
    rows = [(text, find_pattern_spans(text)) for text in texts.to_pylist()]
    return list(
        zip(
            *rows,
            *(_augment_example(text, findings) for text, findings in rows if findings),
        )
    )


def _flag_pattern_matches(texts: pa.Array, keys: pa.Array) -> list:
    return [keys, [bool(find_pattern_spans(text)) for text in texts.to_pylist()]]


def _sample_texts(docs: DataFrame, sample_rows: int) -> DataFrame:
    """Return the rows for a stratified sample of at most ``sample_rows`` distinct texts.

    Up to 75% of that limit goes to texts with a pattern match and up to 25% to texts without one. Every text is
    scanned before sampling, so the sample contains a match whenever the corpus does, however rare matches are.
    """
    texts = docs.select(sanitized_text()).withColumn("key", F.xxhash64("text"))
    keys = stage(
        map_slices(
            texts, "key long, has_match boolean", _flag_pattern_matches
        ).distinct()
    )
    positive_keys = bounded_sample(
        keys.filter("has_match"), sample_rows - sample_rows // 4, "key"
    )
    negative_keys = bounded_sample(
        keys.filter("NOT has_match"), sample_rows // 4, "key"
    )
    return texts.join(
        F.broadcast(positive_keys.union(negative_keys)), "key", "left_semi"
    ).select("text")


def generate_weak_labels(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Generate training data (``text`` and labeled ``spans``) from an unannotated corpus.

    The patterns label up to ``sample_rows`` distinct texts, stratified by whether they contain a match.
    Each text with a match also yields an augmented copy with its PII values in other formats.
    """
    return map_slices(
        _sample_texts(docs, sample_rows),
        f"text string, spans {FINDINGS_TYPE}",
        _label_by_patterns,
    )


def _iter_excerpts(
    text: str, findings: Iterable[Finding]
) -> Iterator[tuple[bool, bytes, bytes]]:
    """Yield (has_span, symbols, labels) for one excerpt at a random position and one around each span."""
    rng = Random(text)
    symbols = np.pad(encode_symbols(text), EXCERPT_CHARS, constant_values=PADDING)
    labels = np.zeros_like(symbols)
    starts = [rng.randint(0, len(text)) + EXCERPT_CHARS // 2]
    for kind, start, end in findings:
        start = start + EXCERPT_CHARS
        end = end + EXCERPT_CHARS
        labels[start:end] = PII_KINDS.index(kind) + 1
        starts.append(rng.randint(min(start, end - EXCERPT_CHARS), start))
    for start in starts:
        excerpt = slice(start, start + EXCERPT_CHARS)
        yield bool(labels[excerpt].any()), symbols[excerpt].tobytes(), labels[
            excerpt
        ].tobytes()


def _build_excerpt_columns(
    texts: Iterable[str], findings: Iterable[Iterable[Finding]]
) -> list:
    return list(zip(*chain.from_iterable(map(_iter_excerpts, texts, findings))))


def _extract_excerpts(texts: pa.Array, spans: pa.Array) -> list:
    findings = (
        map(itemgetter("kind", "start", "end"), row_spans or [])
        for row_spans in spans.to_pylist()
    )
    return _build_excerpt_columns(texts.to_pylist(), findings)


def _label_and_extract_excerpts(texts: pa.Array) -> list:
    return _build_excerpt_columns(*_label_by_patterns(texts))


def _fit_to_excerpts(
    excerpts: DataFrame, max_excerpts: int, steps: int
) -> Tagger | None:
    excerpts = stage(excerpts.distinct())
    positives = bounded_sample(
        excerpts.filter("has_span"), max_excerpts * 3 // 4, "symbols", "labels"
    ).toArrow()
    if not len(positives):
        return None
    negatives = bounded_sample(
        excerpts.filter("NOT has_span"), len(positives) // 3, "symbols"
    ).toArrow()
    sample = pa.concat_tables([positives, negatives])
    symbols, labels = (
        binary_to_matrix(sample[name], np.uint8).T for name in ["symbols", "labels"]
    )
    return fit_tagger(symbols, labels, len(PII_KINDS) + 1, steps)


def train_tagger(
    labeled: DataFrame, max_excerpts: int = MAX_EXCERPTS, steps: int = TRAINING_STEPS
) -> Tagger | None:
    """Fit a tagger to rows of ``text`` and ``spans`` (kind, start, end), or return None if there are no spans.

    Training uses at most ``max_excerpts`` short excerpts, a quarter of which are negative examples with no span.
    Spans that are null, of an unknown kind or out of bounds are ignored.
    """

    def is_valid_span(span: Column) -> Column:
        is_in_bounds = (
            (span["start"] >= 0)
            & (span["start"] < span["end"])
            & (span["end"] <= F.length("text"))
        )
        return span["kind"].isin(PII_KINDS) & is_in_bounds

    cleaned = labeled.select(sanitized_text(), "spans").withColumn(
        "spans", F.filter("spans", is_valid_span)
    )
    return _fit_to_excerpts(
        map_slices(cleaned, _EXCERPT_SCHEMA, _extract_excerpts), max_excerpts, steps
    )


def train_on_patterns(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    max_excerpts: int = MAX_EXCERPTS,
    steps: int = TRAINING_STEPS,
) -> Tagger | None:
    """Fit the same tagger as ``generate_weak_labels`` followed by ``train_tagger``, using less memory.

    Chaining those two functions starts a second Python worker per core, which the executor never releases.
    Returns None only if no document matches any pattern.
    """
    excerpts = map_slices(
        _sample_texts(docs, sample_rows), _EXCERPT_SCHEMA, _label_and_extract_excerpts
    )
    return _fit_to_excerpts(excerpts, max_excerpts, steps)


def _merge_findings(
    text: str, standard: list[Finding], tagged: list[tuple[int, int, int]]
) -> list[Finding]:
    """Return the pattern spans plus the tagger spans that overlap none of them and hold a standalone, valid value."""
    covered_spans = merge_spans(finding[1:] for finding in standard)
    tagger_findings = []
    for label, start, end in tagged:
        kind = PII_KINDS[label - 1]
        index = bisect_left(covered_spans, (end,))
        is_disjoint = index == 0 or covered_spans[index - 1][1] <= start
        if (
            is_disjoint
            and is_standalone(text, start, end)
            and is_valid(kind, text[start:end])
        ):
            tagger_findings.append((kind, start, end))
    return sorted(
        standard + tagger_findings,
        key=lambda finding: (PII_KINDS.index(finding[0]), finding[1]),
    )


def _detect_pii(tagger: Tagger | None, column: pa.Array) -> list:
    texts = column.to_pylist()
    pattern_spans = [find_pattern_spans(text) for text in texts]
    tagger_spans = tagger.tag(texts) if tagger else [[]] * len(texts)
    return [
        pattern_spans,
        list(map(_merge_findings, texts, pattern_spans, tagger_spans)),
    ]


def _detect_and_redact_pii(tagger: Tagger | None, column: pa.Array) -> list:
    pattern_spans, all_spans = _detect_pii(tagger, column)
    replacements = (
        [(start, end, f"[{kind.upper()}]") for kind, start, end in row_spans]
        for row_spans in all_spans
    )
    return [
        pattern_spans,
        all_spans,
        list(map(replaced, column.to_pylist(), replacements)),
    ]


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add ``base_spans`` (pattern matches in the full ``text``) and ``spans`` (those plus the tagger's detections).

    Both are sorted by kind in ``PII_KINDS`` order, then by start offset; spans of different kinds may overlap.
    Null or empty text has no spans. Rows are processed independently with no length limit, so duplicate rows are
    preserved and empty input gives empty output. Other columns pass through unless an output column replaces them.
    """
    return with_computed_columns(
        docs, _DETECTION_SCHEMA, partial(_detect_pii, tagger), sanitized_text()
    )


def redact(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Detect PII like ``find_personal_data`` and replace each span in ``text`` with its kind, e.g. ``[EMAIL]``."""
    return with_rewritten_text(
        docs,
        _DETECTION_SCHEMA,
        partial(_detect_and_redact_pii, tagger),
        sanitized_text(),
    )
