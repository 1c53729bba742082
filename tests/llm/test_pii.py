"""Test PII detection: patterns against reference regexes, tagger gradients and decoding, and held-out accuracy.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from claimflow.llm import pii, queries
from claimflow.llm.pii_patterns import (
    PII_KINDS,
    generate_non_pii_value,
    is_valid,
    generate_format_variant,
    find_pattern_spans,
)
from claimflow.llm.tagger import (
    MARGIN,
    NUM_SYMBOLS,
    WINDOW,
    Tagger,
    viterbi_decode,
    encode_symbols,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_edge_case_documents,
)
from tests.support import create_df, read_records, rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def made_up(kind: str, random: Random) -> str:
    if kind == "email":
        return f"{'.'.join(generate_words(random, random.randint(1, 2)))}@{generate_words(random, 1)[0]}.example"
    if kind == "ip":
        return ".".join(str(random.randrange(256)) for _ in range(4))
    if kind == "phone":
        return f"+1 ({random.randrange(200, 999)}) 555-{random.randrange(10_000):04d}"
    prefix = f"4{random.randrange(10**14):014d}"
    return next(
        prefix + check_digit
        for check_digit in "0123456789"
        if is_valid("card", prefix + check_digit)
    )


@pytest.fixture(scope="module")
def tagger(spark):
    random = Random(0)
    texts = [
        f"{' '.join(generate_words(random, 30))}. Or {made_up(kind, random)} {' '.join(generate_words(random, 9))}"
        for kind in PII_KINDS * 100
    ]
    return pii.train_tagger(
        pii.generate_weak_labels(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    )


def test_validates_card_ip_and_phone_values():
    assert is_valid("card", "4111 1111 1111 1111") and is_valid("ip", "0255.0.10.255")
    assert is_valid("phone", "+1 234 5678")
    assert not is_valid("card", "4111 1111 1111 1112") and not is_valid(
        "card", "4222222222222"
    )
    assert not is_valid("ip", "1.2.3.256") and not is_valid("ip", "1.2.3." + "1" * 5000)
    assert not is_valid("phone", "+1 234 567") and not is_valid(
        "phone", "+1234567890123456"
    )


def test_patterns_match_reference_regexes_in_linear_time():
    random = Random(1)
    fragments = [
        *"ab@@..-+ (1é",
        "12",
        "0.",
        "300",
        "+4",
        "x.y",
        "4111 1111",
        " 1111",
        "7.8.9",
    ]
    for text in ("".join(random.choices(fragments, k=25)) for _ in range(8000)):
        assert find_pattern_spans(text) == find_reference_spans(text)
    assert (
        find_pattern_spans("a" * 500_000 + "@ " + "7" * 500_000 + "@" * 100_000) == []
    )


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    initial_weights = Tagger.untrained(3, 4, 3).weights
    weights = {
        name: value + random.normal(0, 0.2, value.shape)
        for name, value in initial_weights.items()
    }
    symbols = random.integers(NUM_SYMBOLS, size=(9, 5)) * (random.random((9, 5)) < 0.9)
    labels = random.integers(3, size=(9, 5))
    loss, gradients = Tagger(weights).loss_and_gradients(symbols, labels)
    for name, values in weights.items():
        direction = random.normal(size=values.shape)
        perturbed_loss = Tagger(
            weights | {name: values + 1e-7 * direction}
        ).loss_and_gradients(symbols, labels)[0]
        assert (perturbed_loss - loss) / 1e-7 == pytest.approx(
            (gradients[name] * direction).sum(), rel=1e-3
        )


def test_viterbi_matches_brute_force_search():
    random = np.random.default_rng(1)
    scores = random.normal(size=(15, 2))
    starts = np.array([0, 3, 4, 10])
    transitions = random.normal(size=(3, 3))

    def find_best_path(segment: np.ndarray) -> tuple:
        emissions = np.pad(segment, [(0, 0), (1, 0)])
        paths = product(range(3), repeat=len(segment))
        steps = range(len(segment))
        return max(
            paths,
            key=lambda path: emissions[steps, path].sum()
            + transitions[(0, *path), (*path, 0)].sum(),
        )

    expected = [
        label
        for segment in np.split(scores, starts[1:])
        for label in find_best_path(segment)
    ]
    assert viterbi_decode(scores, starts, transitions).tolist() == expected


def test_skipping_non_pii_text_matches_full_decoding(tagger):
    random = Random(2)
    for kind in PII_KINDS * 5:
        text = " ".join(
            [
                *generate_words(random, 9),
                made_up(kind, random),
                generate_non_pii_value(random),
                *generate_words(random, 9),
            ]
        )
        labels = np.zeros(len(text))
        for label, start, end in tagger.tag([text])[0]:
            labels[start:end] = label
        scores = tagger.scores(encode_symbols(text)[:, None])[:, :, 0]
        assert (
            labels.tolist()
            == viterbi_decode(
                scores, np.array([0]), tagger.weights["transitions"]
            ).tolist()
        )


def test_detects_unseen_format_variants_at_window_boundaries(spark, tagger):
    random, texts, expected = Random(3), [], []
    for i, kind in enumerate(PII_KINDS * 50):
        start = 2 * (WINDOW - 2 * MARGIN) - i // 4
        value = generate_format_variant(kind, made_up(kind, random), random)
        texts.append(
            f"{' '.join(generate_words(random, 200))[: start - 2]}a {value} {' '.join(generate_words(random, 20))}"
        )
        expected.append([(kind, start, start + len(value))])
    non_pii_texts = [
        " ".join(
            [
                *generate_words(random, 20),
                generate_non_pii_value(random),
                *generate_words(random, 20),
            ]
        )
        for _ in range(300)
    ]
    result = rows(
        pii.find_personal_data(documents(spark, texts + non_pii_texts), tagger),
        "doc_id",
        "spans",
        "base_spans",
    )
    assert (
        np.mean(
            [list(map(tuple, row[1])) == spans for row, spans in zip(result, expected)]
        )
        >= 0.9
    )
    assert np.mean([bool(row[2]) for row in result[: len(texts)]]) < 0.25
    assert sum(bool(row[1]) for row in result[len(texts) :]) <= 1


def test_train_on_patterns_matches_separate_labeling_and_training(spark):
    random = Random(4)
    texts = [
        f"{' '.join(generate_words(random, 20))} {made_up(kind, random)}"
        for kind in PII_KINDS * 10
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    expected = pii.train_tagger(pii.generate_weak_labels(docs), steps=5)
    np.testing.assert_equal(
        pii.train_on_patterns(docs, steps=5).weights, expected.weights
    )
    assert pii.train_on_patterns(docs.limit(0)) is None


@pytest.mark.parametrize("copies", [1, 500])
def test_bounded_sample_always_includes_the_only_matching_text(spark, copies):
    random = Random(5)
    pii_text = f"{' '.join(generate_words(random, 20))} kim@mail.example {' '.join(generate_words(random, 20))}"
    non_pii_texts = [" ".join(generate_words(random, 20)) for _ in range(2000)]
    docs = documents(spark, non_pii_texts + [pii_text] * copies)
    sampled_texts = {
        text for (text,) in rows(pii.generate_weak_labels(docs, sample_rows=20), "text")
    }
    assert pii.train_on_patterns(docs, sample_rows=20, steps=5) is not None
    assert (
        pii_text in sampled_texts and 0 < len(sampled_texts & set(non_pii_texts)) < 20
    )
    assert (
        pii.train_on_patterns(documents(spark, non_pii_texts), sample_rows=20) is None
    )


def test_detects_format_variants_when_pattern_matches_are_rare(spark):
    random = Random(6)
    pii_texts = [
        " ".join(
            [
                *generate_words(random, 20),
                made_up("email", random),
                *generate_words(random, 20),
            ]
        )
        for _ in range(15)
    ]
    non_pii_texts = [" ".join(generate_words(random, 12)) for _ in range(6000)]
    docs = documents(
        spark, ["write to kim [at] mail.example soon", *pii_texts, *non_pii_texts]
    )
    redacted_df = pii.redact(
        docs.filter("doc_id = 0"), pii.train_on_patterns(docs, sample_rows=20)
    )
    assert rows(redacted_df, "text") == [("write to [EMAIL] soon",)]


def test_redaction_handles_long_texts_overlapping_spans_and_edge_cases(spark, tagger):
    texts = [
        "😀 word " * 150_000 + "to kim@mail.example now",
        "at +1 10.20.30.40 x",
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        texts[0].replace("kim@mail.example", "[EMAIL]"),
        "at [PHONE][IP] x",
        *EDGE_CASE_TEXTS,
    ]
    assert rows(pii.redact(documents(spark, texts), tagger), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_handles_edge_case_and_empty_tables(spark, tagger):
    docs = make_edge_case_documents(spark, "see 10.0.0.1", "spans", "kind")
    assert rows(pii.redact(docs, None), "text", "kind") == [
        ("", "mine"),
        *[("see [IP]", "mine")] * 4,
        (None, "mine"),
    ]
    assert rows(pii.redact(docs.limit(0), tagger)) == []
    invalid_rows = [
        ("abc", [("email", 1, 9), ("pet", 0, 1), None, ("ip", None, 2)]),
        (None, None),
    ]
    assert (
        pii.train_tagger(
            create_df(spark, f"text string, spans {pii.FINDINGS_TYPE}", invalid_rows)
        )
        is None
    )


def test_query_matches_reference_regexes(spark, samples):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in read_records(samples / "sf0.01", "documents")
    }
    result = rows(queries.personal_data_spans(spark, str(samples / "sf0.01")))
    assert len(result) == len(texts)
    for doc_id, *counts, digest, spans in result:
        expected = find_reference_spans(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in PII_KINDS
        ]
        assert (digest, spans) == (
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
