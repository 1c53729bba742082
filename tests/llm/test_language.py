"""Test language identification on held-out documents."""

from random import Random

import numpy as np
import pyarrow as pa

from claimflow.llm import queries
from claimflow.llm.language import (
    NUM_HASHES,
    SLOT_BITS,
    LanguageBloomFilters,
    detect_language,
    filter_by_language_score,
    train_language_filters,
)
from tests.llm.corpus import documents, generate_words, make_edge_case_documents
from tests.support import create_df, read_records, rows


def test_identifies_ten_languages_despite_label_noise(spark):
    random = Random(0)
    alphabets = {
        f"l{i}": "".join(random.sample("abcdefghijklmnopqrstuvwxyzäßñ", 7))
        for i in range(9)
    }
    alphabets["zh"] = "汉字语言文本"
    languages = list(alphabets) * 30

    def generate_text(language: str, num_words: int = 40) -> str:
        return " ".join(generate_words(random, num_words, alphabets[language]))

    training_rows = [(language, generate_text(language)) for language in languages] + [
        ("l0", generate_text("l1")),
        (None, "пример"),
        ("empty", None),
    ]
    filters = train_language_filters(
        create_df(spark, "lang string, text string", training_rows)
    )
    assert sorted(filters.languages) == sorted(alphabets)

    held_out_texts = [
        *(generate_text(language) for language in languages[:50]),
        generate_text("l3", 200_000).replace(" ", "!! "),
        generate_text("l0").title(),
    ]
    docs = documents(
        spark, [*held_out_texts, None, "", "12 + 3 = 15 😀 ́", "совсем другой язык"]
    )
    predictions = rows(detect_language(docs, filters), "doc_id", "lang_pred", "score")
    assert [row[1] for row in predictions[:-1]] == [
        *languages[:50],
        "l3",
        "l0",
        "und",
        "und",
        "und",
    ]
    assert predictions[-1][1] in alphabets and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert rows(filter_by_language_score(docs, filters), "doc_id") == [
        (doc_id,) for doc_id in range(len(held_out_texts))
    ]


def test_scores_are_corrected_for_bloom_filter_false_positives():
    noise = (np.random.default_rng(0).random((1, 1 << SLOT_BITS)) < 0.8).astype(
        np.uint8
    )
    texts = pa.array([" ".join(generate_words(Random(1), 5000))])
    assert LanguageBloomFilters(["noise"], noise, np.zeros(1)).shares(texts) > 0.45
    assert (
        LanguageBloomFilters(["noise"], noise, np.array([0.8**NUM_HASHES])).shares(
            texts
        )
        < 0.06
    )


def test_handles_ties_and_edge_case_and_empty_tables(spark):
    tied_filters = train_language_filters(
        create_df(
            spark, "lang string, text string", [("b", "same text"), ("a", "same text")]
        )
    )
    docs = make_edge_case_documents(spark, "same", "lang", "score")
    predictions = rows(
        detect_language(docs, tied_filters), "lang_pred", "score", "lang"
    )
    assert predictions == [("a", 1, "mine")] * 4 + [("und", 0, "mine")] * 2
    empty_filters = train_language_filters(docs.limit(0))
    assert rows(detect_language(docs, empty_filters), "lang_pred") == [("und",)] * 6
    assert (
        rows(filter_by_language_score(docs, empty_filters), "text") == [("same",)] * 4
    )
    assert rows(detect_language(docs.limit(0), tied_filters)) == []


def test_query_is_accurate_on_held_out_documents(spark, samples):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_records(samples / "sf0.01", "documents")
    }
    predictions = rows(queries.document_languages(spark, str(samples / "sf0.01")))
    is_correct = [
        language == labels[doc_id]
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.2 < len(is_correct) / len(predictions) < 0.3
        and np.mean(is_correct) > 0.98
    )
