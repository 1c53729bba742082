"""Test the ordinal regression model's gradients and held-out accuracy."""

from random import Random

import numpy as np
import pytest

from claimflow.llm import queries
from claimflow.llm.ordinal import Features, loss_and_gradients
from claimflow.llm.quality import grade, train_grader
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_edge_case_documents,
)
from tests.support import create_df, read_records, rows

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    features = Features(
        random.integers(6, size=80), random.random(80), np.arange(0, 81, 4)
    )
    levels = np.arange(20) % 4
    parameters = {"weights": random.normal(size=6), "steps": random.normal(size=3)}
    loss, gradients = loss_and_gradients(parameters, features, levels)
    for name, values in parameters.items():
        for perturbation, gradient in zip(
            np.eye(len(values)) * 1e-7, gradients[name], strict=True
        ):
            perturbed_loss = loss_and_gradients(
                parameters | {name: values + perturbation}, features, levels
            )[0]
            assert (perturbed_loss - loss) / 1e-7 == pytest.approx(gradient, abs=1e-4)


def test_learns_five_ordered_grades(spark):
    random = Random(1)
    vocabulary = generate_words(random, 300)
    grades = [1 + i % 5 for i in range(600)]
    signal_words = [
        ["superb"] * 2 * rating + ["awful"] * (10 - 2 * rating) for rating in grades
    ]
    texts = [
        " ".join(random.choices(vocabulary, k=40) + words) for words in signal_words
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS, f"{texts[4]} " * 4000])
    ratings = create_df(
        spark,
        RATINGS_SCHEMA,
        [*enumerate(grades[:500]), (0, 1), (None, 1), (1, None), (9999, 1)],
    )
    model = train_grader(docs, ratings, sample_rows=400)
    assert model.grades.tolist() == [1, 2, 3, 4, 5] and np.all(
        np.diff(model.thresholds) > 0
    )
    predictions = rows(
        grade(docs, model, min_grade=4),
        "doc_id",
        "expected_grade",
        "tail_probability",
        "keep",
    )
    assert all(
        1 <= expected_grade <= 5.000001 and 0 <= tail_probability <= 1
        for _, expected_grade, tail_probability, _ in predictions
    )
    assert (
        np.mean([abs(row[1] - grades[row[0]]) for row in predictions[500:600]]) < 0.25
    )
    assert (
        np.mean([row[3] == (grades[row[0]] >= 4) for row in predictions[500:600]])
        >= 0.95
    )


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark, "a b", "keep", "grade")
    ratings = create_df(spark, RATINGS_SCHEMA, [(1, 2), (3, 2)])
    single_grade_model = train_grader(docs, ratings)
    assert (
        rows(grade(docs, single_grade_model, 3), "expected_grade", "keep", "grade")
        == [(2, False, "mine")] * 6
    )
    assert (
        rows(
            grade(docs, train_grader(docs, ratings.limit(0)), 2),
            "tail_probability",
            "keep",
        )
        == [(None, True)] * 6
    )
    assert (
        train_grader(docs.limit(0), ratings) is None
        and rows(grade(docs.limit(0), single_grade_model, 2)) == []
    )


def test_query_keeps_clean_and_drops_low_quality_and_toxic_held_out_documents(
    spark, samples
):
    keep_by_id = dict(
        rows(
            queries.quality_grades(spark, str(samples / "sf0.1")).filter("held_out"),
            "doc_id",
            "keep",
        )
    )
    labels = [
        label
        for label in read_records(samples / "sf0.1", "labels")
        if label["doc_id"] in keep_by_id
    ]
    assert (
        np.mean(
            [
                keep_by_id[label["doc_id"]]
                for label in labels
                if label["quality"] and not label["toxic"]
            ]
        )
        > 0.98
    )
    assert (
        np.mean([keep_by_id[label["doc_id"]] for label in labels if label["toxic"]])
        < 0.06
    )
    assert (
        np.mean(
            [keep_by_id[label["doc_id"]] for label in labels if not label["quality"]]
        )
        < 0.06
    )
