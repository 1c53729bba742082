"""Grade documents with ordinal regression trained on rated examples, and flag those likely to meet a minimum grade."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.arrays import lengths_to_offsets, to_list_array, segment_sum
from claimflow.llm.frames import (
    bounded_sample,
    select_texts_with_id,
    text_bytes,
    with_computed_columns,
)
from claimflow.llm.ordinal import Features, OrdinalModel, extract_text_features
from claimflow.sources.scratch import stage_with_counters

_FEATURE_SCHEMA = "buckets array<int>, values array<float>"

# Feature selection thresholds: a bucket's frequency in rated texts, and its grade correlation in standard errors.
_MIN_TEXTS = 3
_MIN_EVIDENCE = 2.0


def _features_to_columns(features: Features) -> list:
    return [
        to_list_array(features.buckets, features.bounds),
        to_list_array(features.values, features.bounds),
    ]


def _featurize(texts: pa.Array) -> list:
    return _features_to_columns(extract_text_features(texts.to_pylist()))


def _features_from_columns(buckets: pa.ListArray, values: pa.ListArray) -> Features:
    offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
    return Features(buckets.flatten().to_numpy(), values.flatten().to_numpy(), offsets)


def _select_top_features(
    examples: DataFrame, count: int, mean: float, deviation: float, limit: int
) -> np.ndarray:
    """Return the feature buckets whose values correlate most strongly with the grade."""
    standardized_grade = (F.col("grade") - mean) / (deviation or 1)
    exploded = examples.select(
        standardized_grade.alias("z"), F.inline(F.arrays_zip("buckets", "values"))
    )
    std_error = F.sqrt(
        F.greatest(
            F.sum(F.pow("values", 2)) - F.pow(F.sum("values"), 2) / count, F.lit(1e-9)
        )
    )
    abs_z_score = F.round(F.abs(F.sum(F.col("values") * F.col("z"))) / std_error, 4)
    bucket_stats = exploded.groupBy("buckets").agg(
        abs_z_score.alias("evidence"), F.count("*").alias("texts")
    )
    significant = bucket_stats.filter(
        (F.col("texts") >= _MIN_TEXTS) & (F.col("evidence") >= _MIN_EVIDENCE)
    )
    return (
        significant.orderBy(F.desc("evidence"), "buckets")
        .limit(limit)
        .toArrow()["buckets"]
        .to_numpy()
    )


def train_grader(
    docs: DataFrame,
    ratings: DataFrame,
    sample_rows: int = 16_000,
    max_features: int = 4096,
) -> OrdinalModel | None:
    """Fit a model to document ratings (``doc_id``, ``grade``), or return None if no document is rated.

    Grades are numeric, but the fit treats them as ordinal. Training uses at most ``sample_rows`` ratings,
    with the full text of their documents, and selects at most ``max_features`` feature buckets. Ratings with
    a null field or an unknown ``doc_id`` are ignored. Multiple ratings of a document count as separate examples.
    """
    valid_ratings = ratings.selectExpr(
        "bigint(doc_id) AS doc_id", "double(grade) AS grade"
    ).dropna()
    rated_docs = select_texts_with_id(docs).join(
        F.broadcast(bounded_sample(valid_ratings, sample_rows, "doc_id", "grade")),
        "doc_id",
    )
    featurized = with_computed_columns(
        rated_docs, _FEATURE_SCHEMA, _featurize, F.col("text")
    )
    grade_stats = {
        "count": F.count("*"),
        "mean": F.avg("grade"),
        "deviation": F.stddev_pop("grade"),
    }
    examples = stage_with_counters(featurized.drop("text"), grade_stats)
    if not examples.counts["count"]:
        return None
    selected_buckets = _select_top_features(
        examples.rows, **examples.counts, limit=max_features
    )

    def filter_features(buckets: pa.ListArray, values: pa.ListArray) -> list:
        features = _features_from_columns(buckets, values)
        is_selected = np.isin(features.buckets, selected_buckets, kind="table")
        offsets = lengths_to_offsets(segment_sum(is_selected, features.bounds))
        return _features_to_columns(
            Features(
                features.buckets[is_selected], features.values[is_selected], offsets
            )
        )

    filtered = with_computed_columns(
        examples.rows,
        _FEATURE_SCHEMA,
        filter_features,
        F.col("buckets"),
        F.col("values"),
    )
    sample = (
        filtered.orderBy(F.xxhash64("doc_id", "grade", "buckets"))
        .limit(sample_rows)
        .toArrow()
    )
    features = _features_from_columns(
        sample["buckets"].combine_chunks(), sample["values"].combine_chunks()
    )
    return OrdinalModel.fit(features, sample["grade"].to_numpy())


def grade(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score each full text, adding ``expected_grade``, ``tail_probability`` and ``keep``.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true if it is at least ``min_probability``.
    Null text is graded as an empty string. Without a model, both scores are null and ``keep`` is always true.
    Rows are processed independently with no length limit, so duplicate rows are preserved and empty input gives
    empty output. Other columns pass through unless an output column replaces them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list:
        if broadcast_model.value is None:
            return [[None] * len(texts), [None] * len(texts), [True] * len(texts)]
        survival_probs = broadcast_model.value.at_least(texts.to_pylist())
        grades = broadcast_model.value.grades
        tail_probs = survival_probs[:, np.searchsorted(grades, min_grade)]
        return [
            (-np.diff(survival_probs, axis=1) * grades).sum(axis=1),
            tail_probs,
            tail_probs >= min_probability,
        ]

    return with_computed_columns(
        docs,
        "expected_grade double, tail_probability double, keep boolean",
        predict,
        text_bytes(),
    )
