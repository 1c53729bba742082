"""From raw documents to token ids: identify, deduplicate, decontaminate, redact and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the output of the previous one. With an output folder, an interrupted run resumes after its
last completed stage.

All stages process full texts of any length and return empty output for empty input. Extra columns pass through
unchanged, regardless of their names or null values, except that the last stage sets ``token_ids`` and ``n_tokens``.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import Warehouse, build_session
from claimflow.llm import bpe, language, pii
from claimflow.llm.decontamination import decontaminate
from claimflow.llm.frames import apply_preserving_columns
from claimflow.llm.near_duplicates import drop_near_duplicates
from claimflow.llm.tables import read_documents, read_table, tokenizer_path


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows that had ``spans`` removed from their text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")),
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the corpus's ``lang`` labels.

    Null and empty texts and texts without letters are also dropped. Unlabeled rows are scored like any other,
    a tie between languages doesn't drop a row, and duplicate rows are kept or dropped together. If the corpus
    has no labels, every text containing a letter is kept.
    """
    return apply_preserving_columns(
        docs,
        lambda df: language.filter_by_language_score(
            df, language.train_language_filters(docs)
        ),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the lowest ID in each cluster.

    Among rows with the same ID, one with the maximum text value is kept. Rows with a null ID or no words are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap the benchmark, and drop documents that are mostly contaminated.

    Null and empty texts are unchanged, and duplicate rows are processed identically.
    """
    return apply_preserving_columns(
        docs,
        lambda df: _update_char_counts(
            decontaminate(df, read_table(spark, sf_dir, "benchmark"))
        ),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with a placeholder for their PII type.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    return apply_preserving_columns(
        docs,
        lambda df: _update_char_counts(pii.redact(df, pii.train_on_patterns(docs))),
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with the byte-level BPE vocabulary, adding ``token_ids`` and ``n_tokens``.

    Null and empty texts produce no token IDs, and duplicate rows are preserved.
    """
    return bpe.encode(docs, bpe.BytePairCodec.load(tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark_passages),
    ("pii", redact_personal_data),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on a folder's documents, writing each stage's output as Parquet, and return the final output."""
    warehouse = Warehouse(spark, sf_dir, output)
    docs = read_documents(spark, sf_dir)
    for name, stage_fn in STAGES:
        existing_result = warehouse.finished(name, run="corpus")
        docs = (
            existing_result
            or warehouse.publish(name, stage_fn(spark, docs, sf_dir), run="corpus")
        ).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage; use a new one for each corpus",
    )
    arguments = parser.parse_args()
    encoded = run(build_session(), arguments.data_dir, arguments.output)
    print(
        json.dumps(
            encoded.agg(
                F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
            )
            .first()
            .asDict()
        )
    )
