"""Queries that run each operator on the full tables in a data directory, replacing large outputs with digests."""

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import bpe, language, neighbors, pii, quality, token_files
from claimflow.llm.chunk_dedup import remove_repeated_chunks
from claimflow.llm.decontamination import find_overlap
from claimflow.llm.frames import with_computed_columns
from claimflow.llm.minhash import SimilarityConfig
from claimflow.llm.near_duplicates import group_near_duplicates
from claimflow.llm.pii_patterns import PII_KINDS
from claimflow.llm.suffix_dedup import remove_repeated_passages
from claimflow.llm.tables import read_documents, read_table, tokenizer_path
from claimflow.sources.scratch import new_scratch_path


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split, which is excluded from model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _pack_ids(id_lists: pa.Array) -> list[bytes]:
    return [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]


def _ids_sha256(id_lists: pa.Array) -> list:
    return [[hashlib.sha256(ids).hexdigest() for ids in _pack_ids(id_lists)]]


def _ids_crc32(id_lists: pa.Array) -> list:
    return [[zlib.crc32(ids) for ids in _pack_ids(id_lists)]]


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec.load(tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    decoded = bpe.decode(bpe.encode(read_documents(spark, data_dir), codec), codec)
    hashed = with_computed_columns(
        decoded, "ids_sha256 string", _ids_sha256, F.col("token_ids")
    )
    return hashed.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to seekable token files and read back each document's location, length and checksum."""
    encoder = token_files.WordEncoder(
        tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    path = new_scratch_path(spark)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, encoder, end_id=1
    )
    stored = token_files.read_token_files(spark, path)
    return with_computed_columns(
        stored, "ids_crc32 long", _ids_crc32, F.col("token_ids")
    ).drop("token_ids")


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbors of each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbors.search(
        neighbors.build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    return find_overlap(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of the top grade, and the resulting ``keep`` flag.

    A rated document scores one point for being well written and one for being non-toxic.
    """
    docs = read_documents(spark, data_dir)
    ratings = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality + 1 - toxic AS grade"
    )
    graded = quality.grade(
        docs, quality.train_grader(docs, ratings.filter(~_is_held_out())), min_grade=2
    )
    return graded.select(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "keep",
        _is_held_out().alias("held_out"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents outside the holdout split."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_held_out())
    predictions = language.detect_language(
        docs, language.train_language_filters(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of chunks, returning each document's remaining text and removed spans."""
    return remove_repeated_chunks(read_documents(spark, data_dir)).select(
        "doc_id", "n_removed", "spans", "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, returning each document's remaining text and removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_removed", "spans", "text"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose 4-word shingles have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def _format_spans(column_name: str) -> Column:
    return F.expr(
        f"array_join(transform({column_name}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: per-kind counts and a digest of the pattern matches, and all spans as a string."""
    docs = read_documents(spark, data_dir)
    return pii.find_personal_data(docs, pii.train_on_patterns(docs)).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in PII_KINDS
        ),
        F.sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )
