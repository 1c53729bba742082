"""Test the pipeline end to end on a corpus with one test case per stage. The email address is synthetic."""

from itertools import chain
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from claimflow import Warehouse
from claimflow.llm.tables import tokenizer_path
from tests.llm.corpus import generate_words
from tests.support import create_df, rows, stopped_while_writing

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, spans string"


def count_python_steps_per_stage(node) -> list[int]:
    """Return the number of Python operators per task for each Spark stage of a physical plan, root stage first."""
    name, children = node.nodeName(), node.children()
    child_counts = [
        count_python_steps_per_stage(children.apply(i)) for i in range(children.size())
    ]
    stage_count, *upstream_counts = [
        (max if name == "Union" else sum)(counts.pop(0) for counts in child_counts),
        *chain(*child_counts),
    ]
    return (
        [0, stage_count, *upstream_counts]
        if name.endswith("Exchange")
        else [stage_count + ("Arrow" in name), *upstream_counts]
    )


@pytest.fixture
def processes_per_task(monkeypatch):
    """Collect ``count_python_steps_per_stage`` results for every Parquet write in a test."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan()
        counts.extend(
            count_python_steps_per_stage(
                plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


@pytest.fixture
def store(spark, tmp_path):
    def write_inputs(docs: list[tuple], benchmark_items: list[tuple]) -> str:
        records = [
            (doc_id, text, lang, None, text and len(text) or 0, "mine", "mine")
            for doc_id, text, lang in docs
        ]
        create_df(spark, DOCUMENTS_SCHEMA, records).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        create_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_applies_every_stage_and_resumes_after_interruption(
    spark, store, processes_per_task
):
    random = Random(0)
    clean_texts = [
        " ".join(generate_words(random, size, "aeikmnst"))
        for size in [80] * 12 + [50_000]
    ]
    benchmark_text, contaminated_text, pii_text, null_id_text = (
        " ".join(generate_words(random, 30, "aeikmnst")) for _ in range(4)
    )
    docs = [(doc_id, text, "en") for doc_id, text in enumerate(clean_texts)]
    docs += [
        (20, None, "en"),
        (21, "", None),
        (22, "1234 5678", "en"),
        (23, "совсем другой язык", None),
    ]
    docs += [
        (0, clean_texts[0], "en"),
        (30, clean_texts[1], "en"),
        (31, f"{clean_texts[2]} mistakes", None),
        (None, null_id_text, "en"),
    ]
    docs += [
        (40, f"{contaminated_text} {benchmark_text[:150]} {contaminated_text}", "en"),
        (41, benchmark_text, "en"),
        (50, f"{pii_text} kim@mail.example", "en"),
    ]
    data_dir = store(docs, [(1, benchmark_text[:150]), (2, None)])

    with stopped_while_writing("pii"):
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
    result = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected_texts = [
        *enumerate(clean_texts),
        (40, f"{contaminated_text}  {contaminated_text}"),
        (50, f"{pii_text} [EMAIL]"),
        (None, null_id_text),
    ]
    expected = [
        (doc_id, text, len(text), "mine", "mine", tokenizer.encode(text).ids)
        for doc_id, text in expected_texts
    ]
    assert (
        rows(result, "doc_id", "text", "n_chars", "score", "spans", "token_ids")
        == expected
    )
    warehouse = Warehouse(spark, data_dir, f"{data_dir}/out")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert len(warehouse.history(name).complete()) == 1
        assert warehouse.table(name).dtypes == warehouse.table("documents").dtypes
    assert max(processes_per_task) == 1


def test_empty_corpus_produces_empty_output(spark, store):
    assert rows(corpus_pipeline.run(spark, store([], []))) == []
