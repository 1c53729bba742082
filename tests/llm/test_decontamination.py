"""Test benchmark decontamination against a brute-force sliding-window search."""

from random import Random

from claimflow.llm import queries
from claimflow.llm.decontamination import OverlapConfig, decontaminate, find_overlap
from claimflow.llm.statements import BENCHMARK_OVERLAP
from claimflow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    generate_words,
    make_edge_case_documents,
)
from tests.support import create_df, rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_suffix_automaton_matches_brute_force_window_search():
    random = Random(0)
    for _ in range(400):
        texts = [
            random.choices("abc", k=random.randrange(14))
            for _ in range(random.randrange(6))
        ]
        items = [
            (item_id, words, min(len(words), random.choice([2, 4, 5])))
            for item_id, words in enumerate(texts)
        ]
        doc_words = random.choices("abcd", [5, 5, 5, 1], k=60)
        expected_hits = {
            (item_id, pos + offset)
            for item_id, words, window_size in items
            for pos in range(len(doc_words) - window_size + 1)
            if "".join(doc_words[pos : pos + window_size]) in "".join(words)
            for offset in range(window_size)
        }
        spans, item_ids = SuffixAutomaton(items).find(doc_words)
        assert {pos for start, end in spans for pos in range(start, end)} == {
            pos for _, pos in expected_hits
        }
        assert item_ids == {item_id for item_id, _ in expected_hits}


def test_removes_matches_by_length_or_coverage_and_drops_mostly_contaminated_documents(
    spark,
):
    item = "one two three four five six seven eight nine ten eleven twelve"
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(10, item), (9, item), (9, item), (None, "Café noir"), (3, None), (4, "?!")],
    )
    filler = "é " * 300_000
    texts = [
        f"{filler}(Two, THREE{item[13:-7]}) rest",
        item[4:-14],
        f"{item} ok",
        "a b CAFé-noir c CAFÉ noir",
    ]
    texts += EDGE_CASE_TEXTS
    result = rows(
        decontaminate(documents(spark, texts), benchmark),
        "doc_id",
        "text",
        "n_hit",
        "item_ids",
    )
    assert result[:3] == [
        (0, f"{filler}() rest", 10, ["10", "9"]),
        (1, texts[1], 0, []),
        (3, "a b  c CAFÉ noir", 2, []),
    ]
    assert [row[1] for row in result[3:]] == EDGE_CASE_TEXTS
    assert rows(
        find_overlap(
            documents(spark, texts[1:2]), benchmark, OverlapConfig(item_coverage=0.75)
        ),
        "n_hit",
    ) == [(9,)]


def test_splitting_benchmark_across_automata_gives_same_result(spark):
    random = Random(1)
    items = [generate_words(random, 15) for _ in range(12)]
    docs = documents(
        spark,
        [
            " ".join(items[i][2:] + items[i - 1][:11] + generate_words(random, 3))
            for i in range(12)
        ],
    )
    benchmark = create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    multi_pass_df = find_overlap(docs, benchmark, OverlapConfig(automaton_bytes=450))
    assert rows(multi_pass_df) == rows(find_overlap(docs, benchmark)) and set(
        rows(multi_pass_df, "n_hit")
    ) == {(24,)}


def test_handles_edge_case_and_empty_tables(spark):
    docs = make_edge_case_documents(spark, "a b c", "spans", "n_hit", "item_ids")
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, "b")])
    result = rows(decontaminate(docs, benchmark), "text", "row")
    assert result == [("", "mine"), *[("a  c", "mine")] * 4, (None, "mine")]
    assert rows(decontaminate(docs, benchmark.limit(0)), "text") == rows(docs, "text")
    assert rows(decontaminate(docs.limit(0), benchmark)) == []


def test_query_matches_reference_sql(spark, samples):
    result = rows(queries.benchmark_overlap(spark, str(samples / "sf0.01")))
    assert result == run_corpus_sql(samples / "sf0.01", BENCHMARK_OVERLAP) and any(
        row[-1] for row in result
    )
