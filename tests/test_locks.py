"""Tests for blocked sessions, blocking chains and deadlock detection."""

import random

import pytest

from claimflow.locks import blocking, chains
from tests.support import create_df, rows, table

LOCK_WAITS_SCHEMA = "snapshot_id bigint, pid bigint, blocker bigint"


def session(pid: int, *granted_flags: bool, **columns) -> dict:
    locks = [
        {"granted": is_granted, "locktype": "relation", "relation_id": 7}
        for is_granted in granted_flags
    ]
    return {"snapshot_id": 1, "pid": pid, "observer_pid": 9, "locks": locks, **columns}


def test_waiters_contend_with_each_other_but_only_lock_holder_blocks(spark):
    records = [
        session(1, True),
        session(2, False),
        session(3, False),
        session(4),
        session(5, True, snapshot_id=2),
    ]
    sessions_df = table(spark, "db_sessions", records)
    assert rows(
        blocking.find_contending_pairs(sessions_df), "blocked_pid", "blocking_pid"
    ) == [(2, 1), (2, 3), (3, 1), (3, 2)]
    assert dict(rows(blocking.blockers(sessions_df), "pid", "blocked_by")) == {
        1: [],
        2: [1],
        3: [1],
        4: [],
        5: [],
    }


def test_user_sessions_can_be_filtered_by_state(spark):
    state_by_pid = {1: "idle", 2: "active", 3: None, 9: "idle"}
    sessions_df = table(
        spark,
        "db_sessions",
        [
            session(pid, usename="etl", state=state)
            for pid, state in state_by_pid.items()
        ],
    )
    assert rows(
        blocking.filter_user_sessions(sessions_df, "etl"), "pid", "is_active"
    ) == [(1, False), (2, True), (3, False)]
    assert rows(blocking.filter_user_sessions(sessions_df, "etl", "idle"), "pid") == [
        (1,)
    ]


@pytest.mark.parametrize("most_waits_per_task", [0, 100])
def test_session_blocked_by_cycle_is_not_marked_deadlocked(spark, most_waits_per_task):
    edges = [(1, 2), (2, 1), (3, 1), (4, 5), (4, 3), (5, 7), (5, 6)]
    chains_df = chains.trace_chains(
        create_df(spark, LOCK_WAITS_SCHEMA, [(1, *edge) for edge in edges]),
        most_waits_per_task,
    )
    assert rows(chains_df.drop("snapshot_id")) == [
        (1, None, None, 1, True),
        (2, None, None, 1, True),
        (3, None, None, 2, False),
        (4, 6, 2, 6, False),
        (5, 6, 1, 2, False),
    ]


def test_join_based_tracing_of_large_snapshots_matches_in_task_tracing(spark):
    rng = random.Random(9)
    random_edges = {
        (size, *rng.sample(range(size), 2))
        for size in (5, 20, 80)
        for _ in range(size * 6 // 5)
    }
    waits_df = create_df(
        spark,
        LOCK_WAITS_SCHEMA,
        [*random_edges, *((1, pid, pid + 1) for pid in range(70))],
    )
    in_task_rows = rows(chains.trace_chains(waits_df))
    assert in_task_rows[0] == (1, 0, 70, 70, 70, False)
    assert rows(chains.trace_chains(waits_df, most_waits_per_task=10)) == in_task_rows


def test_long_chain_is_traced_without_materializing_session_pairs(spark, monkeypatch):
    pairwise_input_counts = []
    original_trace = chains._trace_by_pairs
    monkeypatch.setattr(
        chains,
        "_trace_by_pairs",
        lambda waits_df: pairwise_input_counts.append(waits_df.count())
        or original_trace(waits_df),
    )
    chains_df = chains.trace_chains(
        spark.range(20_000).selectExpr(
            "1L AS snapshot_id", "id AS pid", "id + 1 AS blocker"
        )
    )
    assert (
        chains_df.filter(
            "root_pid = 20000 AND depth = 20000 - pid AND upstream_sessions = depth"
        ).count()
        == 20_000
    )
    assert not pairwise_input_counts


def test_disjoint_deadlocks_in_large_snapshot_are_traced_without_materializing_session_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(
        chains,
        "_trace_by_pairs",
        lambda _: pytest.fail("pairs of sessions were stored"),
    )
    cycles_df = spark.range(24_000).selectExpr(
        "1L AS snapshot_id", "id AS pid", "(id + 8) % 24000 AS blocker"
    )
    summary_df = (
        chains.trace_chains(cycles_df)
        .groupBy("root_pid", "upstream_sessions", "deadlocked")
        .count()
    )
    assert rows(summary_df) == [(None, 2999, True, 24_000)]
