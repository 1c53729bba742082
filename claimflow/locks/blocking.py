"""Find blocked and blocking sessions. Sessions are only joined within the same snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.joins import tiled_join

SESSION_KEY = ["snapshot_id", "pid"]
_LOCK_TARGET_KEY = ["snapshot_id", "target"]

# Maps session columns to their output names, which are prefixed with blocked_ or blocking_.
_DETAIL_COLUMNS = {
    "pid": "pid",
    "usename": "user",
    "query_text": "query",
    "application_name": "application",
    "xact_start": "xact_start",
}


def filter_user_sessions(
    sessions: DataFrame, user: str, state: str | None = None
) -> DataFrame:
    """Return a user's sessions, optionally filtered by state, excluding the session that took the snapshot."""
    user_sessions = sessions.filter(
        (F.col("usename") == user) & F.expr("pid <> observer_pid")
    )
    filtered = (
        user_sessions
        if state is None
        else user_sessions.filter(F.col("state") == state)
    )
    return filtered.selectExpr(
        *SESSION_KEY,
        "state <=> 'active' AS is_active",
        "state",
        "application_name",
        "query_text",
        "state_change",
        "query_start",
        "backend_start",
    )


def _explode_locks(sessions: DataFrame) -> DataFrame:
    """Return one row per lock. ``target`` is a struct, so its null fields compare equal in joins."""
    locks = sessions.withColumn("lock", F.explode("locks")).filter(
        "lock.locktype IS NOT NULL"
    )
    lock = F.col("lock")
    return locks.withColumns(
        {"granted": lock["granted"], "target": lock.dropFields("granted")}
    )


def find_contending_pairs(sessions: DataFrame) -> DataFrame:
    """Pair each ungranted lock with every other session's lock on the same target, whether granted or not."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        detail_exprs = (
            f"{column} AS {prefix}_{name}" for column, name in _DETAIL_COLUMNS.items()
        )
        return df.selectExpr(*_LOCK_TARGET_KEY, *detail_exprs)

    locks = _explode_locks(sessions)
    pairs = tiled_join(
        select_with_prefix(locks.filter("NOT granted"), "blocked"),
        select_with_prefix(locks, "blocking"),
        _LOCK_TARGET_KEY,
    )
    return pairs.filter("blocked_pid <> blocking_pid").selectExpr(
        "snapshot_id", "target.locktype", "* EXCEPT (snapshot_id, target)"
    )


def build_wait_edges(sessions: DataFrame) -> DataFrame:
    """Build the wait-for graph: one edge from each session to every other session (``blocker``) holding a lock it awaits."""
    locks = _explode_locks(sessions.withColumn("locks", F.array_distinct("locks")))
    waiters = locks.filter("NOT granted").select(*_LOCK_TARGET_KEY, "pid")
    holders = locks.filter("granted").selectExpr(*_LOCK_TARGET_KEY, "pid AS blocker")
    return (
        tiled_join(waiters, holders, _LOCK_TARGET_KEY)
        .filter("pid <> blocker")
        .drop("target")
        .distinct()
    )


def blockers(sessions: DataFrame) -> DataFrame:
    """Return every session with the sorted pids of the sessions blocking it."""
    blockers_by_session = (
        build_wait_edges(sessions)
        .groupBy(*SESSION_KEY)
        .agg(F.sort_array(F.collect_list("blocker")).alias("blockers"))
    )
    return sessions.join(blockers_by_session, SESSION_KEY, "left").selectExpr(
        *SESSION_KEY,
        "usename",
        "query_text",
        "coalesce(blockers, array()) AS blocked_by",
    )
