"""Named queries over exported snapshots of SQL sessions."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.locks import blocking, chains
from claimflow.sources.warehouse import Warehouse


def user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    user: str = "analyst_a",
    state: str | None = None
) -> DataFrame:
    """Return a user's sessions across all snapshots, optionally filtered by state."""
    return blocking.filter_user_sessions(
        Warehouse(spark, data_dir).table("db_sessions"), user, state
    )


def blocked_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each waiting lock with other sessions' locks on the same target."""
    return blocking.find_contending_pairs(
        Warehouse(spark, data_dir).table("db_sessions")
    )


def blockers_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session, return the sessions holding a lock it is waiting for."""
    return blocking.blockers(Warehouse(spark, data_dir).table("db_sessions"))


def root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each blocked session, return the root of its blocking chain and whether it is deadlocked."""
    return chains.trace_chains(
        blocking.build_wait_edges(Warehouse(spark, data_dir).table("db_sessions"))
    )
