"""Find root blockers and deadlocks in the wait-for graph.

A typical snapshot has a few dozen wait edges and is traversed in a single task. An oversized snapshot is never
assigned to one task: its linear chains are resolved with joins, and the rest is split into connected components,
of which only the oversized ones also need joins. Both strategies give the same result.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from claimflow.locks.blocking import SESSION_KEY
from claimflow.operators.components import connected_components
from claimflow.operators.joins import (
    lookup_join,
    stage_and_measure,
    tiled_join,
    semi_join,
)
from claimflow.sources.schemas import BOOLEAN, LONG, INTEGER, layout
from claimflow.sources.scratch import stage, stage_with_counters
from claimflow.sources.shipping import ship_package

Graph = dict[int, list[int]]

MAX_WAITS_PER_TASK = 10_000

CHAIN_SCHEMA = layout(
    snapshot_id=LONG,
    pid=LONG,
    root_pid=LONG,
    depth=INTEGER,
    upstream_sessions=LONG,
    deadlocked=BOOLEAN,
)


def _find_nearest_roots(blockers: Graph, waiters: Graph) -> dict[int, tuple[int, int]]:
    """Map each session to the (depth, pid) of its nearest root using multi-source BFS. Ties go to the lowest pid."""
    queue = sorted(waiters.keys() - blockers.keys())
    nearest = {root: (0, root) for root in queue}
    for pid in queue:
        for waiter in waiters.get(pid, ()):
            if waiter not in nearest:
                nearest[waiter] = nearest[pid][0] + 1, nearest[pid][1]
                queue.append(waiter)
    return nearest


def _postorder(graph: Graph, start: int, visited: set[int]) -> Iterator[int]:
    stack = [(None, iter([start]))]
    while stack:
        neighbor = next((pid for pid in stack[-1][1] if pid not in visited), None)
        if neighbor is not None:
            visited.add(neighbor)
            stack.append((neighbor, iter(graph.get(neighbor, ()))))
        elif (finished := stack.pop()[0]) is not None:
            yield finished


def _strongly_connected_components(
    blockers: Graph, waiters: Graph
) -> Iterator[list[int]]:
    """Yield strongly connected components in topological order, upstream first, using Kosaraju's algorithm."""
    visited, assigned = set(), set()
    for pid in reversed(
        [pid for start in waiters for pid in _postorder(waiters, start, visited)]
    ):
        if pid not in assigned:
            yield list(_postorder(blockers, pid, assigned))


def _trace_snapshot(key: tuple, snapshot: pa.Table) -> pa.Table:
    """Trace chains in memory, visiting each edge a constant number of times.

    The sessions upstream of each strongly connected component are tracked as a bitset.
    """
    blockers, waiters = {}, {}
    for pid, blocker in zip(
        snapshot["pid"].to_pylist(), snapshot["blocker"].to_pylist()
    ):
        blockers.setdefault(pid, []).append(blocker)
        waiters.setdefault(blocker, []).append(pid)
    roots, reachable_by_pid, chains = _find_nearest_roots(blockers, waiters), {}, []
    for component in _strongly_connected_components(blockers, waiters):
        upstream = (
            reachable_by_pid.get(blocker, 0)
            for pid in component
            for blocker in blockers.get(pid, ())
        )
        reachable = reduce(
            or_, upstream, ((1 << len(component)) - 1) << len(reachable_by_pid)
        )
        reachable_by_pid |= dict.fromkeys(component, reachable)
        for pid in filter(blockers.__contains__, component):
            depth, root = roots.get(pid, (None, None))
            chains.append(
                (
                    key[0].as_py(),
                    pid,
                    root,
                    depth,
                    reachable.bit_count() - 1,
                    len(component) > 1,
                )
            )
    return pa.Table.from_pylist(
        [dict(zip(CHAIN_SCHEMA.names, chain)) for chain in chains],
        to_arrow_schema(CHAIN_SCHEMA),
    )


def _trace_groups(
    waits: DataFrame,
    group_cols: list[str],
    most_waits_per_task: int,
    trace_oversized: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Trace each independent group of wait edges in a single task, passing oversized groups to ``trace_oversized``."""
    ship_package(waits.sparkSession)
    waits = stage(waits)
    oversized_groups = stage_and_measure(
        waits.groupBy(*group_cols)
        .count()
        .where(F.col("count") > most_waits_per_task)
        .drop("count")
    )
    if oversized_groups.is_empty:
        return waits.groupBy(*group_cols).applyInArrow(_trace_snapshot, CHAIN_SCHEMA)
    small, large = (
        lookup_join(waits, oversized_groups.for_join(), group_cols, how)
        for how in ("left_anti", "left_semi")
    )
    small_traced = small.groupBy(*group_cols).applyInArrow(
        _trace_snapshot, CHAIN_SCHEMA
    )
    return small_traced.unionByName(
        trace_oversized(large.select(*SESSION_KEY, "blocker"))
    )


def _trace_linear_chains(waits: DataFrame) -> DataFrame:
    """Compute ``root_pid`` and ``depth`` by pointer jumping, for sessions on an unbranched path to a root.

    The state stays at one row per session, and each iteration doubles the length of the resolved paths.
    """
    pointers = waits.groupBy(*SESSION_KEY).agg(
        F.expr("if(min(blocker) = max(blocker), min(blocker), NULL) AS target")
    )
    pointers = pointers.selectExpr("*", "1 AS depth", "false AS at_root")
    resolved_count = 0
    while True:
        next_hops = pointers.selectExpr(
            "snapshot_id", "pid AS target", "struct(target, depth, at_root) AS next"
        )
        jumped = lookup_join(pointers, next_hops, ["snapshot_id", "target"]).selectExpr(
            *SESSION_KEY,
            "if(next IS NULL, target, next.target) AS target",
            "depth + coalesce(next.depth, 0) AS depth",
            "target IS NOT NULL AND coalesce(next.at_root, true) AS at_root",
        )
        staged = stage_with_counters(jumped, {"settled": F.count_if("at_root")})
        if staged.counts["settled"] == resolved_count:
            return staged.rows.where("at_root").selectExpr(
                *SESSION_KEY, "target AS root_pid", "depth"
            )
        pointers = staged.rows
        resolved_count = staged.counts["settled"]


def _shortest_paths(waits: DataFrame) -> DataFrame:
    """Return each session with every upstream ``blocker`` and the shortest distance to it in ``steps``.

    Each iteration extends the frontier, the longest paths found so far. While the frontier has no more rows
    than there are edges, as in chains, the path length doubles. Once paths fan out, doubling would produce
    too many redundant paths to each session, so they advance one hop at a time.
    """
    paths = waits.withColumn("steps", F.lit(1))
    length = 1
    frontier_size = edge_count = waits.count()
    while frontier_size:
        stride = length if frontier_size <= edge_count else 1
        frontier = paths.where(F.col("steps") == length).selectExpr(
            *SESSION_KEY, "blocker AS via", "steps AS so_far"
        )
        extensions = paths.where(F.col("steps") <= stride).withColumnRenamed(
            "pid", "via"
        )
        joined = tiled_join(frontier, extensions, ["snapshot_id", "via"])
        new_paths = joined.selectExpr(
            *SESSION_KEY, "blocker", "so_far + steps AS steps"
        )
        length += stride
        merged = (
            paths.unionByName(new_paths)
            .groupBy(*SESSION_KEY, "blocker")
            .agg(F.min("steps").alias("steps"))
        )
        staged = stage_with_counters(
            merged, {"unfinished": F.count_if(F.col("steps") == length)}
        )
        paths = staged.rows
        frontier_size = staged.counts["unfinished"]
    return paths


def _trace_by_pairs(waits: DataFrame) -> DataFrame:
    blocked = waits.selectExpr(
        "snapshot_id", "pid AS blocker", "true AS is_blocked"
    ).distinct()
    paths = lookup_join(_shortest_paths(waits), blocked, ["snapshot_id", "blocker"])
    traced = paths.groupBy(*SESSION_KEY).agg(
        F.expr("min(struct(steps, blocker)) FILTER (WHERE is_blocked IS NULL)").alias(
            "root"
        ),
        F.expr("count_if(blocker <> pid)").alias("upstream_sessions"),
        F.expr("any(blocker = pid)").alias("deadlocked"),
    )
    return traced.selectExpr(
        *SESSION_KEY,
        "root.blocker AS root_pid",
        "root.steps AS depth",
        "upstream_sessions",
        "deadlocked",
    )


def _with_component_id(waits: DataFrame) -> DataFrame:
    """Add the component id ``tangle``: the lowest pid in each edge's weakly connected component."""
    edges = waits.selectExpr(
        "struct(snapshot_id, greatest(pid, blocker) AS pid) AS high",
        "struct(snapshot_id, least(pid, blocker) AS pid) AS low",
    )
    components = connected_components(edges).selectExpr(
        "node.*", "component.pid AS tangle"
    )
    return lookup_join(waits, components, SESSION_KEY).withColumn(
        "tangle", F.coalesce("tangle", "pid")
    )


def _trace_by_joins(waits: DataFrame, most_waits_per_task: int) -> DataFrame:
    """Resolve linear chains first, then trace branches, cycles and the chains they lead into per connected component."""
    linear_chains = _trace_linear_chains(waits)
    unresolved_edges = waits.join(linear_chains, SESSION_KEY, "left_anti")
    entry_points = semi_join(
        linear_chains,
        unresolved_edges.selectExpr("snapshot_id", "blocker AS pid"),
        SESSION_KEY,
    )
    attached_edges = waits.join(
        semi_join(linear_chains, entry_points, ["snapshot_id", "root_pid"]),
        SESSION_KEY,
        "left_semi",
    )
    component_edges = _with_component_id(
        stage(unresolved_edges.unionByName(attached_edges))
    )
    traced = _trace_groups(
        component_edges, ["snapshot_id", "tangle"], most_waits_per_task, _trace_by_pairs
    )
    nonlinear_chains = traced.join(linear_chains, SESSION_KEY, "left_anti")
    return linear_chains.selectExpr(
        "*", "bigint(depth) AS upstream_sessions", "false AS deadlocked"
    ).unionByName(nonlinear_chains)


def trace_chains(
    waits: DataFrame, most_waits_per_task: int = MAX_WAITS_PER_TASK
) -> DataFrame:
    """Return each waiting session's nearest root, its ``depth`` from that root, and its upstream session count.

    A root is a blocker that is not itself waiting. A session is ``deadlocked`` if it is part of a cycle.
    """
    trace_oversized = partial(_trace_by_joins, most_waits_per_task=most_waits_per_task)
    return _trace_groups(waits, ["snapshot_id"], most_waits_per_task, trace_oversized)
