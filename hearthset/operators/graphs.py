"""Reachability and connected components over edges from ``origin`` to ``node``.

Both algorithms run in passes. A pass traverses several hops in one query, shuffling the edges only once,
and checkpoints to a scratch table, so losing an executor costs at most that pass. Each hop keeps only the
minimum value per node: high in-degree nodes are aggregated before the shuffle, and hot keys are salted.
A pass's tables are deleted once the next pass has replaced them.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

from pyspark.sql import DataFrame

from hearthset.functions.sql import exprs
from hearthset.operators.joins import find_hot_keys, salted_join
from hearthset.workspace import ScratchTables, observe_count

HOPS_PER_PASS = 6

# Shortcut edges are only worthwhile in deep graphs, and only from nodes with a low out-degree.
PASSES_WITHOUT_SHORTCUTS = 4
SHORTCUTS_PER_NODE = 8
DOUBLINGS_PER_PASS = 3

_MAX_SEPARATE_TABLES = 6


def shortest_depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes`` with its minimum ``depth``. Start nodes have depth 1.

    Depths propagate from the most recently improved nodes until they converge. If that takes many passes,
    shortcut edges are added, so that a chain needs only a logarithmic number of passes. Each shortcut
    represents a real path and all original edges remain, so the result is unchanged.
    """
    edge_tables = ScratchTables()
    depth_tables = ScratchTables()
    adjacency = _steps(edge_tables, edges, "origin, node")[0].selectExpr(
        "*", "int(origin != node) AS length"
    )
    hot_keys = find_hot_keys(adjacency, ["origin"])
    frontier = depth_tables.store(
        start_nodes.select("node")
        .distinct()
        .selectExpr("node", "1 AS depth", "0 AS n_hops")
    )
    visited = [frontier]
    for n_passes in count(1):
        improved, n_unexpanded = observe_count(
            _relax_frontier(frontier, adjacency, hot_keys, visited),
            f"n_hops = {HOPS_PER_PASS}",
        )
        visited.append(depth_tables.store(improved))
        depth_tables.keep_only(*visited)
        if n_unexpanded() == 0:
            edge_tables.clear()
            return (
                _union_all(visited).groupBy("node").agg(*exprs("min(depth) AS depth"))
            )
        frontier = visited[-1].filter(f"n_hops = {HOPS_PER_PASS}")
        if len(visited) >= _MAX_SEPARATE_TABLES:
            visited = [depth_tables.store(_union_all(visited))]
        if n_passes == PASSES_WITHOUT_SHORTCUTS:
            unvisited_edges = salted_join(
                adjacency,
                _union_all(visited).select("node").distinct(),
                ["node"],
                "anti",
            )
            shortcuts = _iter_shortcuts(edge_tables, unvisited_edges)
        if n_passes >= PASSES_WITHOUT_SHORTCUTS and (
            new_shortcuts := list(islice(shortcuts, DOUBLINGS_PER_PASS))
        ):
            adjacency = edge_tables.store(_union_all([adjacency, *new_shortcuts]))
            edge_tables.keep_only(adjacency, new_shortcuts[-1])


def _relax_frontier(
    frontier: DataFrame,
    adjacency: DataFrame,
    hot_keys: list[int],
    visited: list[DataFrame],
) -> DataFrame:
    """Return the nodes within one pass of the frontier whose depth improves on ``visited``, with their hop counts."""
    # Pack depth and hop count into one number to avoid a sort-based aggregation.
    base = HOPS_PER_PASS + 1
    packed = frontier.selectExpr("node", f"depth * {base}L AS way")
    packed = _propagate_values(
        packed,
        adjacency,
        hot_keys,
        f"min(way + length * {base}L + least(length, 1)) AS way",
    )
    candidates = packed.selectExpr(
        "node", f"int(way div {base}) AS depth", f"int(way % {base}) AS n_hops"
    )
    known_depths = _union_all(visited).selectExpr(
        "node AS known_node", "depth AS known_depth"
    )
    return candidates.join(
        known_depths, exprs("node = known_node", "depth >= known_depth"), "anti"
    )


def _iter_shortcuts(scratch: ScratchTables, paths: DataFrame) -> Iterator[DataFrame]:
    """Yield tables of paths that double in length by self-joining the previous table, until no paths remain."""
    # Cap the length so that cycles terminate: a shortest path cannot have more edges than the graph.
    max_length = paths.count()
    paths = scratch.store(_filter_low_degree_origins(paths))
    while True:
        next_paths = paths.selectExpr("origin AS node", "node AS end")
        doubled = salted_join(paths, next_paths, ["node"]).selectExpr(
            "origin", "end AS node", "2 * length AS length"
        )
        paths, n_paths = observe_count(
            _filter_low_degree_origins(
                doubled.filter(f"length <= {max_length}").distinct()
            )
        )
        paths = scratch.store(paths)
        if n_paths() == 0:
            return
        yield paths


def _filter_low_degree_origins(paths: DataFrame) -> DataFrame:
    outgoing = paths.filter("origin != node")
    low_degree_origins = (
        outgoing.groupBy("origin").count().filter(f"count <= {SHORTCUTS_PER_NODE}")
    )
    return salted_join(outgoing, low_degree_origins, ["origin"], "semi")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` connected to another, with its component's ``least_node`` and ``group_size``.

    Each pass merges nodes into the nearby node with the lowest random priority. This shrinks any graph by
    a constant factor, so even a chain needs only a logarithmic number of passes (local contraction:
    Lacki, Mirrokni and Wlodarczyk, 2018).
    """
    scratch, members = ScratchTables(), None
    for seed in count():
        adjacency, n_edges = _steps(scratch, edges, "origin, node", "node, origin")
        scratch.keep_only(adjacency, members)
        if n_edges == 0 and members is not None:
            break
        hot_keys = find_hot_keys(adjacency, ["origin"])
        priorities = adjacency.filter("origin = node").selectExpr(
            "node", f"struct(xxhash64(node, {seed}), node) AS lot"
        )
        leaders = _propagate_values(
            priorities, adjacency, hot_keys, "min(lot) AS lot"
        ).selectExpr("node", "lot.node AS leader")
        leaders = scratch.store(leaders)
        members = (
            leaders
            if members is None
            else scratch.store(_merged(members, "leader", leaders))
        )
        edges = _merged(
            _merged(adjacency.filter("origin < node"), "origin", leaders, hot_keys),
            "node",
            leaders,
            hot_keys,
        )
    scratch.keep_only(members)
    components = members.groupBy("leader").agg(
        *exprs("min(node) AS least_node", "count(*) AS group_size")
    )
    return salted_join(members, components, ["leader"]).drop("leader")


def _steps(
    scratch: ScratchTables, edges: DataFrame, *directions: str
) -> tuple[DataFrame, int]:
    """Store and count the distinct edges in ``directions``, adding self-loops so that nodes retain their values."""
    pairs = [*directions, "origin, origin", "node, node"]
    stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (origin, node)"
    adjacency, n_edges = observe_count(
        edges.filter("origin != node").selectExpr(stack_expr).distinct()
    )
    return scratch.store(adjacency), n_edges()


def _propagate_values(
    values: DataFrame, adjacency: DataFrame, hot_keys: list[int], agg_expr: str
) -> DataFrame:
    for _ in range(HOPS_PER_PASS):
        messages = salted_join(
            adjacency,
            values.withColumnRenamed("node", "origin"),
            ["origin"],
            hot=hot_keys,
        )
        values = messages.groupBy("node").agg(*exprs(agg_expr))
    return values


def _merged(
    df: DataFrame, column: str, leaders: DataFrame, hot_keys: list[int] | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = salted_join(
        df, leaders.toDF(column, "merged_into"), [column], "left", hot_keys
    )
    return joined.selectExpr(
        f"* EXCEPT ({column}, merged_into)",
        f"coalesce(merged_into, {column}) AS {column}",
    )


def _union_all(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)
