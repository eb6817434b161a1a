"""Link chain resolution and connected components, in a logarithmic number of iterations.

Each iteration is materialized to the shared workspace, so query plans stay short and losing an executor only reruns
that executor's tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.shaping import union_all
from civitally.operators.skew import (
    join_parents,
    min_slice_rows,
    coalesce_for_row_count,
)
from civitally.workspace import Materialized, materialize

# A small iteration is dominated by overhead, so it performs several jumps. A large one performs a single jump, which
# lets it spread that join's skewed keys.
_JUMPS_PER_SMALL_PASS = 3


def resolve_chains(links: DataFrame, max_links: int | None = None) -> DataFrame:
    """Follow ``next`` from every ``node`` until it is null or refers to an unknown node.

    ``links`` has one row per node, with a ``value``. Each node gets the ``value`` of the terminal node on its path
    and the number of ``hops`` to it; both are null if the path enters a cycle.

    Uses pointer jumping, so the distance covered at least doubles per iteration.
    ``max_links`` is an upper bound on the number of links, if known.
    """
    paths = _materialize_paths(
        links.selectExpr("node", "next", "bigint(0) AS hops", "value"), max_links
    )
    num_nodes = paths.rows
    is_finished = F.col("next").isNull()
    finished_dfs: list[DataFrame] = []
    while num_unfinished := paths.measures["unfinished"]:
        all_paths_df = union_all([*finished_dfs, paths.frame])
        targets_df = all_paths_df.selectExpr(
            "node AS next", "struct(next, hops, value) AS target"
        )
        active_df = paths.frame.filter(~is_finished)
        for _ in range(
            _JUMPS_PER_SMALL_PASS
            if num_unfinished <= min_slice_rows(links.sparkSession)
            else 1
        ):
            active_df = _pointer_jump(active_df, targets_df, num_unfinished)
        finished_dfs.append(paths.frame.filter(is_finished))
        paths = _materialize_paths(active_df, num_nodes)
        # Every iteration finishes at least the shortest acyclic path. If none finished, only cycles remain.
        if paths.measures["unfinished"] == num_unfinished:
            break
    result_columns = [
        F.when(is_finished, F.col(name)).alias(name) for name in ("hops", "value")
    ]
    return union_all([*finished_dfs, paths.frame]).select("node", *result_columns)


def _materialize_paths(paths: DataFrame, num_rows: int | None) -> Materialized:
    return materialize(
        coalesce_for_row_count(paths, num_rows), unfinished=F.count("next")
    )


def _pointer_jump(paths: DataFrame, targets: DataFrame, num_rows: int) -> DataFrame:
    """Advance each path to its target's ``next``. A path whose ``next`` is an unknown node terminates in place."""
    return join_parents(paths, targets, "next", rows=num_rows).selectExpr(
        "node",
        "target.next AS next",
        "hops + coalesce(target.hops + 1, 0) AS hops",
        "if(target IS NULL, value, target.value) AS value",
    )


def connected_components(edges: DataFrame, num_edges: int | None = None) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the smallest node in its ``component``.

    The smallest nodes themselves are omitted. In each iteration, every node hooks onto its smallest neighbour, the
    resulting trees are contracted into their roots, and only edges between different trees remain. Neighbours are only
    aggregated, never collected into lists. ``num_edges`` is the number of edges, if known.
    """
    active_edges = materialize(
        coalesce_for_row_count(_normalize_edges(edges), num_edges)
    )
    num_edges = active_edges.rows
    root_dfs = [active_edges.frame.toDF("node", "root").limit(0)]
    while active_edges.rows:
        roots_df = _find_roots(
            active_edges.frame.groupBy("a").agg(F.min("b")).toDF("node", "root"),
            active_edges.rows,
        )
        root_dfs.append(roots_df)
        with active_edges:
            active_edges = materialize(
                coalesce_for_row_count(
                    _normalize_edges(_relabel_edges(active_edges, roots_df)),
                    active_edges.rows,
                )
            )
    return _find_roots(union_all(root_dfs), num_edges).toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, put the larger endpoint first and deduplicate."""
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _find_roots(parents: DataFrame, num_rows: int) -> DataFrame:
    links = parents.selectExpr("node", "root AS next", "root AS value")
    return resolve_chains(links, num_rows).selectExpr("node", "value AS root")


def _relabel_edges(edges: Materialized, roots: DataFrame) -> DataFrame:
    relabelled_df = edges.frame
    for endpoint in ("a", "b"):
        joined_df = join_parents(
            relabelled_df,
            roots.withColumnRenamed("node", endpoint),
            endpoint,
            rows=edges.rows,
        )
        relabelled_df = joined_df.withColumn(
            endpoint, F.coalesce("root", endpoint)
        ).drop("root")
    return relabelled_df
