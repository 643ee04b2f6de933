"""Iterative graph algorithms.

Each pass is materialized to shared storage, so losing an executor recomputes at most one pass.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.keyed import lookup_join
from reelmatch.scratch import keeps_only_result, materialize, replace_materialized

LEVELS_IN_FIRST_PASS = 2
LEVELS_PER_PASS = 4
DOUBLINGS_PER_PASS = 2


def chain_ends(pointers: DataFrame) -> DataFrame:
    """Resolve (`node`, `target`) pointers, one per node, to the terminal node of each chain.

    Returns `node`, the terminal `target` and the number of `hops`; the last two are null if the
    chain enters a cycle. Pointer jumping doubles the distance covered in each pass. Any unresolved
    acyclic chain has a suffix that resolves in the current pass, so once a pass resolves nothing,
    only cyclic chains remain.
    """
    is_unresolved = ~F.col("ended")
    initial = pointers.select("node", "target", F.lit(1).cast("bigint").alias("hops"))
    chains = materialize(initial.withColumn("ended", F.lit(False)))
    prev_unresolved = 0
    while (num_unresolved := chains.where(is_unresolved).count()) not in (
        0,
        prev_unresolved,
    ):
        next_hops = chains.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("next"),
        )
        extended = lookup_join(
            chains.where(is_unresolved), next_hops, "target", spread_by="node"
        ).select(
            "node",
            F.coalesce("next.target", "target").alias("target"),
            (F.col("hops") + F.zeroifnull("next.hops")).alias("hops"),
            F.coalesce("next.ended", F.lit(True)).alias("ended"),
        )
        chains = replace_materialized(chains, chains.where("ended").union(extended))
        prev_unresolved = num_unresolved
    return chains.select(
        "node",
        *(
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("target", "hops")
        ),
    )


@keeps_only_result
def depths(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable node's shortest distance from `starts` along (`node`, `target`) edges.

    Uses breadth-first search. The first levels reach most nodes, so each pass prunes settled nodes
    and their outgoing edges. Each pass also adds longer edges from `_iter_shortcut_edges`, making
    the number of passes logarithmic in the length of a redirect chain. A node reached through a
    shortcut stays active until no shorter path to it is possible.
    """
    edges = edges.select(
        F.col("node").alias("source"), "target", F.lit(1).alias("steps")
    )
    edges = materialize(edges)
    shortcuts = _iter_shortcut_edges(edges)
    reached = (
        starts.select("node")
        .distinct()
        .withColumns({"depth": F.lit(0), "new": F.lit(True)})
    )
    pass_results, level = [], 0
    while True:
        for _ in range(LEVELS_PER_PASS if pass_results else LEVELS_IN_FIRST_PASS):
            reached = _one_level_on(reached, edges)
            level += 1
        reached = materialize(reached)
        pass_results.append(reached)
        if reached.where("new").isEmpty():
            break
        is_settled = F.col("depth") < level
        settled = reached.where(is_settled).select(F.col("node").alias("source"))
        extended = reduce(DataFrame.union, islice(shortcuts, DOUBLINGS_PER_PASS), edges)
        edges = replace_materialized(
            edges, extended.join(settled, "source", "left_anti")
        )
        reached = reached.where(~is_settled)
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("node")
        .agg(F.min("depth").alias("depth"))
    )


def _one_level_on(reached: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand the frontier of `new` nodes. Nodes whose depth improves form the next frontier."""
    is_frontier_edge = (F.col("node") == F.col("source")) & F.col("new")
    next_depth = (F.col("depth") + F.col("steps")).alias("depth")
    current = F.struct("node", "depth", F.lit(False).alias("new"))
    neighbour = F.struct(
        F.col("target").alias("node"), next_depth, F.lit(True).alias("new")
    )
    prev_depth = F.min(F.when(~F.col("new"), F.col("depth")))
    return (
        reached.join(edges, is_frontier_edge, "left")
        .select(F.inline(F.array(current, neighbour)))
        .where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(
            F.min("depth").alias("depth"),
            (~F.min("depth").eqNullSafe(prev_depth)).alias("new"),
        )
    )


def _iter_shortcut_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges of 2, 4, 8, ... `steps` along chains of nodes with a single successor."""
    successors = edges.groupBy("source").agg(
        F.min("target").alias("target"), F.max("target").alias("other")
    )
    shortcuts = materialize(
        successors.where(F.col("target") == F.col("other")).drop("other")
    )
    steps = 1
    # A chain of length 2 * steps has more than `steps` shortcuts. Otherwise only cycles can be extended.
    while shortcuts.count() > steps:
        next_hops = shortcuts.toDF("target", "next")
        doubled = lookup_join(
            shortcuts, next_hops, "target", "inner", spread_by="source"
        )
        shortcuts = materialize(doubled.select("source", F.col("next").alias("target")))
        steps *= 2
        yield shortcuts.withColumn("steps", F.lit(steps))


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its `root`, the smallest node in its connected component.

    The (`node`, `target`) edges are undirected, and roots have no row of their own. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which never add edges and converge in a number of passes logarithmic in a chain's length.
    """
    links = edges.select(
        F.greatest("node", "target").alias("node"),
        F.least("node", "target").alias("root"),
    )
    links = materialize(links.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(links):
        links = replace_materialized(links, _large_star(links))
        links = replace_materialized(links, _small_star(links))
    return links


def _min_neighbours(links: DataFrame, name: str) -> DataFrame:
    return links.groupBy(F.col("node").alias(name)).agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint with that endpoint's smallest neighbour."""
    joined = lookup_join(
        links, _min_neighbours(links, "root"), "root", spread_by="node"
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    return (
        lookup_join(
            links, _min_neighbours(links, "node"), "node", "inner", spread_by="root"
        )
        .select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("smallest").alias("root"),
        )
        .where(F.col("node") != F.col("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("is_root").alias("only_root"), F.count("*").alias("uses")
    )
    return degrees.where((F.col("only_root") == 0) & (F.col("uses") > 1)).isEmpty()
