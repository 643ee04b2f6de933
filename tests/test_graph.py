"""Tests for the iterative graph algorithms on long chains, cycles and high-degree nodes."""

import random
from itertools import pairwise
from unittest.mock import patch

from reelmatch.operators import graph, links
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    make_capture_rows,
    make_fetch_row,
    make_request_row,
    table,
)
from tests.support.slow_lookup import STORED_SEARCH_PREFIX

EDGE_SCHEMA = "node int, target int"


def reference_depths(start_nodes, edges):
    depth_by_node, frontier, depth = {}, set(start_nodes), 0
    while frontier:
        depth_by_node |= dict.fromkeys(frontier, depth)
        frontier = {target for node, target in edges if node in frontier} - set(
            depth_by_node
        )
        depth += 1
    return depth_by_node.items()


def test_chain_ends_resolves_long_chains_and_returns_null_for_cycles(spark, tiny_tasks):
    chain = [(node, node + 1) for node in range(300)]
    hub_edges = [(node, 298) for node in range(1000, 1100)]
    cycle_edges = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -2)]
    expected = (
        [(node, 300, 300 - node) for node, _ in chain]
        + [(node, 300, 3) for node, _ in hub_edges]
        + [(node, None, None) for node, _ in cycle_edges]
    )
    assert_same_rows(
        graph.chain_ends(table(spark, EDGE_SCHEMA, chain + hub_edges + cycle_edges)),
        expected,
    )


def test_depths_are_shortest_path_lengths(spark, tiny_tasks):
    rng = random.Random(3)
    edges = list(pairwise(range(60))) + [(5, 20), (59, 0), (30, 30), (30, 31), (900, 0)]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(320)]
    edges += [(45, 100), (45, 101), (50, 102)]
    start_nodes = table(spark, "node int", [(0,), (0,), (700,)])
    assert_same_rows(
        graph.depths(start_nodes, table(spark, EDGE_SCHEMA, edges)),
        reference_depths([0, 700], edges),
    )


def test_depths_converge_quickly_on_long_chains_and_use_shorter_paths_found_later(
    spark,
):
    chain = [*pairwise(range(1001)), (1000, 400)]
    branch_edges = [
        (-node, target) for node in range(1, 15) for target in (-node - 1, -100)
    ]
    edges = [*chain, *branch_edges, (-15, 900)]
    with patch.object(
        graph, "_one_level_on", wraps=graph._one_level_on
    ) as iteration_spy:
        depths = graph.depths(
            table(spark, "node int", [(0,), (-1,)]), table(spark, EDGE_SCHEMA, edges)
        )
    assert_same_rows(depths, reference_depths([0, -1], edges))
    assert iteration_spy.call_count < 30


def test_connected_components(spark, tiny_tasks):
    shuffled = random.Random(1).sample(range(1000, 1100), 100)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled),
        *((2500, leaf) for leaf in range(2000, 2100)),
    ]
    expected = (
        [(node, 0) for node in range(1, 40)]
        + [(node, 1000) for node in range(1001, 1100)]
        + [(node, 2000) for node in [*range(2001, 2100), 2500]]
    )
    assert_same_rows(
        graph.component_roots(
            table(spark, EDGE_SCHEMA, [*edges, (7000, 7000), (1, 0)])
        ),
        expected,
    )


def test_redirects_use_only_the_latest_fetch(spark):
    fetches = [
        make_fetch_row(1, "a", redirect="gone"),
        make_fetch_row(2, "a", hour=1, redirect="b"),
        make_fetch_row(3, "b", redirect="a"),
        make_fetch_row(4, "b", hour=1),
        make_fetch_row(5, "c", status=None, redirect="gone"),
        make_fetch_row(6, "d", redirect="d"),
    ]
    expected = [
        ("a", "b", 1, "stored"),
        ("c", "gone", 1, "missing"),
        ("d", None, None, "loop"),
    ]
    assert_same_rows(
        links.resolve_redirects(table(spark, "site_pages", fetches)), expected
    )


def test_link_depths_ignore_commented_out_links_and_missing_pages(spark):
    base_url = "https://films.example.org"
    fetches = [
        make_fetch_row(
            1,
            STORED_SEARCH_PREFIX + "A%20B",
            '<a href="x">1</a><a href="/gone">2</a><!-- <a href="/z"> -->',
        ),
        make_fetch_row(2, f"{base_url}/x", redirect=f"{base_url}/y"),
        make_fetch_row(3, f"{base_url}/y", "<a>no target</a>"),
        make_fetch_row(4, f"{base_url}/z", '<a href="/y">back</a>'),
    ]
    requests = table(
        spark,
        "movie_requests",
        [
            make_request_row(1, "A B"),
            make_request_row(2, None),
            make_request_row(3, "C"),
        ],
    )
    depths = links.compute_link_depths(requests, table(spark, "site_pages", fetches))
    assert_same_rows(
        depths, [(row[1], depth) for row, depth in zip(fetches, [0, 1, 2, None])]
    )


def test_title_change_merges_alias_groups(spark):
    listings = [("Tide", "a"), (" TIDE", "b"), ("Ebb", "b"), ("Ebb", "c"), ("Fog", "d")]
    listings += [(" ", "c"), (" ", "e")]
    rows = make_capture_rows(
        "x",
        *((title, 0, link, "movie") for title, link in listings),
        ("Fog", 0, "a", "tv"),
    )
    expected = [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 1)]
    assert_same_rows(
        links.title_alias_groups(table(spark, "search_candidates", rows)), expected
    )


def test_only_the_final_checkpoint_is_retained(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", str(tmp_path))
    chain = table(spark, EDGE_SCHEMA, list(pairwise(range(9))))
    jobs = (
        graph.chain_ends,
        graph.component_roots,
        lambda edges: graph.depths(edges.limit(1), edges),
    )
    for expected_checkpoint_count, job in enumerate(jobs, start=1):
        assert not job(chain).isEmpty()
        assert len(list(tmp_path.iterdir())) == expected_checkpoint_count
