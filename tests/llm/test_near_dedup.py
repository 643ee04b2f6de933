"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmatch.llm import near_dedup, plans
from reelmatch.llm.alignment import banded_distances
from reelmatch.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from reelmatch.llm.order_minhash import PairwiseComparator, NearDuplicateRule
from tests.llm.support import (
    edit_distance,
    random_prose,
    random_words,
    texts_table,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, load, collect_rows

RULE = NearDuplicateRule()
TOKEN_SEQUENCES = st.lists(st.integers(0, 2), max_size=25)


def is_near_duplicate(left, right):
    max_len = max(len(left), len(right))
    return (
        5 * (Counter(left) & Counter(right)).total() >= 4 * max_len
        and 5 * edit_distance(left, right) <= max_len
    )


def connected_components(ids, edges):
    component_by_id = {doc_id: doc_id for doc_id in ids}
    for edge in edges:
        low, high = sorted(component_by_id[doc_id] for doc_id in edge)
        component_by_id = {
            doc_id: low if root == high else root
            for doc_id, root in component_by_id.items()
        }
    return component_by_id.items()


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"new{seed}"] * rng.randint(0, 1)
    return words


def count_shared_bands(left, right):
    left_bands, right_bands = (
        RULE.sketches(pa.array([" ".join(left), " ".join(right)]))
        .field("bands")
        .to_pylist()
    )
    return len({*left_bands} & {*right_bands})


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(TOKEN_SEQUENCES, TOKEN_SEQUENCES, st.integers(-1, 26)),
        min_size=1,
        max_size=4,
    )
)
def test_banded_edit_distance_is_exact_within_limit(cases):
    lefts, rights = ([np.array(case[side], int) for case in cases] for side in (0, 1))
    expected = [edit_distance(left, right) for left, right, _ in cases]
    limits = np.array([limit for *_, limit in cases])
    assert (
        banded_distances(lefts, rights, limits).tolist()
        == np.where(expected <= limits, expected, -1).tolist()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from("abcdefgh"), min_size=8, max_size=90),
    st.integers(0, 7),
    st.integers(0, 70),
)
def test_verification_matches_reference_and_similarity_upper_bound_holds(
    words, num_edits, num_appended
):
    edited = apply_random_edits(words, 0, num_edits) + ["a"] * num_appended
    comparator = PairwiseComparator(
        pa.array([" ".join(words), " ".join(edited).upper()]), RULE
    )
    pair = np.array([[0], [1]])
    assert comparator.are_near(*pair).tolist() == [is_near_duplicate(words, edited)]
    [upper_bound] = comparator.similarity_bounds(*pair)
    assert (
        upper_bound
        >= 1 - edit_distance(words, edited) / max(len(words), len(edited)) - 1e-12
    )


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = ["", "a b", "a b c d e f", "a " * 30, random_prose(0, 80), "a " * 30, ""]
    assert RULE.sketches(pa.array(texts)).to_pylist() == [
        RULE.sketches(pa.array([x]))[0].as_py() for x in texts
    ]


def test_band_collision_rate_tracks_overlap_and_word_order():
    texts = [random_words(seed, 904) for seed in range(60)]
    at_threshold = np.mean([count_shared_bands(words, words[:724]) for words in texts])
    reordered = np.mean(
        [
            count_shared_bands(words, words[600:] + words[300:600] + words[:300])
            for words in texts
        ]
    )
    assert abs(at_threshold - 64 * 0.8**2) < 1.5 and abs(reordered - 64 / 3) < 1.5
    assert count_shared_bands(["a"] * 20, ["a"] * 4_000) == 0


@pytest.mark.parametrize("share", [0.03, 0.10, 0.18])
def test_recall_is_at_least_90_percent_with_scattered_edits(spark, share):
    rows, rng = [], random.Random(0)
    for seed in range(150):
        words = random_words(seed, rng.randint(100, 1_000))
        edit_indices = {*rng.sample(range(len(words)), int(share * len(words)))}
        edited = [
            f"new{index}" if index in edit_indices else word
            for index, word in enumerate(words)
        ]
        assert is_near_duplicate(words, edited)
        rows += [(seed, " ".join(words)), (1_000 + seed, " ".join(edited))]
    class_by_id = dict(collect_rows(near_duplicate_classes(texts_table(spark, rows))))
    assert all(class_by_id[doc_id] in (doc_id, doc_id - 1_000) for doc_id, _ in rows)
    assert np.mean([class_by_id[1_000 + seed] == seed for seed in range(150)]) >= 0.9


@pytest.mark.parametrize("first", [1, near_dedup.FIRST_BLOCKS])
def test_skewed_buckets_preserve_connected_components(spark, monkeypatch, first):
    for name, value in {
        "FIRST_BLOCKS": first,
        "GROWTH": 4,
        "LINKS_PER_TASK": 60,
    }.items():
        monkeypatch.setattr(near_dedup, name, value)
    passage = random_words(0, 70)
    revisions = [random_words(1, 70)]
    for seed in range(20):
        revisions.append(apply_random_edits(revisions[-1], seed, 4))
    texts = [
        *revisions,
        *(passage + random_words(seed, 12 + seed % 19) for seed in range(2, 60)),
    ]
    texts += [
        words[:-15] + random_words(-seed, 15)
        for seed, words in enumerate(texts[-20:], 100)
    ]
    random.Random(0).shuffle(texts)
    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if is_near_duplicate(*(texts[n] for n in pair))
    ]
    result_df = near_duplicate_classes(
        texts_table(spark, list(enumerate(map(" ".join, texts)))), tile_rows=8
    )
    assert_same_rows(result_df, connected_components(range(len(texts)), edges))


def test_comparisons_are_bounded_for_texts_sharing_only_a_passage(spark, monkeypatch):
    nodes_per_call = []
    original_links_in_tiles = near_dedup._links_in_tiles

    def spy_links_in_tiles(members_df, *args):
        nodes_per_call.append(
            {node for (node,) in collect_rows(members_df.select("node"))}
        )
        return original_links_in_tiles(members_df, *args)

    monkeypatch.setattr(near_dedup, "_links_in_tiles", spy_links_in_tiles)
    monkeypatch.setattr(near_dedup, "FIRST_BLOCKS", 1)
    passage = random_words(0, 60)
    texts = [
        passage + [f"own{n}x{word}" for word in range(100)] for n in range(200)
    ] + [passage]
    texts.append([*texts[7], "more"])
    result_df = near_duplicate_classes(
        texts_table(spark, list(enumerate(map(" ".join, texts)))), tile_rows=2
    )
    assert_same_rows(result_df, connected_components(range(len(texts)), [(7, 201)]))
    assert len(nodes_per_call[0]) > 190 and all(
        len(nodes) < 20 for nodes in nodes_per_call[1:]
    )


def test_handles_edge_case_rows_large_clusters_and_column_collisions(spark, tiny_tasks):
    base_words = random_words(0, 200)
    long_doc_words = random_words(1, 100_000)
    rows = [
        (None, "no id"),
        (None, "no id"),
        (1, None),
        (2, " "),
        (3, "Two words"),
        (3, "Two words"),
        (4, "two\nwords"),
        (5, "other words"),
        (6, " ".join(long_doc_words)),
        (7, " ".join(apply_random_edits(long_doc_words, 0, 200))),
        (8, " ".join(base_words[100:] + base_words[:100])),
        *(
            (100 + n, " ".join(apply_random_edits(base_words, n, n % 2)))
            for n in range(300)
        ),
    ]
    documents_df = with_clashing_columns(
        texts_table(spark, rows), "class_id", "row", "node"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [
        rows[0],
        *dict(row for row in rows if row[0] in (None, 1, 3, 5, 6, 8, 100)).items(),
    ]
    assert_same_rows(
        deduplicated_df, [(*row, "class_id", "row", "node", "a.b") for row in expected]
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(texts_table(spark, [])).count() == 0


def test_job_has_no_false_merges_and_high_recall(spark, large_data_dir):
    texts = {
        row["doc_id"]: tuple(split_words(row["text"].lower()))
        for row in load(large_data_dir, "documents")
    }
    min_id_by_text = {
        words: doc_id for doc_id, words in sorted(texts.items(), reverse=True)
    }
    bags = {
        n: [(w, k) for w, count in Counter(words).items() for k in range(count)]
        for words, n in min_id_by_text.items()
    }
    doc_freqs = Counter(word for bag in bags.values() for word in bag)
    inverted_index = defaultdict(list)
    # Prefix filter: near-duplicates share 80% of their words, so they must share 12 (or all) of these rarest words.
    for doc_id, bag in sorted(bags.items()):
        for word in sorted(bag, key=lambda word: (doc_freqs[word], word))[
            : len(bag) // 5 + 12
        ]:
            inverted_index[word].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    candidate_pairs = [
        pair
        for pair, count in overlap_counts.items()
        if count >= min(12, 0.8 * len(bags[pair[0]]))
    ]
    edges = [
        pair for pair in candidate_pairs if is_near_duplicate(*map(texts.get, pair))
    ]

    rows = collect_rows(plans.group_near_duplicates(spark, large_data_dir))
    assert sorted(row[0] for row in rows) == sorted(texts) and all(
        keep == (n == root) for n, root, keep in rows
    )
    actual = {doc_id: root for doc_id, root, _ in rows}
    expected = dict(connected_components(bags, edges))
    assert all(
        actual[doc_id] == actual[min_id_by_text[words]]
        for doc_id, words in texts.items()
    )
    assert all(expected[actual[doc_id]] == expected[doc_id] for doc_id in bags)
    num_merged = sum(actual[left] == actual[right] for left, right in edges)
    assert len(edges) > 1_000 and num_merged >= 0.99 * len(edges), (
        num_merged,
        len(edges),
    )
