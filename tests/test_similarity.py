"""Test that the similarity join returns the same pairs as a brute-force all-pairs comparison."""

import random

import pytest

from reelmatch.operators.similarity import find_similar_pairs
from tests.support.compare import assert_same_rows
from tests.support.rows import table


def trigrams(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


def make_text_variants():
    """Generate text variants ranging from too short for a trigram to too long for trigram-pair join keys."""
    rng = random.Random(5)
    texts = {"", "aa", "aaa", "aaaa", "aaab", "abab", "baba"}
    for length in [*range(2, 20), *range(55, 100, 4), 400]:
        original = "".join(rng.choices("abcdefgh 🎬", k=length))
        for _ in range(8):
            position = rng.randrange(length)
            texts.add(
                original[:position] + rng.choice(["", "x"]) + original[position + 1 :]
            )
            texts.add(original[: length - position // 2])
    return [(text, rng.random() < 0.5) for text in sorted(texts)]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similarity_join_matches_brute_force(spark, tiny_tasks, threshold):
    texts = make_text_variants()
    ngrams = {text: trigrams(text) for text, _ in texts}
    scored_pairs = [
        (
            left,
            right,
            len(ngrams[left] & ngrams[right]) / len(ngrams[left] | ngrams[right]),
        )
        for left, left_is_right in texts
        for right, is_right in texts
        if is_right and not left_is_right and ngrams[left]
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    actual = find_similar_pairs(
        table(spark, "text string, is_right boolean", texts), "is_right", threshold
    )
    assert expected
    assert_same_rows(actual, expected)
