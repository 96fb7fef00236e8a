"""Test sketches against exact Jaccard similarity, and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import setsketch
from tablewright.llm.near_duplicates import Similarity, near_duplicate_groups
from tests.llm.support import (
    SMALL_BATCH_CONFIG,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import assert_same_rows, settings


def sketches(sets: np.ndarray, num_registers: int = 160) -> np.ndarray:
    row_indices = np.repeat(np.arange(len(sets)), sets.shape[1])
    return setsketch.sketch(sets.ravel(), row_indices, len(sets), num_registers)


def generate_random_sets(count: int, size: int) -> np.ndarray:
    return np.random.default_rng(size).integers(
        2**64, size=(count, size), dtype=np.uint64
    )


def test_merged_sketches_equal_sketch_of_union():
    sets = generate_random_sets(20, 900)
    merged = setsketch.merge(sketches(sets[:, :3]), sketches(sets[:, 1:]))
    assert np.array_equal(merged, sketches(sets))
    assert not sketches(sets[:, :0]).any()


@pytest.mark.parametrize(
    ("only_one", "both", "only_other"), [(0, 3, 1), (50, 300, 50), (500, 200, 100)]
)
def test_jaccard_estimate_is_unbiased_and_within_minhash_error(
    only_one, both, only_other
):
    sets = generate_random_sets(500, only_one + both + only_other)
    left = sets[:, : only_one + both]
    right = sets[:, only_one:]
    sizes = [np.full(len(sets), side.shape[1]) for side in (left, right)]
    true_jaccard = both / sets.shape[1]
    estimates, evidence = setsketch.estimate_jaccard(
        sketches(left), sketches(right), *sizes, 0.75
    )
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert estimates.std() <= 1.1 * np.sqrt(true_jaccard * (1 - true_jaccard) / 160)
    assert (evidence < 16).all() if true_jaccard >= 0.75 else (evidence > 16).all()


def build_near_duplicate_corpus() -> dict[int, str | None]:
    rng = random.Random(2)

    def mutate(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            generate_random_words(rng, 1)[0] if pos in positions else word
            for pos, word in enumerate(words)
        ]

    original, chain, footer, long_text = (
        generate_random_words(rng, count) for count in (120, 150, 60, 30_000)
    )
    texts = [mutate(original, rng.randrange(7)) for _ in range(90)]
    texts += [chain[start : start + 60] for start in range(0, 90, 8)]
    texts += [
        generate_random_words(rng, rng.randrange(5, 40)) + footer for _ in range(60)
    ]
    texts += [
        long_text,
        mutate(long_text, 300),
        chain[:7],
        chain[:8],
        chain[:9],
        ["É"],
        ["é"],
    ]
    texts += [["Two", "WORDS"], ["two\n", "words"], ["words", "two"], *[original] * 40]
    rng.shuffle(texts)
    return EDGE_CASE_TEXTS | {
        doc_id: " ".join(words) for doc_id, words in enumerate(texts)
    }


def compute_groups_brute_force(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[start : start + 5] for start in range(max(len(words) - 4, 1))
        } - {()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(components[n]), n == min(components[n]))
        for n in texts
    ]


@pytest.mark.parametrize(
    ("rule", "layout"),
    [
        (Similarity(), {}),
        (Similarity(tile_size=4, crowded_pairs=40), SMALL_BATCH_CONFIG),
    ],
)
def test_groups_match_all_pairs_comparison(spark, rule, layout):
    texts = build_near_duplicate_corpus()
    with settings(spark, layout):
        assert_same_rows(
            near_duplicate_groups(create_documents_df(spark, texts), rule),
            compute_groups_brute_force(texts),
        )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, {})).collect() == []


def test_groups_pairs_exactly_at_low_threshold(spark):
    rng, texts = random.Random(8), {}
    for pair in range(100):
        # The two texts share 30 of the 100 shingles in their union.
        shared = generate_random_words(rng, 34, 10**9)
        texts |= {
            2 * pair + side: " ".join(shared + generate_random_words(rng, 35, 10**9))
            for side in (0, 1)
        }
    groups = near_duplicate_groups(create_documents_df(spark, texts), Similarity(30))
    actual = {row.doc_id: row.component_id for row in groups.collect()}
    assert actual == {doc_id: doc_id - doc_id % 2 for doc_id in texts}


def test_lsh_bands_bound_false_negative_rate_at_every_threshold():
    for config in map(Similarity, range(1, 101)):
        assert (
            1 - (config.percent / 100) ** config.band_registers
        ) ** config.bands < 1e-6
    assert (Similarity().bands, Similarity().band_registers) == (40, 4)
    with pytest.raises(ValueError, match="from 1 to 100"):
        Similarity(0)
