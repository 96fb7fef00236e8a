"""Test word-level and byte-level substring deduplication against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import anchors, repeated_bytes, repeated_phrases
from tablewright.llm.corpus import select_texts
from tablewright.llm.suffix_array import maximal_repeats
from tests.llm.support import (
    SMALL_BATCH_CONFIG,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import assert_same_rows, settings

SHORT_BYTES = st.lists(st.sampled_from(b"\x00a\xff"), max_size=14).map(bytes)


def build_repetitive_corpus() -> dict[int, str | None]:
    rng = random.Random(1)
    source = generate_random_words(rng, 400)
    footer = generate_random_words(rng, 12)
    texts = dict(EDGE_CASE_TEXTS)
    for doc_id in range(60):
        words = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(source))
            words += (
                generate_random_words(rng, rng.randrange(9))
                + source[start : start + rng.randrange(70)]
            )
        words += footer if doc_id % 2 else []
        texts[doc_id] = "".join(
            word + rng.choice([" "] * 30 + ["\n", "\t "]) for word in words
        )
    texts |= dict.fromkeys(range(100, 120), " ".join(generate_random_words(rng, 40)))
    texts |= {200: "ha " * 36, 201: "é" * 80, 202: "ãé" + "é" * 30, 203: "x y z " * 30}
    texts[300] = " ".join(generate_random_words(rng, 30_000))
    texts[301] = texts[300][40_000:60_000]
    return texts


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(positions)
        for masked, positions in groupby(range(len(mask)), mask.__getitem__)
        if masked
    ]
    return [(positions[0], positions[-1] + 1) for positions in runs]


def compute_repeat_mask(tokens, window_size: int, is_repeat) -> list[bool]:
    mask = [False] * len(tokens)
    for start in range(len(tokens) - window_size + 1):
        if is_repeat(tokens[start : start + window_size]):
            mask[start : start + window_size] = [True] * window_size
    return mask


def index_window_positions(tokens_by_doc: dict, window_size: int) -> dict:
    positions = defaultdict(list)
    for doc_id, tokens in sorted(tokens_by_doc.items()):
        for start in range(len(tokens) - window_size + 1):
            positions[tokens[start : start + window_size]].append((doc_id, start))
    return positions


@given(st.lists(SHORT_BYTES, min_size=1, max_size=5), st.integers(1, 7))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(texts, window_size):
    runs = anchors.byte_runs(pa.array(texts), window_size)
    data = b"".join(texts)
    window_counts, anchor_by_window = Counter(), {}
    for start, end, anchor in zip(runs.starts, runs.ends, runs.anchors):
        windows = [
            data[pos : pos + window_size] for pos in range(start, end - window_size + 1)
        ]
        assert len(set(windows)) == len(windows) > 0
        assert all(
            anchor_by_window.setdefault(content, anchor) == anchor
            for content in windows
        )
        window_counts.update(windows)
    index = index_window_positions(dict(enumerate(texts)), window_size)
    assert window_counts == {
        content: len(positions) for content, positions in index.items()
    }


@given(
    st.dictionaries(
        SHORT_BYTES.filter(lambda s: s[1:]), st.booleans(), min_size=1, max_size=4
    )
)
def test_maximal_repeats_match_brute_force(is_repeated):
    strings = list(is_repeated)
    occurrences = defaultdict(list)
    for string_id, string in enumerate(strings):
        for copy in range(1 + is_repeated[string]):
            padded = [("start", string_id, copy), *string, ("end", string_id, copy)]
            for start in range(len(string)):
                for end in range(start + 2, len(string) + 1):
                    span = (string_id, start, end - start)
                    occurrences[string[start:end]].append(
                        (span, padded[start], padded[end + 1])
                    )
    expected = [
        sorted(set(spans))
        for spans, preceding, following in (
            zip(*entries) for entries in occurrences.values()
        )
        if len(set(preceding)) > 1 and len(set(following)) > 1
    ]

    suffix_counts = np.array([len(string) - 1 for string in strings])
    actual = maximal_repeats(
        pa.array(strings), suffix_counts, np.array(list(is_repeated.values())), 2
    )
    groups = groupby(np.column_stack(actual).tolist(), lambda row: row[0])
    assert sorted(
        sorted(tuple(row[1:]) for row in rows) for _, rows in groups
    ) == sorted(expected)


@pytest.mark.parametrize(("window", "layout"), [(35, {}), (4, SMALL_BATCH_CONFIG)])
def test_removes_all_occurrences_of_repeated_phrases(spark, window, layout):
    texts = build_repetitive_corpus()
    words_by_doc = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    index = index_window_positions(words_by_doc, window)
    with settings(spark, layout):
        rows = repeated_phrases.remove_repeated_phrases(
            create_documents_df(spark, texts), window
        ).collect()

    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        words = words_by_doc[row.doc_id]
        mask = compute_repeat_mask(words, window, lambda ngram: len(index[ngram]) > 1)
        assert (row.n_words, row.n_removed, row.spans) == (
            len(words),
            sum(mask),
            mask_to_spans(mask),
        )
        assert row.text.encode().split() == [
            word for word, masked in zip(words, mask) if not masked
        ]
        assert row.n_removed or row.text == (texts[row.doc_id] or "")


def test_each_repeated_window_appears_in_one_passage_with_its_count(spark):
    texts = build_repetitive_corpus()
    words_by_doc = {
        doc_id: tuple((text or "").split()) for doc_id, text in texts.items()
    }
    expected = [
        (ngram, len(positions))
        for ngram, positions in index_window_positions(words_by_doc, 9).items()
        if positions[1:]
    ]
    actual = []
    passages = repeated_phrases.recurring_passages(create_documents_df(spark, texts), 9)
    for passage, n_words, count in passages.collect():
        words = passage.split()
        actual += [(words[start : start + 9], count) for start in range(n_words - 8)]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("length", "layout"), [(50, {}), (17, SMALL_BATCH_CONFIG)])
def test_removes_byte_sequences_seen_in_earlier_documents(spark, length, layout):
    texts = build_repetitive_corpus()
    bytes_by_doc = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    index = index_window_positions(bytes_by_doc, length)
    with settings(spark, layout):
        rows = repeated_bytes.remove_repeated_bytes(
            create_documents_df(spark, texts), length
        ).collect()

    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, n_bytes, n_removed, spans, deduplicated in rows:
        doc_bytes = bytes_by_doc[doc_id]
        mask = compute_repeat_mask(
            doc_bytes,
            length,
            lambda window, current_id=doc_id: index[window][0][0] < current_id,
        )
        assert (n_bytes, n_removed, spans) == (
            len(doc_bytes),
            sum(mask),
            mask_to_spans(mask),
        )
        assert deduplicated == bytes(
            byte for byte, masked in zip(doc_bytes, mask) if not masked
        )


def test_repeat_group_includes_non_adjacent_occurrences(spark):
    texts = {doc_id: f"{doc_id}<the same>{doc_id}" for doc_id in range(1, 8)}
    texts[9] = "a<the same>b<the same>c"
    positions = [*[(doc_id, 1) for doc_id in range(1, 8)], (9, 1), (9, 12)]
    expected = [(1, 1, 10, 9, *pos) for pos in positions]
    assert_same_rows(
        repeated_bytes.repeat_groups(create_documents_df(spark, texts), 10), expected
    )


@pytest.mark.parametrize("layout", [{}, SMALL_BATCH_CONFIG])
def test_long_repeat_forms_one_group_and_groups_include_all_occurrences(spark, layout):
    texts = build_repetitive_corpus()
    bytes_by_doc = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    index = index_window_positions(bytes_by_doc, 30)
    groups = defaultdict(list)
    covered = set()
    with settings(spark, layout):
        for row in repeated_bytes.repeat_groups(
            create_documents_df(spark, texts), 30
        ).collect():
            groups[row[:4]].append((row.doc_id, row.start))
            covered.update(
                (row.doc_id, row.start + offset) for offset in range(row.length - 29)
            )

    assert (300, 40_000, 20_000, 2) in groups and (
        100,
        0,
        len(bytes_by_doc[100]),
        20,
    ) in groups
    for (doc_id, start, length, count), actual in groups.items():
        repeat = bytes_by_doc[doc_id][start : start + length]
        expected = [
            (doc, pos)
            for doc, pos in index[repeat[:30]]
            if bytes_by_doc[doc].startswith(repeat, pos)
        ]
        assert (sorted(actual), count, (doc_id, start)) == (
            expected,
            len(expected),
            expected[0],
        )
    assert covered == {
        pos for positions in index.values() if positions[1:] for pos in positions
    }


def test_byte_deduplication_preserves_schema_and_utf8_boundaries(spark):
    shared = "a passage that is shared"
    docs = create_documents_df(
        spark, {1: f"é{shared}é", 2: f"x©{shared}èy", 3: shared, 4: None, 5: ""}
    )
    cleaned = repeated_bytes.without_repeated_bytes(docs, 20)
    assert cleaned.dtypes == docs.dtypes
    expected = [
        (1, f"é{shared}é", "extra"),
        (2, "xy", "extra"),
        (4, None, "extra"),
        (5, "", "extra"),
    ]
    assert_same_rows(cleaned.select("doc_id", "text", "kept"), expected)


@pytest.mark.parametrize(
    "operator",
    [
        repeated_phrases.remove_repeated_phrases,
        repeated_bytes.remove_repeated_bytes,
        repeated_bytes.repeat_groups,
    ],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, {})).collect() == []


def test_runs_from_duplicate_texts_are_packed_into_few_shuffle_blocks(spark):
    rng = random.Random(2)
    # Synthetic texts of random hex digits, each appearing twice.
    texts = [rng.randbytes(5_000).hex() for _ in range(10)] * 2
    docs = select_texts(create_documents_df(spark, dict(enumerate(texts))))
    shuffled, _ = repeated_bytes._recurring_runs(docs, 50)
    assert shuffled.count() < 100
    removed_counts = repeated_bytes.remove_repeated_bytes(docs).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(removed_counts, enumerate([0] * 10 + [10_000] * 10))
