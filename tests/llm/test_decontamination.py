"""Test phrase search, proximity search and contamination metrics against a brute-force scan."""

from __future__ import annotations

import random
import re

import pytest

from tablewright.llm.decontamination import measure_contamination
from tablewright.llm.positional_index import build_index, find_phrases
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import assert_same_rows, create_df

BENCHMARK_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def matches(words: list[str], phrase: list[str], slop: int):
    for start in (
        pos for pos, word in enumerate(words) if phrase and word == phrase[0]
    ):
        remaining = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            remaining = remaining[word == remaining[0] :]
            if not remaining:
                yield start, end, end - start - len(phrase)
                break


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("slop", [0, 2])
def test_finds_each_phrase_match_exactly_once(spark, tmp_path, slop):
    rng = random.Random(8)
    texts = EDGE_CASE_TEXTS | {
        n: " ".join(rng.choices("aaaabbcd", k=rng.randrange(60))) for n in range(30)
    }
    phrases = [rng.choices("abcd", k=rng.randrange(1, 6)) for _ in range(25)]
    phrases += [[], None, ["a", "absent"]]
    index = build_index(create_documents_df(spark, texts), f"{tmp_path}/index")
    actual = find_phrases(
        index,
        create_df(spark, enumerate(phrases), "phrase_id int, terms array<string>"),
        slop,
    )
    expected = [
        (phrase_id, doc_id, *match)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in texts.items()
        for match in matches(extract_terms(text), phrase, slop)
    ]
    assert_same_rows(actual, expected)


def test_contamination_matches_brute_force_scan(spark):
    rng = random.Random(9)
    leaked = generate_random_words(rng, 30, 50)
    items = [
        (10, " ".join(leaked)),
        (9, "-".join(leaked[5:25])),
        (9, "-".join(leaked[5:25])),
    ]
    items += [(2, "École, d'été!"), (3, None), (4, "?!"), (None, "One")]
    texts = EDGE_CASE_TEXTS | {
        1: " ".join(generate_random_words(rng, 247) + leaked[:13]),
        2: " ".join(generate_random_words(rng, 248) + leaked[:13]),
        3: " ".join(leaked[:12]),
        4: "_\n".join(leaked * 2).upper(),
        5: "à l'École d été",
        6: "à l'école d été",
        7: " ".join(generate_random_words(rng, 40_000) + leaked[3:]),
    }

    expected = []
    for doc_id, text in texts.items():
        words = extract_terms(text)
        hits = set()
        item_ids = set()
        for item_id, item in (
            (item_id, extract_terms(item)) for item_id, item in items
        ):
            for offset in range(max(len(item) - 12, 1)):
                for start, end, _ in matches(words, item[offset : offset + 13], 0):
                    hits.update(range(start, end))
                    item_ids.add(item_id)
        is_contaminated = bool(hits) and 20 * len(hits) >= len(words)
        expected.append(
            (doc_id, len(words), len(hits), sorted(item_ids - {None}), is_contaminated)
        )
    assert [row[0] for row in expected if row[-1]] == [-5, 1, 4, 5]
    assert_same_rows(
        measure_contamination(
            create_documents_df(spark, texts), create_df(spark, items, BENCHMARK_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("texts", "items", "expected"),
    [({}, [(1, "a")], []), ({1: "a b"}, [], [(1, 2, 0, [], False)])],
)
def test_handles_empty_documents_or_benchmark(spark, texts, items, expected):
    assert_same_rows(
        measure_contamination(
            create_documents_df(spark, texts), create_df(spark, items, BENCHMARK_SCHEMA)
        ),
        expected,
    )
