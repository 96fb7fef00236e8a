"""Test the string kernel against its definition and the toxicity model on held-out labels.

All sentences and insults are synthetic test data.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.llm import queries, toxicity
from tablewright.llm.corpus import read_corpus
from tablewright.llm.string_kernel import Landmarks, SubsequenceKernel
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support import create_df, get_sample_data_dir

INSULTS = ["blockhead", "nitwit", "numbskull", "dunderhead"]
NON_TOXIC_WORDS = (
    """you are a such what the my neighbour friend teacher kind clever head block number
skill with witty night under thunder garden window really never always bring lovely
dinner""".split()
)


def create_labelled_dfs(
    spark, texts: dict[int, str | None], labels: dict[int, int | None]
):
    return create_documents_df(spark, texts), create_df(
        spark, [*labels.items()] * 2, "doc_id long, toxic int"
    )


def scores(spark, model, texts) -> list[float]:
    df = create_df(spark, enumerate(texts), "score long, text string")
    return [
        row[1] for row in sorted(df.select("score", model.score(col("text"))).collect())
    ]


def test_kernel_matches_gap_weighted_subsequence_definition():
    kernel = SubsequenceKernel((2, 3), 2, 0.5)
    words = ["a", "cat", "cart", "été", "banana", "bandana"]

    def extract_features(word: str) -> dict[str, float]:
        weights, sum_squares = Counter(), 0
        for indices in (
            *combinations(range(len(word) + 2), 2),
            *combinations(range(len(word) + 2), 3),
        ):
            if (gaps := indices[-1] - indices[0] + 1 - len(indices)) <= 2:
                weights["".join(f" {word} "[i] for i in indices)] += 0.5**gaps
                sum_squares += 0.25**gaps
        return {
            subsequence: weight / sum_squares**0.5
            for subsequence, weight in weights.items()
        }

    features = list(map(extract_features, words))
    expected = [
        [sum(a[s] * b.get(s, 0) for s in a) for b in features[1:]] for a in features
    ]
    assert Landmarks(kernel, words[1:]).kernel_values(words) == pytest.approx(
        np.array(expected)
    )


@pytest.fixture(scope="module")
def sentence_model(spark):
    rng = random.Random(5)
    labels = {doc_id: int(doc_id % 4 == 0) for doc_id in range(400)}
    texts = {
        doc_id: " ".join(
            rng.choices(NON_TOXIC_WORDS, k=6) + rng.choices(INSULTS, k=label)
        )
        + "."
        for doc_id, label in labels.items()
    }
    return toxicity.train_toxicity(
        *create_labelled_dfs(
            spark, EDGE_CASE_TEXTS | texts, labels | {-7: 1, -5: None, 999: 1}
        )
    )


def test_detects_obfuscated_insults(spark, sentence_model):
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "blockxhead",
        "numbbskull",
        "dunderheeead",
    ]
    assert (
        min(
            scores(
                spark, sentence_model, [f"you {insult} you" for insult in obfuscated]
            )
        )
        >= 0.5
    )
    assert (
        max(
            scores(
                spark, sentence_model, ["witty head teacher", "knitting by the dunes"]
            )
        )
        < 0.5
    )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(
    spark, sentence_model
):
    long_text = "a lovely garden " * 200_000
    *non_toxic_scores, toxic_score = scores(
        spark,
        sentence_model,
        [*EDGE_CASE_TEXTS.values(), "x" * 50_000, long_text, long_text + "nitwit"],
    )
    assert (
        all(0 <= score < 0.5 for score in non_toxic_scores) and 0.5 <= toxic_score <= 1
    )


@pytest.mark.parametrize(("label", "is_toxic"), [(None, False), (0, False), (1, True)])
def test_empty_or_single_class_training_set_gives_constant_score(
    spark, label, is_toxic
):
    texts = dict(enumerate(NON_TOXIC_WORDS)) if label is not None else {}
    model = toxicity.train_toxicity(
        *create_labelled_dfs(spark, texts, dict.fromkeys(texts, label))
    )
    (score,) = set(scores(spark, model, ["nitwit", "you", None]))
    assert (score >= 0.5) == is_toxic and scores(spark, model, []) == []


def test_training_sample_respects_example_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_model", lambda texts, is_toxic: texts.to_pylist()
    )
    texts = {doc_id: f"text {doc_id:05}" for doc_id in range(300)}
    inputs = create_labelled_dfs(spark, texts, {doc_id: doc_id % 2 for doc_id in texts})
    assert len(toxicity.train_toxicity(*inputs, max_examples=40)) == 40
    assert len(toxicity.train_toxicity(*inputs, max_bytes=255)) == 25


def test_predicts_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, scored_df.filter("held_out").select("toxic", "predicted").collect())
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
