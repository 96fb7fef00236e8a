"""Score text toxicity with a string-kernel classifier trained on labelled examples.

Each example is a sentence or longer text with a single label. Clean examples contain only clean
words, while toxic examples contain at least one insult at an unknown position. Training selects the
words in each toxic example whose spelling is most associated with the toxic class (its witnesses),
and fits a classifier to separate them from the most similar clean words (Andrews, Tsochantaridis
and Hofmann, "Support vector machines for multiple-instance learning", 2002). A text takes the
maximum score of its words, so a single insult is not diluted by a long document.

The classifier is trained on a bounded sample. Scoring covers every word of every text and requires
no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from tablewright.llm import arrays
from tablewright.llm.corpus import select_texts
from tablewright.llm.steps import one_heap, prepare_workers, checkpoint_step
from tablewright.llm.string_kernel import Landmarks, SubsequenceKernel, WordClassifier

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))

# Lower bound on a text's margin, also assigned to texts with no words.
_CLEAN_MARGIN = -1.0

# Longer words are excluded from training and scored in overlapping chunks of this many characters.
_MAX_WORD_LENGTH = 32

# A task clears its margin cache when it exceeds this many words.
_MAX_KNOWN_WORDS = 500_000

# Lengths of the character n-grams whose counts give the initial estimate of word toxicity.
_PIECE_LENGTHS = (4, 6, 8)

_WITNESSES_PER_EXAMPLE = 2
_ROUNDS = 3
_CLEAN_WORDS_PER_ROUND = 1000
_COST = 30.0
_OBFUSCATION_COST = 15.0
_CALIBRATION_TOXIC_WORDS = 30


def _normalize_words(texts: pa.Array) -> arrays.Words:
    """Split texts into lowercase words, removing punctuation and joining s p a c e d letters."""
    lowered = pc.utf8_lower(texts)
    punctuation = np.flatnonzero(_IS_PUNCTUATION[arrays.flat_bytes(lowered)[0]])
    stripped = arrays.delete_spans(lowered, punctuation, punctuation + 1)
    data, offsets = arrays.flat_bytes(stripped)
    is_space = data <= 0x20
    is_start = np.append(True, is_space)
    is_end = np.append(is_space, True)
    is_start[offsets] = is_end[offsets] = True
    is_single_char = ~is_space & is_start[:-1] & is_end[1:]
    gaps = np.flatnonzero(is_single_char[:-2] & is_space[1:-1] & is_single_char[2:]) + 1
    return arrays.Words(arrays.delete_spans(stripped, gaps, gaps + 1))


def _vocabulary_to_numpy(vocabulary: pa.Array) -> np.ndarray:
    return vocabulary.cast(pa.large_string()).to_numpy(zero_copy_only=False)


def _slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    batch = pa.record_batch({"text": texts.fill_null("")})
    return (
        chunk["text"] for chunk in arrays.slice_batches([batch], 2 * arrays.SLICE_BYTES)
    )


def _highest(margins: np.ndarray, rows: np.ndarray, num_rows: int) -> np.ndarray:
    max_margins = np.full(num_rows, _CLEAN_MARGIN)
    np.maximum.at(max_margins, rows, margins)
    return max_margins


def _word_margins(classifier: WordClassifier, words: np.ndarray) -> np.ndarray:
    stride = _MAX_WORD_LENGTH // 2
    chunk_counts = np.maximum((np.fromiter(map(len, words), np.int64) - 1) // stride, 1)
    word_ids = arrays.segment_ids(chunk_counts)
    chunks = words[word_ids]
    starts = arrays.concat_ranges(0, chunk_counts) * stride
    for i in np.flatnonzero(chunk_counts[word_ids] > 1):
        chunks[i] = chunks[i][starts[i] : starts[i] + _MAX_WORD_LENGTH]
    return _highest(classifier.margins(chunks), word_ids, len(words))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A word classifier with a logistic calibration that maps a text's maximum margin to a score."""

    machine: WordClassifier
    slope: float
    intercept: float

    def scores(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield an array of toxicity scores between 0 and 1 for each batch of texts."""
        margin_cache: dict[str, float] = {}
        for texts in batches:
            max_margins = [np.zeros(0)]
            for chunk in _slice_texts(texts):
                if len(margin_cache) > _MAX_KNOWN_WORDS:
                    margin_cache.clear()
                words = _normalize_words(chunk)
                vocabulary = _vocabulary_to_numpy(words.vocabulary)
                margins = np.array(
                    [margin_cache.get(word, np.nan) for word in vocabulary]
                )
                is_uncached = np.isnan(margins)
                margins[is_uncached] = _word_margins(
                    self.machine, vocabulary[is_uncached]
                )
                margin_cache.update(
                    zip(vocabulary[is_uncached], margins[is_uncached].tolist())
                )
                max_margins.append(
                    _highest(
                        margins[words.codes],
                        arrays.segment_ids(words.counts),
                        len(chunk),
                    )
                )
            yield pa.array(
                _logistic(self.slope * np.concatenate(max_margins) + self.intercept)
            )

    def score(self, text: Column) -> Column:
        """Return the toxicity score of a text column.

        Null texts and texts with no words get the minimum score. The score depends only on the
        text, so it can be applied to any table regardless of its other rows and columns.
        """
        prepare_workers(SparkSession.active())

        def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with one_heap():
                yield from self.scores(batches)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the score.
        return arrow_udf(score_toxicity, "double").asNondeterministic()(text)


class _Examples:
    """Labelled texts as bags of distinct words: example ``rows[i]`` contains ``words[codes[i]]``."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        rows = [np.zeros(0, np.int64)]
        word_arrays = [pa.array([], pa.large_binary())]
        row_offset = 0
        for chunk in _slice_texts(texts):
            words = _normalize_words(chunk)
            chunk_rows, codes = np.divmod(
                pd.unique(arrays.segment_ids(words.counts) << 32 | words.codes), 2**32
            )
            rows.append(row_offset + chunk_rows)
            word_arrays.append(words.vocabulary.take(codes))
            row_offset += len(chunk)
        encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        self.is_toxic = is_toxic
        self.rows = np.concatenate(rows)
        self.words = _vocabulary_to_numpy(encoded.dictionary)
        self.codes = encoded.indices.to_numpy()
        self.in_toxic = np.bincount(self.codes, is_toxic[self.rows])
        self.in_clean = np.bincount(self.codes, ~is_toxic[self.rows])

    def suspicion(self) -> np.ndarray:
        """Return each word's lift: its observed-to-expected count ratio in toxic examples.

        The result is the maximum over the word itself and its character n-grams.
        """
        class_ratio = self.in_toxic.sum() / self.in_clean.sum()
        lift = self.in_toxic / (class_ratio * self.in_clean + 1)
        for word_ids, codes, _ in SubsequenceKernel(_PIECE_LENGTHS, 0).subsequences(
            self.words
        ):
            ngram_ids, _ = pd.factorize(codes)
            toxic_freq, clean_freq = (
                np.bincount(ngram_ids, freq[word_ids])
                for freq in (self.in_toxic, self.in_clean)
            )
            np.maximum.at(
                lift, word_ids, (toxic_freq / (class_ratio * clean_freq + 1))[ngram_ids]
            )
        return lift

    def witnesses(self, lift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of candidate toxic words and of witnesses.

        Candidates have a lift too high to be explained by chance. Witnesses are the candidates
        that rank among the top words of at least one toxic example.
        """
        lift = np.where(self.in_toxic > 2 * self.in_clean, lift, 0)
        rows, codes = (
            column[self.is_toxic[self.rows]] for column in (self.rows, self.codes)
        )
        codes = codes[np.lexsort([-lift[codes], rows])]
        ranks = arrays.concat_ranges(0, np.bincount(rows))
        # No n-gram is likely to appear this often, exclusively in toxic examples, by chance.
        chance_bound = np.log(100 * len(self.words)) / np.log(
            (len(self.codes) + 1) / len(codes)
        )
        threshold = min(chance_bound, np.median(lift[codes[ranks == 0]]) / 2)
        is_candidate = (lift >= threshold) & (lift > 0)
        is_top_k = (
            np.bincount(
                codes[ranks < _WITNESSES_PER_EXAMPLE], minlength=len(self.words)
            )
            > 0
        )
        return is_candidate, is_candidate & is_top_k


def _top_k_indices(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    candidates = np.flatnonzero(mask)
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _obfuscate_words(toxic_words: np.ndarray, filler: str) -> list[str]:
    """Return variants with ``filler`` at each interior position, to train on gapped matches."""
    return [
        f"{word[:i]}{filler}{word[i:]}"
        for word in toxic_words
        for i in range(1, len(word))
    ]


def _fit_classifier(
    examples: _Examples, kernel: SubsequenceKernel, landmarks: int
) -> tuple[WordClassifier, np.ndarray]:
    """Fit the word classifier and return it with its margins for the training vocabulary."""
    words = examples.words
    doc_freq = examples.in_toxic + examples.in_clean
    classifier = WordClassifier(
        kernel, pd.Index([], "uint64"), np.zeros(0), _CLEAN_MARGIN
    )
    if not (examples.in_toxic.any() and examples.in_clean.any()):
        return classifier, _word_margins(classifier, words)
    scores = examples.suspicion()
    is_short = np.fromiter(map(len, words), np.int64) <= _MAX_WORD_LENGTH
    is_candidate, is_positive = (is_short & mask for mask in examples.witnesses(scores))
    if not is_positive.any():
        return classifier, _word_margins(classifier, words)

    is_clean = is_short & ~is_candidate & (examples.in_clean > 0)
    is_negative = np.zeros(len(words), bool)
    is_negative[_top_k_indices(doc_freq, is_clean, _CLEAN_WORDS_PER_ROUND)] = True
    for _ in range(_ROUNDS):
        is_negative[
            _top_k_indices(scores, is_clean & ~is_negative, _CLEAN_WORDS_PER_ROUND)
        ] = True
        toxic_words = words[_top_k_indices(doc_freq, is_positive, landmarks // 4)]
        # Use different fillers for examples and landmarks so the model does not learn the filler.
        obfuscated = _obfuscate_words(toxic_words, "#")
        landmark_words = [
            *toxic_words,
            *_obfuscate_words(toxic_words, "*")[: landmarks // 4],
        ]
        landmark_words += words[
            _top_k_indices(scores, is_negative, landmarks - len(landmark_words))
        ].tolist()
        train_mask = is_positive | is_negative
        labels = np.where(is_positive[train_mask], 1.0, -1.0)
        costs = _COST * (1 + np.log(doc_freq[train_mask]))
        classifier = Landmarks(kernel, landmark_words).fit(
            [*words[train_mask], *obfuscated],
            np.pad(labels, (0, len(obfuscated)), constant_values=1),
            np.pad(costs, (0, len(obfuscated)), constant_values=_OBFUSCATION_COST),
        )
        scores = _word_margins(classifier, words)
        is_positive |= is_candidate & (scores > 0)
    return classifier, scores


def _calibrate(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with soft targets and return the slope and intercept."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])
    coef = np.zeros(2)
    ridge = 0.01
    for _ in range(50):
        scores = _logistic(features @ coef)
        hessian = features.T @ (
            features * (scores * (1 - scores))[:, None]
        ) + ridge * np.eye(2)
        coef -= np.linalg.solve(hessian, features.T @ (scores - targets) + ridge * coef)
    return float(coef[0]), float(coef[1])


@one_heap()
def fit_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 512,
) -> ToxicityModel:
    """Fit a model on in-memory labelled sentences or texts, plus an empty text labelled clean."""
    examples = _Examples(texts, is_toxic)
    classifier, margins = _fit_classifier(examples, kernel, landmarks)
    max_margins = _highest(margins[examples.codes], examples.rows, len(is_toxic) + 1)
    # Add a few obfuscated toxic words as positives to lower the threshold where clean texts allow.
    toxic_words = examples.words[
        _top_k_indices(examples.in_toxic, margins > 1, _CALIBRATION_TOXIC_WORDS)
    ]
    obfuscated = np.array(
        _obfuscate_words(toxic_words, "#")[: is_toxic.sum() // 10], object
    )
    max_margins = np.concatenate([max_margins, _word_margins(classifier, obfuscated)])
    labels = np.concatenate([is_toxic, [False], np.ones(len(obfuscated), bool)])
    return ToxicityModel(classifier, *_calibrate(max_margins, labels))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4000, max_bytes: int = 2**24
) -> ToxicityModel:
    """Train a model on documents or sentences joined to ``toxic`` labels (0 or 1) on ``doc_id``.

    At most ``max_examples`` rows are sampled, with a quarter of that limit reserved for toxic ones.
    Examples are deduplicated, and the longest are dropped if the total exceeds ``max_bytes``. Other
    label values are ignored, and an id labelled both 0 and 1 is treated as toxic. Documents are
    read with ``select_texts``.

    If either class is missing, all texts get the same score. That score is below 0.5 unless there
    were several examples, all of them toxic.
    """
    texts = select_texts(docs)
    doc_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
    )
    max_toxic = max_examples // 4
    sampled_labels = (
        doc_labels.where("is_toxic")
        .limit(max_toxic)
        .union(doc_labels.where("not is_toxic").limit(max_examples - max_toxic))
    )
    sample = texts.join(broadcast(checkpoint_step(sampled_labels, "drawn")), "doc_id")
    sample = checkpoint_step(
        sample.groupBy("text", "is_toxic").agg(F.min("doc_id").alias("doc_id")),
        "examples",
    )

    sizes = sorted(sample.select(octet_length("text"), "doc_id").collect())
    running_bytes = accumulate(size for size, _ in sizes)
    excluded_ids = [
        doc_id for (_, doc_id), total in zip(sizes, running_bytes) if total > max_bytes
    ]
    train_table = (
        sample.where(~col("doc_id").isin(excluded_ids)).toArrow().sort_by("doc_id")
    )
    return fit_model(
        train_table["text"].combine_chunks(), train_table["is_toxic"].to_numpy()
    )
