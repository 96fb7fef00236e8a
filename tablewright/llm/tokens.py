"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library.

Most tokenizers split on whitespace and punctuation before applying merges, and words repeat heavily
within a corpus. Each worker therefore encodes a word once and caches the result, which produces the
same ids several times faster.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewright.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Bytes of text to encode per batch.
ENCODE_BATCH_BYTES = 2**21

# When a worker's cached words exceed this size, the less frequently used half is evicted.
_MAX_KNOWN_BYTES = 2**24

# Limit texts per call because the library uses about a kilobyte of memory for each one.
_TEXTS_PER_CALL = 2_000

# Lead bytes of UTF-8 characters that may be whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Per-word encoding is used only if it matches full-text encoding on this text and all added tokens.
_PROBE_TEXT = "It's a test, e.g. of the U.S.A.,  isn't it...\n\n Été, 3.14 x.\ty   中文 Σας. a,b.\n"


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets at text boundaries, leading spaces, and trailing commas or periods."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _CachingTokenizer:
    """A tokenizer wrapper that caches token ids by word."""

    def __init__(self, path: str, specials_as_text: bool):
        # Each task has one core, so extra threads would only use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = specials_as_text
        self._words = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = [
            _PROBE_TEXT,
            *[f"a  {token} b{token}." for token in added_tokens],
        ]
        self._splits_words = np.array_equal(
            self._whole(probe_texts)[0], self._by_word(pa.array(probe_texts))[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._by_word(texts)
            if self._splits_words
            else self._whole(texts.to_pylist())
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            lengths
        )

    def _ids_of(self, cache_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return self._ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)

    def _forget_rare_words(self) -> None:
        top_indices = np.argsort(-self._uses)[: len(self._uses) // 2]
        self._ids, self._offsets = self._ids_of(top_indices)
        self._words, self._uses = self._words.take(top_indices), self._uses[top_indices]

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        while self._words.nbytes > _MAX_KNOWN_BYTES:
            self._forget_rare_words()
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        codes = encoded.indices.to_numpy()
        # Build the hash table on the batch's distinct words, as it is far smaller than the cache's.
        hits = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._whole(
            misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return cache_indices[codes]

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flat_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        ids, offsets = self._ids_of(self._numbers_of(binary_array(data, word_offsets)))
        return ids, offsets[np.searchsorted(word_offsets, text_offsets)]


_load = lru_cache(maxsize=1)(_CachingTokenizer)


@dataclass(frozen=True)
class Encoder:
    """Encodes documents with the tokenizer file at ``path`` and appends ``end_id`` to each.

    The file must exist on every executor. Special token strings in a text are encoded as special
    tokens unless ``specials_as_text`` is set.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, and the per-text offsets."""
        ids, offsets = _load(self.path, self.specials_as_text).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def highest_id(self) -> int:
        """Return an inclusive upper bound on the token ids that ``encode`` can produce."""
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())
