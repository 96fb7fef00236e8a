"""Tests for encoding, packing and token files, using full-text tokenization as the reference."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tablewright.llm import tokens
from tablewright.llm.packing import pack_by_length
from tablewright.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tablewright.llm.tokens import Encoder, vocabulary_file
from tests.llm.support import (
    SMALL_BATCH_CONFIG,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_words,
)
from tests.support import settings

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = [*" \n\t\x1f\x85  　.,'aZ7éΣ中́…", " the", "'s", "  ", "<|endoftext|>"]

TEXTS = EDGE_CASE_TEXTS | {
    n: " ".join(generate_random_words(random.Random(n), n**2))
    for n in (*range(25), 150)
}


@cache
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_with_reference_tokenizer(encoder: Encoder, text: str | None) -> list[int]:
    return [
        *tokenizer(encoder.path).encode(text or "", add_special_tokens=False).ids,
        encoder.end_id,
    ]


def assert_matches_reference_tokenizer(encoder: Encoder, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]]
    assert actual == [encode_with_reference_tokenizer(encoder, text) for text in texts]


@pytest.mark.parametrize("name", VOCABULARIES)
@example_settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
def test_per_word_encoding_matches_reference(name, texts):
    assert_matches_reference_tokenizer(Encoder(vocabulary_file(name), end_id=1), texts)


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_KNOWN_BYTES", 500)
    for text in TEXTS.values():
        assert_matches_reference_tokenizer(
            Encoder(vocabulary_file(VOCABULARIES[0]), 0), [text or ""]
        )


def test_context_dependent_tokenizer_encodes_full_texts(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(vocabulary_file(VOCABULARIES[0]))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(f"{tmp_path}/prefixing.json")
    assert_matches_reference_tokenizer(
        Encoder(f"{tmp_path}/prefixing.json", 0), ["One, two. Three"]
    )


def test_packing_splits_each_document_into_power_of_two_sequences(spark, tmp_path):
    encoder = Encoder(vocabulary_file(VOCABULARIES[0]), end_id=0)
    rows = pack_by_length(
        create_documents_df(spark, TEXTS), encoder, 64, f"{tmp_path}/buckets"
    ).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
        f"length={2**n}" for n in range(7)
    }

    tokens_by_doc = defaultdict(list)
    lengths_by_doc = defaultdict(list)
    for row in sorted(rows):
        assert row.start == len(tokens_by_doc[row.doc_id]) and 4 * row.length == len(
            row.ids
        )
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
        lengths_by_doc[row.doc_id, row.doc_tokens].append(row.length)
    assert tokens_by_doc == {
        doc_id: encode_with_reference_tokenizer(encoder, text)
        for doc_id, text in TEXTS.items()
    }
    for (_, size), lengths in lengths_by_doc.items():
        assert lengths == [64] * (size // 64) + [
            2**n for n in range(5, -1, -1) if size & 2**n
        ]


def test_max_sequence_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_by_length(
            create_documents_df(spark, TEXTS),
            Encoder(vocabulary_file(VOCABULARIES[0]), 0),
            1000,
        )


@pytest.mark.parametrize(("end_id", "id_type"), [(1, np.uint16), (70_000, np.uint32)])
def test_token_files_round_trip_documents_and_sequences(
    spark, tmp_path, end_id, id_type
):
    output_dir = tmp_path / "my tokens"
    encoder = Encoder(vocabulary_file(VOCABULARIES[1]), end_id)
    with settings(
        spark,
        {
            **SMALL_BATCH_CONFIG,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        write_token_files(
            create_documents_df(spark, TEXTS),
            str(output_dir),
            encoder,
            length=96,
            batch_rows=5,
        )
    assert len(list(output_dir.glob("*.arrows"))) == 4
    # Simulate a partial file left behind by a lost task.
    (output_dir / "from-0-lost.arrows").write_bytes(b"half a file")

    expected, token_stream = [], []
    for doc_id, text in sorted(TEXTS.items()):
        token_ids = encode_with_reference_tokenizer(encoder, text)
        expected.append(
            (
                doc_id,
                len(token_stream),
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
            )
        )
        token_stream += token_ids
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == expected

    reader = TokenSequences(str(output_dir))
    baseline_bytes = pa.total_allocated_bytes()
    sequences = list(reader)
    assert pa.total_allocated_bytes() <= baseline_bytes
    assert all(
        ids.dtype == id_type and len(ids) == len(mask) == 96 for ids, mask in sequences
    )
    assert (
        np.concatenate([ids[np.asarray(mask)] for ids, mask in sequences]).tolist()
        == token_stream
    )
    assert sum(mask.false_count > 0 for _, mask in sequences) <= 4

    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, TEXTS), str(output_dir), encoder)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    empty_df = create_documents_df(spark, {})
    encoder = Encoder(vocabulary_file(VOCABULARIES[1]), 1)
    write_token_files(empty_df, str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert len(TokenSequences(str(tmp_path))) == 0
    assert pack_by_length(empty_df, encoder).collect() == []
