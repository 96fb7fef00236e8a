"""Test that the corpus CLI commands read their inputs and write their results."""

from __future__ import annotations

import pytest

from tablewright.llm import cli
from tablewright.llm.token_files import TokenSequences
from tablewright.llm.tokens import vocabulary_file
from tests.support import assert_same_rows, create_df

TEXTS = [(1, "the cat sat on the mat"), (2, "so the cat sat on the mat"), (3, "a dog")]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    create_df(spark, TEXTS, "doc_id long, text string").write.parquet(f"{tmp_path}/in")
    return lambda command, *args: cli.main(
        [command, f"{tmp_path}/in", f"{tmp_path}/out", *args]
    )


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("cut-bytes --bytes 10", "text", [TEXTS[0][1], "so ", "a dog"]),
        ("cut-phrases --words 4", "text", ["", "so ", "a dog"]),
        ("list-repeats --bytes 10", "length", [22, 22]),
        ("shard --shards 1", "slot", [0, 1, 2]),
    ],
)
def test_command_writes_parquet(spark, tmp_path, run, line, column, expected):
    run(*line.split())
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").select(column), zip(expected)
    )


def test_writes_token_files_for_data_loader(tmp_path, run):
    tokenizer_path = vocabulary_file("byte_bpe_50k.json")
    run(
        "write-tokens",
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "50256",
        "--length",
        "4",
    )
    assert (
        sum(mask.true_count for _, mask in TokenSequences(f"{tmp_path}/out"))
        == 7 + 8 + 3
    )
