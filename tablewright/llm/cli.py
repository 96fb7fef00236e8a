"""Prepare a corpus for training. Each command reads Parquet and writes to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from tablewright.llm.decontamination import measure_contamination
from tablewright.llm.near_duplicates import Similarity, near_duplicate_groups
from tablewright.llm.packing import pack_by_length
from tablewright.llm.repeated_bytes import repeat_groups, without_repeated_bytes
from tablewright.llm.repeated_phrases import remove_repeated_phrases
from tablewright.llm.sharding import assign_shards, write_shards
from tablewright.llm.token_files import write_token_files
from tablewright.llm.tokens import Encoder
from tablewright.llm.toxicity import train_toxicity
from tablewright.llm.url_lists import flag_blocked_captures
from tablewright.llm.voronoi_search import quantize, top_inner_products
from tablewright.session import start_session


def _cut_phrases(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove every occurrence of the passages that occur twice."""
    return remove_repeated_phrases(docs, args.words)


def _cut_bytes(docs: DataFrame, args: Namespace) -> DataFrame:
    """Remove the byte strings that an earlier document has too."""
    return without_repeated_bytes(docs, args.bytes)


def _list_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """List the repeated byte strings, each with all its occurrences."""
    return repeat_groups(docs, args.bytes)


def _group_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Give each document its group of near duplicates."""
    return near_duplicate_groups(docs, Similarity(args.percent))


def _score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's toxicity, learned from the labels of some of them."""
    model = train_toxicity(
        docs, docs.sparkSession.read.parquet(args.labels), args.max_examples
    )
    return docs.withColumn("toxicity", model.score(col("text")))


def _judge_urls(captures: DataFrame, args: Namespace) -> DataFrame:
    """Add whether a dated list had each URL blocked when it was fetched."""
    return flag_blocked_captures(
        captures, captures.sparkSession.read.parquet(args.entries)
    )


def _find_contamination(docs: DataFrame, args: Namespace) -> DataFrame:
    """Measure how much of each document is quoted from a benchmark."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return measure_contamination(docs, benchmark, args.words, args.percent, args.slop)


def _search(embeddings: DataFrame, args: Namespace) -> DataFrame:
    """Find the embeddings that have the highest inner products with each query."""
    queries, candidates = (
        quantize(table, "vec_id", "embedding", args.scale)
        for table in (embeddings.sparkSession.read.parquet(args.queries), embeddings)
    )
    return top_inner_products(queries, candidates, args.top)


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Shuffle the documents into shards of nearly equal bytes."""
    key = xxhash64("text")
    size = octet_length("text")
    write_shards(
        assign_shards(docs, args.shards, key, col("doc_id"), size), args.output
    )


def _pack(docs: DataFrame, args: Namespace) -> None:
    """Cut the documents into sequences whose lengths are powers of two."""
    pack_by_length(docs, Encoder(args.tokenizer, args.end_id), args.length, args.output)


def _write_tokens(docs: DataFrame, args: Namespace) -> None:
    """Write the documents end to end as Arrow files of equally long sequences."""
    write_token_files(
        docs, args.output, Encoder(args.tokenizer, args.end_id), args.length
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablewright.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, **options: int | type) -> None:
        """An option is given by its default, or by its type if it is required."""
        name = run.__name__.strip("_").replace("_", "-")
        arguments = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        arguments.set_defaults(run=run)
        arguments.add_argument("input")
        arguments.add_argument("output")
        for option, value in options.items():
            flag = "--" + option.replace("_", "-")
            if isinstance(value, type):
                arguments.add_argument(flag, type=value, required=True)
            else:
                arguments.add_argument(
                    flag, type=int, default=value, help=f"default: {value}"
                )

    command(_cut_phrases, words=35)
    command(_cut_bytes, bytes=50)
    command(_list_repeats, bytes=50)
    command(_group_near_duplicates, percent=75)
    command(_score_toxicity, labels=str, max_examples=4000)
    command(_judge_urls, entries=str)
    command(_find_contamination, benchmark=str, words=13, percent=5, slop=0)
    command(_search, queries=str, top=5, scale=256)
    command(_shard, shards=int)
    command(_pack, tokenizer=str, end_id=int, length=1024)
    command(_write_tokens, tokenizer=str, end_id=int, length=2048)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _parser().parse_args(argv)
    result = args.run(start_session().read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
