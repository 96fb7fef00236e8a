"""The general operators against brute force, on the paths for both small and large inputs."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from tablewright.functions.text import character_ngrams
from tablewright.operators import lookup, profiling, similarity, survivors
from tablewright.operators.components import connected_components, star_edges
from tablewright.operators.numbering import (
    fill_missing_ids,
    number_rows_by_block,
    number_rows,
)
from tablewright.operators.quantiles import approx_quantiles, lower_median
from tablewright.operators.rivals import find_earliest_match
from tablewright.operators.running import Running, with_running_aggregates
from tablewright.operators.similarity import one_edit_edges, find_similar_pairs
from tablewright.operators.skew import detect_hot_keys, skew_join
from tests.support import LARGE_SCALE_CONFIG, assert_same_rows, create_df, settings

NO_COALESCE_CONFIG = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def find_connected_components(edges) -> set[frozenset]:
    groups = {}
    for ends in edges:
        joined = frozenset().union(*[groups.get(end, {end}) for end in ends])
        groups.update(dict.fromkeys(joined, joined))
    return set(groups.values())


def compute_largest_partition_fraction(df) -> float:
    placed = df.select(
        spark_partition_id().alias("task"), xxhash64(*df.columns).alias("row")
    )
    sizes = [
        row[1]
        for row in placed.groupBy("task").agg(F.count("*"), F.max("row")).collect()
    ]
    return max(sizes) / sum(sizes)


def create_skewed_facts(spark, hot):
    key = when(col("id") % 3 == 0, lit(hot).cast("long")).otherwise(col("id") % 1_000)
    return spark.range(9_000).withColumn("key", key)


@pytest.mark.usefixtures("as_if_large")
class TestHotKeys:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    @pytest.mark.parametrize("hot", [2, 3, None])
    def test_a_salted_join_equals_a_plain_one(self, spark, how, hot):
        facts = create_skewed_facts(spark, hot)
        partners = [
            (key, copy) for key in (None, *range(0, 1_000, 2)) for copy in range(2)
        ]
        right = create_df(spark, partners, "key long, copy int")
        assert_same_rows(
            skew_join(facts, right, "key", how), facts.join(right, "key", how)
        )

    @pytest.mark.parametrize("hot", [2, None])
    def test_a_join_spreads_them_over_tasks(self, spark, hot):
        facts = create_skewed_facts(spark, hot)
        right = spark.range(1_000).toDF("key")
        with settings(spark, NO_COALESCE_CONFIG):
            assert len(detect_hot_keys(facts, ["key"])) == 1
            assert (
                compute_largest_partition_fraction(facts.join(right, "key", "left"))
                > 0.33
            )
            assert (
                compute_largest_partition_fraction(
                    skew_join(facts, right, "key", "left")
                )
                < 0.15
            )

    def test_a_join_spreads_exact_copies_too(self, spark):
        copies = spark.range(9_000, numPartitions=64).select(
            (col("id") % 2).alias("key")
        )
        right = spark.range(1_000).toDF("key")
        with settings(spark, NO_COALESCE_CONFIG):
            assert (
                compute_largest_partition_fraction(skew_join(copies, right, "key"))
                < 0.2
            )

    def test_a_running_total_spreads_them_over_tasks(self, spark):
        with settings(spark, NO_COALESCE_CONFIG):
            count = Running("sum", lit(1), "through")
            numbered = with_running_aggregates(
                create_skewed_facts(spark, 2), ["key"], ["id"], place=count
            )
            assert compute_largest_partition_fraction(numbered) < 0.15

    def test_keys_of_different_types_are_rejected(self, spark):
        with pytest.raises(TypeError):
            skew_join(
                create_skewed_facts(spark, 2),
                create_df(spark, [(2,)], "key int"),
                "key",
            )


def test_more_partitions_let_more_keys_be_hot(spark):
    rows = spark.range(24_000).withColumn("key", col("id") % 1_500)
    with settings(spark, {**LARGE_SCALE_CONFIG, "spark.sql.shuffle.partitions": "400"}):
        assert len(detect_hot_keys(rows, ["key"])) == 1_500


def test_the_pairs_of_a_few_thousand_namesakes_are_spread_over_tasks(spark):
    namesakes = spark.range(3_000).withColumn("name", lit("john smith"))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        pairs = find_similar_pairs(namesakes, "id", "name", [], 0.6)
        assert pairs.count() == 3_000 * 2_999 // 2
        assert compute_largest_partition_fraction(pairs) < 0.15


def test_names_that_only_share_a_part_do_not_become_candidates(spark):
    rng = random.Random(1)
    # Made-up names: each of 30 random given names with each of 30 random family names.
    parts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(60)]
    names = map(" ".join, itertools.product(parts[:30], parts[30:]))
    spellings = create_df(spark, enumerate(names), "spelling long, name string")
    spellings = spellings.withColumn("grams", character_ngrams(col("name"), 3))
    assert (
        similarity._candidate_pairs(
            similarity._prefix_filter_ngrams(spellings, [], 0.6), 0.6
        ).count()
        < 50
    )


def test_a_large_sample_extends_a_small_one(spark):
    rows = spark.range(9_000).withColumn("kind", col("id") % 9 == 0)
    small, large = (
        set(profiling.stratified_sample(rows, "kind", "id", n, 0).collect())
        for n in (900, 1_500)
    )
    assert small < large and len(large) == 1_000 + 1_500


def test_completeness_is_a_priority_and_not_a_count(spark):
    rows = [
        (1, 1, "email", None, None),
        (1, 2, None, "phone", "city"),
        (None, 3, None, None, None),
        (None, 4, None, None, None),
    ]
    df = create_df(
        spark, rows, "key int, seq int, email string, phone string, city string"
    )
    prefer = ["email", "phone", "city"]
    assert_same_rows(
        survivors.keep_most_complete(df, ["key"], prefer, ["seq"]), [rows[0], rows[3]]
    )
    arrivals = df.groupBy("key").agg(survivors.most_complete_arrival(prefer, "seq"))
    assert_same_rows(arrivals, [(1, 1), (None, 4)])


def test_the_most_frequent_variant_is_a_whole_combination(spark):
    rows = [(1, "z", 9), (1, "z", 9), (1, "a", 1), (1, "a", 2), (1, "a", 3)]
    df = create_df(
        spark, [*rows, (2, "b", 1), (2, "B", 2)], "key int, name string, price int"
    )
    kept = survivors.most_frequent_variant(df, ["key"], ["name", "price"])
    assert_same_rows(kept, [(1, "z", 9, 2), (2, "B", 2, 1)])


class TestNumbering:
    @pytest.fixture(autouse=True)
    def many_ranges(self, spark):
        with settings(spark, NO_COALESCE_CONFIG):
            yield

    def test_ids_are_gapless_and_ordered(self, spark):
        words = [
            "",
            "～",
            "\U0001f375",
            *{str(random.Random(n).random()) for n in range(2_000)},
        ]
        numbered = number_rows(
            create_df(spark, zip(words), "word string"), "id", ["word"], after=10
        )
        assert len(numbered.inputFiles()) == 16
        assert_same_rows(numbered, enumerate(sorted(words), start=11))

    def test_only_missing_ids_are_filled(self, spark):
        rows = [(None if n % 3 else -n, n) for n in range(600)]
        filled = fill_missing_ids(
            create_df(spark, rows, "id long, n int"), "id", ["n"], after=50
        )
        fresh = itertools.count(51)
        assert_same_rows(
            filled, [(next(fresh) if old is None else old, n) for old, n in rows]
        )

    def test_blocks_of_any_size_are_numbered_like_their_rows(self, spark):
        rng = random.Random(0)
        starts = [rng.randrange(-(2**40), 2**40) for _ in range(200)]
        rows = [
            (block, at + n)
            for block, at in enumerate(starts)
            for n in range(block % 7 * 5)
        ]
        df = create_df(spark, rng.sample(rows, len(rows)), "block int, place long")
        numbered = number_rows_by_block(df, "id", ["block"], "place")
        assert_same_rows(numbered, [(n, *row) for n, row in enumerate(rows, start=1)])


@pytest.mark.usefixtures("either_size")
class TestAgainstBruteForce:
    @pytest.mark.parametrize("filter_words", [1, 64, 2**22])
    def test_lookups_however_full_the_filter_is(self, spark, monkeypatch, filter_words):
        monkeypatch.setattr(lookup, "_FILTER_WORDS", filter_words)
        rows = [(0, None), *[(n, f"key {n}") for n in range(2_000)]]
        keys = {f"key {n}" for n in range(0, 3_000, 7)}
        table = create_df(spark, rows, "n int, key string")
        wanted = create_df(spark, zip([None, *keys, *keys]), "key string")
        found = {row for row in rows if row[1] in keys}
        assert_same_rows(lookup.semi_join_keys(table, wanted, ["key"]), found)
        assert_same_rows(
            lookup.anti_join_keys(table, wanted, ["key"]), set(rows) - found
        )
        narrowed = set(lookup.prefilter_by_keys(table, wanted, ["key"]).collect())
        assert found <= narrowed and (
            filter_words == 1 or len(narrowed) < 1.3 * len(found)
        )

    def test_a_run_of_ids_too_long_for_the_filter_still_narrows(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(lookup, "_FILTER_WORDS", 16)
        ids = {*range(-500, 20_000), -(2**63), 2**63 - 1}
        keys = {*range(18_000, 21_000), -3, 77, 2**63 - 1}
        table, wanted = (
            create_df(spark, zip(values), "key long") for values in (ids, keys)
        )
        assert_same_rows(lookup.semi_join_keys(table, wanted, ["key"]), zip(ids & keys))
        assert_same_rows(lookup.anti_join_keys(table, wanted, ["key"]), zip(ids - keys))
        assert lookup.prefilter_by_keys(table, wanted, ["key"]).count() < len(ids) / 5

    @pytest.mark.parametrize("threshold", [0.5, 0.6])
    def test_names_from_one_template_lose_no_pair(self, spark, threshold):
        rng = random.Random(1)
        names = [
            "guest " + "".join(rng.choices("abcé", k=rng.randrange(9)))
            for _ in range(120)
        ]
        grams = [{name[at : at + 3] for at in range(len(name) - 2)} for name in names]
        scored = [
            (
                left,
                right,
                len(grams[left] & grams[right]) / len(grams[left] | grams[right]),
            )
            for left, right in itertools.combinations(range(len(names)), 2)
        ]
        rows = create_df(spark, enumerate([*names, "", None]), "id long, name string")
        found = find_similar_pairs(rows, "id", "name", [], threshold)
        assert_same_rows(found, [pair for pair in scored if pair[2] >= threshold])

    def test_running_aggregates(self, spark):
        rng = random.Random(1)
        rows = [
            (
                rng.choice([0, 0, 1, rng.randrange(40)]),
                position,
                rng.choice([None, *range(9)]),
            )
            for position in [2**62, 2**62 + 1, *rng.sample(range(-900, 900), 400)]
        ]
        frames = {"before": int.__lt__, "through": int.__le__, "after": int.__gt__}
        wanted = list(itertools.product((sum, min, max), frames))

        def expected(row, aggregate, span):
            others = [
                v for key, at, v in rows if key == row[0] and frames[span](at, row[1])
            ]
            known = [value for value in others if value is not None]
            return aggregate(known) if known else None

        columns = {
            f"{f.__name__}_{span}": Running(f.__name__, col("v"), span)
            for f, span in wanted
        }
        found = with_running_aggregates(
            create_df(spark, rows, "key int, at long, v long"),
            ["key"],
            ["at"],
            **columns,
        )
        assert_same_rows(
            found, [(*row, *[expected(row, *w) for w in wanted]) for row in rows]
        )

    def test_lower_median(self, spark):
        rng = random.Random(2)
        values = {
            key: [rng.randrange(-50, 200) for _ in range(key or 600)]
            for key in range(9)
        }
        rows = [(0, None), *[(key, value) for key in values for value in values[key]]]
        expected = [
            (key, statistics.median_low(own), len(own)) for key, own in values.items()
        ]
        assert_same_rows(
            lower_median(create_df(spark, rows, "key int, v long"), ["key"], "v"),
            expected,
        )

    @pytest.mark.parametrize("kind", [int, str])
    def test_components_of_a_long_chain_a_star_and_a_random_graph(self, spark, kind):
        rng = random.Random(3)
        edges = [
            *itertools.pairwise(range(300)),
            *[(1_000, leaf) for leaf in range(900, 1_000)],
        ]
        edges += [
            (2**62 + rng.randrange(150), 2**62 + rng.randrange(150)) for _ in range(100)
        ]
        edges = [tuple(map(kind, edge)) for edge in edges]
        columns = "src long, dst long" if kind is int else "src string, dst string"
        members = defaultdict(set)
        for node, component in connected_components(
            create_df(spark, edges, columns)
        ).collect():
            members[component].add(node)
        assert set(map(frozenset, members.values())) == find_connected_components(edges)
        assert all(component in nodes for component, nodes in members.items())

    def test_one_edit_links(self, spark):
        def one_edit(a, b):
            cuts = itertools.product(range(len(a) + 1), (0, 1), (0, 1))
            return any(
                a[:at] == b[:at] and a[at + x :] == b[at + y :] for at, x, y in cuts
            )

        rng = random.Random(4)
        words = {
            "".join(rng.choices("ab \n\U0001f375", k=rng.randrange(3, 8)))
            for _ in range(200)
        }
        long_text = "xy" * 1_500
        words = sorted(
            {*words, "q", "r", long_text, long_text[:-1], "yx" + long_text[2:]}
        )
        df = create_df(spark, enumerate(words), "node long, word string")
        edges = one_edit_edges(df, "node", "word").collect()
        pairs = itertools.combinations(range(len(words)), 2)
        assert all(one_edit(words[a], words[b]) for a, b in edges)
        assert find_connected_components(edges) == find_connected_components(
            p for p in pairs if one_edit(words[p[0]], words[p[1]])
        )

    def test_similar_pairs(self, spark):
        def grams(name):
            return {name[at : at + 3] for at in range(len(name) - 2)}

        rng = random.Random(5)
        names = ["".join(rng.choices("ab", k=rng.randrange(2, 12))) for _ in range(150)]
        rows = [
            (n, rng.choice(["x", "x", "y", None]), name)
            for n, name in enumerate(names * 2)
        ]
        expected = {
            (
                a[0],
                b[0],
                len(grams(a[2]) & grams(b[2])) / len(grams(a[2]) | grams(b[2])),
            )
            for a, b in itertools.combinations(rows, 2)
            if a[1] and a[1] == b[1] and grams(a[2])
        }
        expected = {pair for pair in expected if pair[2] >= 0.6}
        df = create_df(
            spark, [*rows, (-1, "x", None)], "id long, place string, name string"
        )
        assert_same_rows(find_similar_pairs(df, "id", "name", ["place"], 0.6), expected)

    def test_earliest_rival(self, spark):
        rng = random.Random(6)
        rows = [
            (
                rng.choice([0, 0, rng.randrange(30)]),
                rng.randrange(-90, 90),
                rng.choice([1, 1, 1, 2, 3]),
                n,
            )
            for n in range(600)
        ]
        expected = []
        for key, time, owner, seq in rows[300:]:
            rivals = [
                (n, o)
                for k, t, o, n in rows[:seq]
                if k == key and o != owner and abs(t - time) <= 20
            ]
            if rivals:
                expected.append((key, time, owner, seq, rivals[0]))
        events = create_df(spark, rows, "key int, time long, owner int, seq long")
        found = find_earliest_match(
            events.filter("seq >= 300"), events, "key", "time", "owner", "seq", 20
        )
        assert_same_rows(found, expected)


def test_a_shared_value_gives_one_edge_per_member_and_no_pairs(spark):
    members = create_df(
        spark,
        [(n, "x") for n in range(500)] + [(7, None), (8, None)],
        "id int, v string",
    )
    assert_same_rows(star_edges(members, "id", ["v"]), [(n, 0) for n in range(1, 500)])


def test_quantiles_are_real_values_even_beyond_double_precision(spark):
    values = {
        None: [Decimal(10**20 + n * 10**9) + Decimal("0.01") for n in range(101)],
        "cents": [Decimal(n) / 100 for n in range(101)],
    }
    df = create_df(
        spark,
        [(k, v) for k in values for v in values[k]],
        "key string, v decimal(38,2)",
    )
    found = approx_quantiles(df, "key", "v", {"middle": 0.5, "top": 1.0})
    assert_same_rows(
        found, [(key, 101, own[50], own[100]) for key, own in values.items()]
    )
