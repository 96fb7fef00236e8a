"""Tests for the ML models: held-out accuracy, label leakage and invariance to irrelevant input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, when

from tablewright import schema
from tablewright.learning import categories, comparisons, matching, resolution
from tablewright.queries import learned
from tablewright.sources.data_folder import read_export, read_input
from tests.support import create_export_df, create_df, get_sample_data_dir

SUPERVISED_LEARNERS = {
    "same_customer": learned.learn_customer_match,
    "same_sale": learned.learn_duplicate_sale,
}


def compute_matching_fraction(df, condition) -> float:
    return df.agg(avg(condition.cast("int"))).first()[0]


def scores(scored_df) -> dict[int, float]:
    return dict(scored_df.select("pair_id", "score").collect())


def swap_pair_sides(pairs):
    return pairs.withColumns({"left_seq": pairs.right_seq, "right_seq": pairs.left_seq})


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.93), ("sf0.1", 0.96)])
@pytest.mark.parametrize("verdict", SUPERVISED_LEARNERS)
def test_supervised_models_meet_held_out_accuracy_threshold(
    spark, verdict, scale, accuracy
):
    pairs = read_input(spark, get_sample_data_dir(scale), "reviewed_pairs")
    test_df = SUPERVISED_LEARNERS[verdict](spark, get_sample_data_dir(scale)).where(
        "split = 'test'"
    )
    is_correct = col("predicted") == (col(verdict) == 1)
    assert (
        compute_matching_fraction(test_df.join(pairs, "pair_id"), is_correct)
        >= accuracy
    )


def test_scores_are_invariant_to_pair_order_and_held_out_labels(spark):
    raw_df = read_export(spark, get_sample_data_dir("sf0.01"))
    pairs = read_input(spark, get_sample_data_dir("sf0.01"), "reviewed_pairs")
    flipped_label = when(pairs.pair_id % 5 == 0, 1 - pairs.same_sale).otherwise(
        pairs.same_sale
    )
    original_scores, perturbed_scores = (
        scores(
            matching.score_supervised(
                raw_df, df, comparisons.sale_comparisons(), "same_sale"
            )
        )
        for df in (
            pairs,
            swap_pair_sides(pairs)
            .withColumn("same_sale", flipped_label)
            .repartition(3),
        )
    )
    assert perturbed_scores == pytest.approx(original_scores, abs=1e-9)


def test_unsupervised_scores_ignore_labels_and_meet_auc_threshold(spark):
    data_dir = get_sample_data_dir("sf0.01")
    pairs = read_input(spark, data_dir, "reviewed_pairs")
    scored_df = learned.learn_match_without_labels(spark, data_dir)
    unlabeled_pairs = swap_pair_sides(pairs).drop("same_customer", "same_sale")
    scored_unlabeled_df = matching.score_unsupervised(
        read_export(spark, data_dir), unlabeled_pairs
    )
    assert scores(scored_unlabeled_df) == scores(scored_df)

    labeled_pdf = scored_df.join(pairs, "pair_id").dropna().toPandas()
    is_match = labeled_pdf.same_customer == 1
    mean_negatives_outranked = (
        labeled_pdf.score.rank()[is_match].mean() - (is_match.sum() + 1) / 2
    )
    assert mean_negatives_outranked / (~is_match).sum() >= 0.95


@pytest.mark.parametrize(
    "query", [*SUPERVISED_LEARNERS.values(), learned.learn_match_without_labels]
)
def test_every_pair_of_existing_rows_gets_a_score(spark, awkward_data, query):
    existing_row_seqs = {
        row.row_seq for row in read_export(spark, awkward_data).collect()
    }
    pairs = read_input(spark, awkward_data, "reviewed_pairs").collect()
    pair_scores = scores(query(spark, awkward_data))
    assert pair_scores.keys() == {
        pair.pair_id
        for pair in pairs
        if {pair.left_seq, pair.right_seq} <= existing_row_seqs
    }
    assert all(0 <= score <= 1 for score in pair_scores.values())


@pytest.mark.parametrize("verdict", [0, 1])
def test_single_class_training_data_predicts_that_class(spark, verdict):
    pairs = create_df(
        spark, [(1, 1, 2, verdict, None), (2, 1, 1, None, None)], schema.REVIEWED_PAIRS
    )
    features = comparisons.contact_comparisons()
    scored_df = matching.score_supervised(
        create_export_df(spark, {}, {}), pairs, features, "same_customer"
    )
    assert scores(scored_df) == pytest.approx({1: verdict, 2: verdict})


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_category_model_meets_held_out_accuracy_threshold(spark, scale, accuracy):
    test_df = learned.learn_product_category(spark, get_sample_data_dir(scale)).where(
        "split = 'test'"
    )
    assert (
        compute_matching_fraction(test_df, col("category") == col("predicted_category"))
        >= accuracy
    )


@pytest.mark.usefixtures("either_size")
def test_categories_come_from_training_products_only(spark):
    rows = [(1, "red pot", "Kitchen"), (2, "big pot", "Kitchen"), (3, "red pen", "Art")]
    rows += [
        (5, "red tent", "Camping"),
        (6, "blue pen", ""),
        (7, "", ""),
        (10, "tent", "Camping"),
    ]
    products = create_df(
        spark, rows, "product_id long, product_key string, category string"
    )
    result_df = categories.predicted_categories(products).select(
        "product_key", "predicted_category"
    )
    predictions = dict(result_df.collect())
    assert set(predictions.values()) == {"Kitchen", "Art"}
    assert [predictions[key] for key in ("blue pen", "", "tent")] == [
        "Art",
        "Kitchen",
        "Kitchen",
    ]


def test_token_shared_by_many_categories_still_contributes_to_prediction(spark):
    examples = [("widget", f"Kind {n}") for n in (*range(40), *range(40), 7)]
    examples += [("gadget", "Other")] * 9
    rows = [
        (5 * n + 1, f"{token} {n}", category)
        for n, (token, category) in enumerate(examples)
    ]
    products = create_df(
        spark,
        [*rows, (5, "widget", "")],
        "product_id long, product_key string, category string",
    )
    result_df = categories.predicted_categories(products).where(
        "product_key = 'widget'"
    )
    assert result_df.first().predicted_category == "Kind 7"


def test_entity_resolution_outperforms_identity_key_on_held_out_pairs(spark):
    data_dir = get_sample_data_dir("sf0.1")
    people = {
        row.row_seq: row
        for row in learned.resolve_customers_learned(spark, data_dir).collect()
    }
    assert len(people) == read_export(spark, data_dir).count()
    labeled_df = read_input(spark, data_dir, "reviewed_pairs").dropna()
    pairs = labeled_df.where("pair_id % 5 = 0").collect()
    pairs = [
        pair for pair in pairs if pair.left_seq in people and pair.right_seq in people
    ]

    def compute_accuracy(key):
        is_correct = [
            (people[p.left_seq][key] == people[p.right_seq][key]) == p.same_customer
            for p in pairs
        ]
        return sum(is_correct) / len(is_correct)

    assert compute_accuracy("person_id") > max(compute_accuracy("identity_key"), 0.98)
    ((hot_key, _),) = Counter(row.identity_key for row in people.values()).most_common(
        1
    )
    assert (
        len({row.person_id for row in people.values() if row.identity_key == hot_key})
        == 1
    )


def test_shared_name_or_placeholder_email_does_not_merge_distinct_customers(spark):
    def make_customer(name: str, email: str, phone: str, state: str) -> dict:
        return {
            "customer_name": name,
            "email": email,
            "phone": phone,
            "city": "Portland",
            "state": state,
        }

    raw_df = create_export_df(
        spark,
        make_customer("John Smith", "john@example.com", "5035550101", "OR"),
        make_customer("John Smith", "smith@example.org", "2075550102", "ME"),
        make_customer("John Smith", "jsmith@example.net", "5035550103", "OR"),
        make_customer("Ada Quill", "none@example.com", "5035550104", "OR"),
        make_customer("Bo Tanaka", "none@example.com", "5035550105", "OR"),
        make_customer("John Smith", "", "", "ME"),
    )
    people = resolution.resolve_people(
        raw_df, [resolution.BLOCKING_KEYS[0], resolution.BLOCKING_KEYS[-1]]
    )
    actual = [(row.person_id, row.disputed) for row in sorted(people.collect())]
    assert actual == [
        (1, True),
        (2, False),
        (3, True),
        (4, True),
        (5, True),
        (2, False),
    ]


@pytest.mark.usefixtures("either_size")
def test_resolution_links_transitively_without_merging_relatives_or_blanks(spark):
    blank_customer = {"customer_name": "", "email": None, "phone": "0000000000"}
    raw_df = create_export_df(
        spark,
        {"phone": ""},
        {},
        {"email": "N/A", "customer_name": " ANA RUIS"},
        {"email": "leo@example.com", "customer_name": "Leo Ruiz"},
        blank_customer,
        blank_customer,
    )
    people = resolution.resolve_people(raw_df, [("email",), ("given_name", "phone")])
    actual = [(row.person_id, row.person_rows) for row in sorted(people.collect())]
    assert actual == [(1, 3), (1, 3), (1, 3), (4, 1), (5, 1), (6, 1)]
