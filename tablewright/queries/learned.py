"""Machine learning queries for decisions that fixed rules cannot make reliably."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.learning import categories, comparisons, matching, resolution
from tablewright.plans import model, staging
from tablewright.sources.data_folder import read_export, read_input


def learn_customer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled pairs to distinguish customer matches from namesakes or relatives."""
    raw = read_export(spark, data_dir)
    pairs = read_input(spark, data_dir, "reviewed_pairs")
    features = comparisons.contact_comparisons()
    return matching.score_supervised(raw, pairs, features, "same_customer")


def learn_duplicate_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled pairs to distinguish duplicate sales from repeat purchases."""
    raw = read_export(spark, data_dir)
    pairs = read_input(spark, data_dir, "reviewed_pairs")
    return matching.score_supervised(
        raw, pairs, comparisons.sale_comparisons(), "same_sale"
    )


def learn_match_without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customer matches with an unsupervised model of agreement on each contact field."""
    pairs = read_input(spark, data_dir, "reviewed_pairs")
    return matching.score_unsupervised(read_export(spark, data_dir), pairs)


def learn_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names to impute missing values and flag incorrect ones."""
    products = model.build_products(staging.stage(read_export(spark, data_dir)))
    return categories.predicted_categories(products)


def resolve_customers_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each export row to a customer entity using match rules learned from labeled pairs."""
    raw = read_export(spark, data_dir)
    rules = resolution.learn_rules(raw, read_input(spark, data_dir, "reviewed_pairs"))
    return resolution.resolve_people(raw, rules)
