"""Classify products into categories based on the words in their names.

Each word votes for the categories it appears in. A vote is the squared share of the word's
products in that category, so one discriminative word ("kettle") outweighs several generic ones
("deluxe"). The model is a DataFrame that is never collected to the driver, so it scales with the
vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    regexp_extract_all,
    struct,
)

from tablewright.learning.comparisons import assign_split
from tablewright.operators.skew import skew_join, with_group_totals
from tablewright.operators.survivors import keep_first
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import materialize_if_large


def _words(products: DataFrame, *columns: str) -> DataFrame:
    words = regexp_extract_all("product_key", lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return products.select(*columns, explode(array_distinct(words)).alias("word"))


def fit_word_votes(train_df: DataFrame) -> DataFrame:
    """Fit the model: one row per ``word``, with ``votes`` for each category it appears in."""
    word_counts = _words(train_df, "category").groupBy("word", "category").count()
    # Smooth the denominator by 0.5 so that rare words carry less weight than frequent ones.
    share = col("count") / (col("products") + 0.5)
    vote = struct("category", (share * share).cast("decimal(19,18)").alias("vote"))
    return (
        with_group_totals(
            materialize_if_large(word_counts), "word", products=F.sum("count")
        )
        .groupBy("word")
        .agg(collect_list(vote).alias("votes"))
    )


def predict(products: DataFrame, votes: DataFrame, default: str | None) -> DataFrame:
    """Add the top-scoring ``predicted_category``, or ``default`` if no word is in the model."""
    # Each product explodes into dozens of votes, so even a small input is worth repartitioning.
    repartitioned = products.repartition(
        shuffle_partitions(products.sparkSession), "product_key"
    )
    category_scores = (
        skew_join(
            _words(repartitioned, "product_key"), votes, "word", probe=_words(products)
        )
        .select("product_key", inline("votes"))
        .groupBy("product_key", col("category").alias("predicted_category"))
        .agg(F.sum("vote").alias("votes"))
    )
    predictions = keep_first(
        category_scores, ["product_key"], [desc("votes"), "predicted_category"]
    )
    return products.join(predictions.drop("votes"), "product_key", "left").withColumn(
        "predicted_category", coalesce("predicted_category", lit(default))
    )


def predicted_categories(products: DataFrame) -> DataFrame:
    """Return each product's recorded and predicted category, fitting on ``train`` rows only."""
    split = assign_split(col("category") != "", col("product_id")).alias("split")
    products = products.select("product_key", "category", split)
    train_df = products.filter(col("split") == "train")
    most_frequent = (
        train_df.groupBy("category").count().orderBy(desc("count"), "category").first()
    )
    return predict(
        products,
        fit_word_votes(train_df),
        most_frequent.category if most_frequent else None,
    )
