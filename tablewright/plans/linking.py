"""Entity resolution: transitively link records that exact key matching misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from tablewright.functions.contacts import nullify_placeholder_phone
from tablewright.functions.text import nullify_empty, sentence_case
from tablewright.operators.components import star_edges, with_clusters
from tablewright.operators.labelled import explode_structs, make_struct
from tablewright.operators.similarity import one_edit_edges, find_similar_pairs
from tablewright.operators.skew import skew_join
from tablewright.plans import model, staging
from tablewright.sources.scratch import materialize


def link_identities(staged: DataFrame) -> DataFrame:
    """Cluster identity keys that share a phone number, ignoring placeholder numbers."""
    phone = nullify_placeholder_phone(col("clean_phone")).alias("phone")
    phones = materialize(staged.select("identity_key", phone).distinct(), "phones")
    return with_clusters(
        phones.select("identity_key").distinct(),
        "identity_key",
        star_edges(phones, "identity_key", ["phone"]),
        cluster_key=F.min("identity_key"),
        cluster_size=count("*"),
    ).drop("cluster")


def build_golden_records(staged: DataFrame) -> DataFrame:
    """Build one record per person, with the latest non-null value of each attribute.

    Identity keys belong to the same person if they share both a phone number and a name.
    """
    staged = materialize(staged.select(*model.CUSTOMER_SOURCE_COLUMNS), "staged")
    has_address = (col("clean_city") != "") & (col("clean_state") != "")
    attributes = {
        "name": col("raw_name"),
        "email": col("clean_email"),
        "phone": col("clean_phone"),
        "place": when(has_address, struct("clean_city", "clean_state")),
    }

    def latest_non_null(value: Column) -> Column:
        return F.max(when(value.isNotNull(), struct("order_id", value.alias("value"))))

    identities = staged.groupBy("identity_key").agg(
        count("*").alias("orders"),
        *[latest_non_null(value).alias(name) for name, value in attributes.items()],
    )
    match_keys = staged.select(
        "identity_key", "clean_phone", lower("raw_name").alias("name")
    )
    edges = star_edges(match_keys.distinct(), "identity_key", ["clean_phone", "name"])
    latest = {name: F.max(name)["value"] for name in attributes}
    return (
        with_clusters(identities, "identity_key", edges)
        .groupBy("cluster")
        .agg(
            F.min("identity_key").alias("person_key"),
            sentence_case(latest["name"]).alias("full_name"),
            latest["email"].alias("email"),
            latest["phone"].alias("phone"),
            latest["place"]["clean_city"].alias("city"),
            latest["place"]["clean_state"].alias("state"),
            count("*").alias("identity_count"),
            F.sum("orders").alias("order_count"),
        )
        .drop("cluster")
    )


def surviving_customers(customers: DataFrame) -> DataFrame:
    """Map each customer to the lowest id in its duplicate group, along with the group size.

    Records are duplicates if they share an email, an identity key, or both phone and name.
    """
    match_keys = [
        make_struct(kind="email", value=nullify_empty(col("email")), name=""),
        make_struct(
            kind="identity_key", value=nullify_empty(col("identity_key")), name=""
        ),
        make_struct(
            kind="phone",
            value=nullify_empty(col("phone")),
            name=nullify_empty(col("full_name")),
        ),
    ]
    customer_keys = customers.select("customer_id", explode_structs(match_keys))
    return with_clusters(
        customers.select("customer_id"),
        "customer_id",
        star_edges(customer_keys, "customer_id", ["value", "kind", "name"]),
        surviving_id=F.min("customer_id"),
        group_size=count("*"),
    ).drop("cluster")


def superseded_customers(survivors: DataFrame) -> DataFrame:
    """Filter the output of ``surviving_customers`` to records merged into another customer."""
    superseded = survivors.filter(col("customer_id") != col("surviving_id"))
    return superseded.select("customer_id", "surviving_id")


def reassign_orders(orders: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return the orders of superseded customers, reassigned to the surviving customer id."""
    affected_orders = skew_join(orders, superseded_customers(survivors), "customer_id")
    return affected_orders.withColumn("customer_id", col("surviving_id")).select(
        orders.columns
    )


def with_reassigned_order_counts(survivors: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the number of distinct orders reassigned from each merged record to its survivor."""
    counts = orders.groupBy("customer_id").agg(
        count_distinct("order_id").alias("orders")
    )
    reassigned_count = when(col("customer_id") != col("surviving_id"), col("orders"))
    return survivors.join(counts, "customer_id", "left").select(
        *survivors.columns, coalesce(reassigned_count, lit(0)).alias("orders_moved")
    )


def duplicate_clusters(loadable: DataFrame) -> DataFrame:
    """Cluster rows that share an order id or business key, and count the rows staging keeps.

    More than one kept row in a cluster means that two-pass deduplication double-counts a sale.
    Graph nodes are order ids, not rows. An id is kept if and only if it belongs to the earliest
    row of some sale.
    """
    rows = materialize(loadable.select("row_seq", "order_id", staging.sale()), "rows")
    sale_orders = rows.groupBy("sale", "order_id").agg(
        F.min("row_seq").alias("row_seq"), count("*").alias("rows")
    )
    earliest = sale_orders.groupBy("sale").agg(
        min_by("order_id", "row_seq").alias("earliest_id")
    )
    links = materialize(
        skew_join(sale_orders, earliest, "sale", probe=rows).drop("sale"), "links"
    )

    is_earliest = col("order_id") == col("earliest_id")
    nodes = links.groupBy("order_id").agg(
        F.min("row_seq").alias("first_seq"),
        F.sum("rows").alias("rows"),
        bool_or(is_earliest).alias("kept"),
    )
    edges = (
        links.filter(~is_earliest).select("order_id", "earliest_id").toDF("src", "dst")
    )
    cluster_aggs = {
        "cluster_seq": F.min("first_seq"),
        "cluster_size": F.sum("rows"),
        "kept_rows": count_if("kept"),
    }
    clusters = with_clusters(nodes, "order_id", edges.distinct(), **cluster_aggs)
    return skew_join(rows.drop("sale"), clusters, "order_id").select(
        "row_seq", *cluster_aggs
    )


def product_typo_clusters(staged: DataFrame) -> DataFrame:
    """Cluster product keys at edit distance 1 and map each to its cluster's most frequent key."""
    by_product = staged.filter(col("product_key") != "").groupBy("product_key")
    key_counts = by_product.agg(
        count("*").alias("line_items"), F.min("order_id").alias("node")
    )
    keys = materialize(key_counts, "keys")
    return with_clusters(
        keys,
        "node",
        one_edit_edges(keys, "node", "product_key"),
        canonical_key=F.min(struct(-col("line_items"), "product_key"))["product_key"],
        cluster_size=count("*"),
    ).drop("cluster", "node")


def similar_names(customers: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Find customer pairs with similar names by trigram similarity, blocking on city and state."""
    lowercase_cols = [
        nullify_empty(lower(name)).alias(name)
        for name in ("full_name", "city", "state")
    ]
    candidates = customers.filter(length("full_name") >= 3).select(
        "customer_id", *lowercase_cols
    )
    return find_similar_pairs(
        candidates, "customer_id", "full_name", ["city", "state"], threshold
    )
