"""Data quality metrics that compare an export before and after cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_set,
    count_distinct,
    count_if,
    grouping,
    lit,
    lower,
    max_by,
    sort_array,
    to_json,
    trim,
    try_divide,
    when,
)

from tablewright import schema
from tablewright.functions import amounts
from tablewright.functions.amounts import total_count
from tablewright.functions.text import nullify_empty, map_vocabulary
from tablewright.operators import profiling, survivors
from tablewright.operators.constraints import Tables
from tablewright.operators.labelled import (
    explode_structs,
    make_struct,
    row_counts,
    cross_join_summaries,
    summarize,
    union_all,
)
from tablewright.operators.lookup import semi_join_keys
from tablewright.operators.skew import skew_join
from tablewright.plans import model, staging
from tablewright.sources.scratch import materialize


def dedup_funnel(
    raw: DataFrame, quarantine: DataFrame, sales: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return one row with the row count at each stage and the number of duplicates removed."""
    counts = row_counts(
        {
            "raw_rows": raw,
            "quarantined_rows": quarantine,
            "after_business_key": sales,
            "after_order_id": staged,
        }
    )
    removed = col("raw_rows") - col("quarantined_rows") - col("after_order_id")
    return counts.withColumns(
        {
            "duplicates_removed": removed,
            "removed_share": try_divide(removed, "raw_rows"),
        }
    )


def table_counts(tables: Tables) -> DataFrame:
    """Return one row with the row counts of the four tables."""
    labels = ("customer_rows", "product_rows", "order_rows", "item_rows")
    return row_counts(
        {label: tables[name] for label, name in zip(labels, schema.TABLES)}
    )


def count_distinct_emails(customers: DataFrame) -> DataFrame:
    """Return one row with the exact count of distinct emails."""
    return customers.agg(count_distinct("email").alias("distinct_emails"))


def distinct_statuses(orders: DataFrame) -> DataFrame:
    """Return the distinct order statuses."""
    return orders.select("status").distinct()


def count_sentinel_dates(orders: DataFrame) -> DataFrame:
    """Return one row with the number of orders that have the sentinel date."""
    sentinel_orders = orders.filter(col("order_date") == lit(schema.SENTINEL_DATE))
    return sentinel_orders.agg(F.count("*").alias("sentinel_dates"))


def _statuses() -> Column:
    return array_join(sort_array(collect_set("status")), ",").alias("statuses")


def audit_report(funnel: DataFrame, tables: Tables) -> DataFrame:
    """Return one row with a run's deduplication funnel and key metrics for its validated tables."""
    return cross_join_summaries(
        funnel,
        table_counts(tables),
        count_distinct_emails(tables["customers"]),
        tables["orders"].agg(_statuses()),
        count_sentinel_dates(tables["orders"]),
    )


def file_audit(
    files: DataFrame, stages: Tables, lines: DataFrame, tables: Tables
) -> DataFrame:
    """Report stage row counts and output metrics for each file in ``files``, plus a grand total.

    ``stages`` maps each count column name to that stage's rows. ``lines`` holds the rows that were
    loaded as order items.
    """
    stage_counts = [
        df.groupBy("file_name").agg(F.count("*").alias(name))
        for name, df in stages.items()
    ]
    join_keys = ["order_id", "product_key"]
    items = model.denormalize(tables).join(
        lines.select(*join_keys, "file_name"), join_keys
    )
    # Add a null file name so the rollup produces a total even for an empty folder.
    facts = files.union(files.sparkSession.sql("VALUES (string(NULL))"))
    for part in (*stage_counts, items):
        facts = facts.unionByName(part, allowMissingColumns=True)

    raw, quarantined, staged = map(
        total_count, ("raw_rows", "quarantined_rows", "after_order_id")
    )
    metrics = facts.rollup("file_name").agg(
        (grouping("file_name") == 1).alias("is_total"),
        *[total_count(name).alias(name) for name in stages],
        (raw - quarantined - staged).alias("duplicates_removed"),
        count_distinct("customer_id").alias("customer_rows"),
        count_distinct("product_id").alias("product_rows"),
        count_distinct("order_id").alias("order_rows"),
        F.count("order_item_id").alias("item_rows"),
        count_distinct("email").alias("distinct_emails"),
        _statuses(),
        count_if(col("order_date") == lit(schema.SENTINEL_DATE)).alias(
            "sentinel_dates"
        ),
    )
    report = metrics.filter("is_total OR file_name IS NOT NULL").fillna("", "file_name")
    return report.select("is_total", *report.drop("is_total").columns)


def compare_cell_counts(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one row comparing cell counts of the flat export and the four normalized tables."""
    counts = cross_join_summaries(
        raw.agg(F.count("*").alias("raw")),
        staged.agg(
            count_distinct("identity_key").alias("customers"),
            count_distinct("product_key").alias("products"),
            F.count("*").alias("orders"),
        ),
    )
    cell_counts = {
        "customer_cells": col("customers") * len(schema.CUSTOMERS),
        "product_cells": col("products") * len(schema.PRODUCTS),
        "order_cells": col("orders") * len(schema.ORDERS),
        "item_cells": col("orders") * len(schema.ORDER_ITEMS),
    }
    before = col("raw") * len(schema.EXPORT)
    after = sum(cell_counts.values())
    return counts.select(
        before.alias("raw_cells"),
        *[count.alias(name) for name, count in cell_counts.items()],
        after.alias("normalized_cells"),
        try_divide(before - after, before).alias("reduction"),
    )


def cardinality_profile(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Count distinct emails, phones, products and statuses before and after normalization."""
    product = to_json(array("product_name", "category"))
    raw_cols = {
        "email": raw.email,
        "phone": raw.phone,
        "product": product,
        "status": raw.status,
    }
    before = profiling.distinct_counts(raw, raw_cols, "spellings_before")

    contact_cols = {"email": col("clean_email"), "phone": col("clean_phone")}
    order_cols = {"product": col("product_key"), "status": col("clean_status")}
    required_cols = [
        "order_id",
        "identity_key",
        *contact_cols.values(),
        *order_cols.values(),
    ]
    staged = materialize(staged.select(*required_cols))
    after = profiling.distinct_counts(
        model.latest_orders(staged), contact_cols, "spellings_after"
    )
    after = after.union(
        profiling.distinct_counts(staged, order_cols, "spellings_after")
    )
    return before.join(after, "field_name")


def approx_spelling_profile(raw: DataFrame) -> DataFrame:
    """Estimate each field's distinct count before and after cleaning, without a shuffle."""
    values = {}
    for field, cleaned in schema.CLEANED_COLUMN.items():
        values |= {
            f"raw_{field}": col(field),
            f"clean_{field}": staging.cleaned_column(cleaned),
        }

    def profile_field(field: str) -> Column:
        return make_struct(
            field_name=field,
            filled_rows=F.count(f"raw_{field}"),
            raw_distinct=profiling.estimate_distinct(f"raw_{field}"),
            clean_distinct=profiling.estimate_distinct(f"clean_{field}"),
        )

    return summarize(
        profiling.fingerprints(raw, values), map(profile_field, schema.EXPORT_FIELDS)
    )


def identity_breakdown(staged: DataFrame) -> DataFrame:
    """Count customers and orders by identity key type: email, phone or name only."""
    key_types = ("email", "phone", "name")
    key_type_index = (
        when(col("clean_email").isNotNull(), key_types.index("email"))
        .when(col("clean_phone").isNotNull(), key_types.index("phone"))
        .otherwise(key_types.index("name"))
    )
    customers = staged.groupBy("identity_key").agg(
        max_by(key_type_index, "order_id").alias("basis"), F.count("*").alias("orders")
    )
    return summarize(
        customers,
        [
            make_struct(
                basis=name,
                customer_count=count_if(col("basis") == index),
                order_count=total_count(when(col("basis") == index, col("orders"))),
            )
            for index, name in enumerate(key_types)
        ],
    )


def join_loss(staged: DataFrame) -> DataFrame:
    """Count the staged rows with no matching customer or product for each candidate join key.

    All four joins are evaluated in one aggregation over the union of both sides' key values.
    """
    customer_keys = {"email": "clean_email", "identity_key": "identity_key"}
    product_keys = {"product_name": "raw_product_name", "product_key": "product_key"}
    staged = materialize(
        staged.select(
            "order_id",
            *customer_keys.values(),
            "product_key",
            *model.PRODUCT_VARIANT_COLUMNS,
        )
    )

    def unpivot_keys(
        df: DataFrame, keys: dict[str, str], is_dimension: bool
    ) -> DataFrame:
        candidates = [
            make_struct(join_key=key, value=col(column)) for key, column in keys.items()
        ]
        return df.select(
            explode_structs(candidates), lit(is_dimension).alias("is_partner")
        )

    join_sides = [
        unpivot_keys(staged, customer_keys | product_keys, is_dimension=False),
        unpivot_keys(model.latest_orders(staged), customer_keys, is_dimension=True),
        unpivot_keys(
            model.most_frequent_product_variants(model.count_product_variants(staged)),
            product_keys,
            is_dimension=True,
        ),
    ]
    key_matches = (
        union_all(join_sides)
        .groupBy("join_key", "value")
        .agg(
            count_if(~col("is_partner")).alias("rows"),
            bool_or("is_partner").alias("met"),
        )
    )

    def count_unmatched(key: str) -> Column:
        rows = when(col("join_key") == key, col("rows"))
        unmatched = when(col("value").isNull() | ~col("met"), rows)
        return make_struct(
            join_key=key,
            staged_rows=total_count(rows),
            lost_rows=total_count(unmatched),
        )

    return summarize(key_matches, map(count_unmatched, product_keys | customer_keys))


def overwritten_details(staged: DataFrame) -> DataFrame:
    """Count, per customer and product field, the orders whose value normalization overwrites.

    Among these ``changed_orders``, ``recased_orders`` differ only in case, ``erased_orders``
    lose their value, and ``gained_orders`` have a missing value filled from another order.
    """
    staged = materialize(staged.select(*model.DIMENSION_SOURCE_COLUMNS))

    def count_changes(field: str, source: str) -> Column:
        before = nullify_empty(col(source))
        after = nullify_empty(col(field))
        return make_struct(
            field_name=field,
            order_count=F.count("*"),
            changed_orders=count_if(~before.eqNullSafe(after)),
            recased_orders=count_if(
                (before != after) & (lower(before) == lower(after))
            ),
            erased_orders=count_if(before.isNotNull() & after.isNull()),
            gained_orders=count_if(before.isNull() & after.isNotNull()),
        )

    def compare_dimension(dimension: DataFrame, key: str, **sources: str) -> DataFrame:
        joined = skew_join(
            staged.select(key, *sources.values()), dimension.select(key, *sources), key
        )
        return summarize(joined, map(count_changes, sources, sources.values()))

    contact_cols = {
        name: schema.CLEANED_COLUMN[name] for name in ("phone", "city", "state")
    }
    customer_cols = {"full_name": "raw_name", **contact_cols}
    product_cols = {"product_name": "raw_product_name", "category": "clean_category"}
    customer_changes = compare_dimension(
        model.customer_records(staged), "identity_key", **customer_cols
    )
    return customer_changes.union(
        compare_dimension(model.product_records(staged), "product_key", **product_cols)
    )


def key_conflicts(sales: DataFrame) -> DataFrame:
    """Return the order ids still duplicated after the first pass, with their conflicting fields."""
    compared_cols = [name for name in staging.CLEANING_RULES if name != "order_id"]
    sales = materialize(sales, "sales")
    duplicate_ids = materialize(
        sales.groupBy("order_id").count().filter(col("count") > 1), "repeated"
    )
    return (
        semi_join_keys(sales, duplicate_ids, ["order_id"])
        .groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            profiling.conflicting_fields(compared_cols).alias("drifted_fields"),
            survivors.most_complete_arrival(staging.PREFERRED_FIELDS, "row_seq").alias(
                "kept_seq"
            ),
        )
    )


def update_anomalies(cleaned: DataFrame) -> DataFrame:
    """Find customers and products with conflicting attribute values across rows."""
    email = col("clean_email")
    product = col("product_key")
    return profiling.find_attribute_conflicts(
        cleaned,
        {
            "phone": (email, col("clean_phone")),
            "city": (email, lower("clean_city")),
            "state": (email, col("clean_state")),
            "category": (product, col("clean_category")),
            "unit_price": (product, col("clean_unit_price")),
        },
    )


def lossy_cleaning(raw: DataFrame) -> DataFrame:
    """Return each raw value that cleaning discards, truncates or replaces with a default."""

    def cleans_to_null(name: str) -> Column:
        return staging.cleaned_column(name).isNull()

    def is_lossy_parse(text: Column, pattern: str, name: str) -> Column:
        return text.isNotNull() & (
            ~amounts.is_full_match(text, pattern) | cleans_to_null(name)
        )

    loss_conditions = {
        "phone": raw.phone.rlike("[0-9]") & cleans_to_null("clean_phone"),
        "order_date": (trim(raw.order_date) != "") & cleans_to_null("clean_order_date"),
        "status": map_vocabulary(raw.status, schema.STATUSES).isNull(),
        "unit_price": is_lossy_parse(
            raw.unit_price, amounts.DECIMAL_PATTERN, "clean_unit_price"
        ),
        "quantity": is_lossy_parse(
            raw.quantity, amounts.INTEGER_PATTERN, "clean_quantity"
        ),
    }
    lossy_values = [
        when(is_lossy, make_struct(field_name=field, raw_value=raw[field]))
        for field, is_lossy in loss_conditions.items()
    ]
    return raw.select("row_seq", explode_structs(lossy_values)).dropna(
        subset="field_name"
    )
