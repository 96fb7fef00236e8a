"""Reports for manual review of cases that the rule-based cleaning may have handled incorrectly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    min_by,
    struct,
    trunc,
    when,
)

from tablewright import schema
from tablewright.functions import dates
from tablewright.functions.amounts import sum_amounts, total_count
from tablewright.functions.text import strip_whitespace
from tablewright.operators.labelled import explode_structs, make_struct
from tablewright.operators.quantiles import lower_median
from tablewright.operators.skew import skew_join
from tablewright.plans import model, staging
from tablewright.sources.scratch import materialize


def unparseable_dates(raw: DataFrame) -> DataFrame:
    """Return staged orders with no parseable date, with the reason and the ``original`` fields."""
    is_undated = col("clean_order_date").isNull()
    cleaned = staging.standardize(
        raw, [struct(*schema.EXPORT_FIELDS).alias("original")]
    )
    # Only undated rows carry their raw fields through the two shuffles.
    cleaned = cleaned.withColumn("original", when(is_undated, col("original")))
    staged = staging.stage_sales(staging.first_pass(staging.loadable(cleaned)))
    raw_date = col("original.order_date")
    reason = (
        when(coalesce(strip_whitespace(raw_date), lit("")) == "", "missing")
        .when(dates.detect_date_format(raw_date).isNotNull(), "impossible")
        .otherwise("unknown_layout")
    )
    return staged.filter(is_undated).select(
        "order_id",
        "row_seq",
        "identity_key",
        raw_date.alias("raw_date"),
        reason.alias("reason"),
        "original",
    )


def name_only_customers(staged: DataFrame) -> DataFrame:
    """Return customers identified only by name, with counts that may indicate a false merge."""
    has_contact = coalesce("clean_email", "clean_phone").isNotNull()
    has_location = (col("clean_city") != "") & (col("clean_state") != "")
    location = struct(lower("clean_city"), "clean_state")
    name_stats = staged.groupBy(
        lower("raw_name").alias("name"),
        when(has_contact, col("identity_key")).alias("namesake"),
        when(~has_contact & has_location, location).alias("place"),
    ).agg(count("*").alias("orders"), F.max("order_id").alias("order_id"))
    is_name_only = col("namesake").isNull()
    return (
        name_stats.groupBy(col("name").alias("identity_key"))
        .agg(
            F.sum(when(is_name_only, col("orders"))).alias("order_count"),
            F.max(when(is_name_only, col("order_id"))).alias("last_order_id"),
            count("place").alias("place_count"),
            count("namesake").alias("known_namesakes"),
        )
        .dropna(subset="order_count")
    )


def over_merged_sales(loadable: DataFrame) -> DataFrame:
    """Return sales where the first pass merges distinct order ids, with the revenue at risk."""
    sales = loadable.select(
        staging.sale(),
        "order_id",
        "clean_unit_price",
        "row_seq",
        staging.sale_value().alias("amount"),
        array_position(lit(list(schema.STATUSES)), col("clean_status")).alias(
            "status_no"
        ),
    )
    # Pre-aggregate each sale by order id and by price, so plain counts give both distinct counts.
    grouping_sets = [["sale", "order_id"], ["sale", "clean_unit_price"]]
    partial_aggregates = sales.groupingSets(
        grouping_sets, "sale", "order_id", "clean_unit_price"
    ).agg(
        count("*").alias("rows"),
        F.min("row_seq").alias("row_seq"),
        min_by("amount", "row_seq").alias("amount"),
        bit_or(expr("shiftleft(1, int(status_no))")).alias("statuses"),
    )

    def order_level_value(column: str) -> Column:
        return when(col("order_id").isNotNull(), col(column))

    revenue_at_risk = F.sum(order_level_value("amount")) - min_by(
        "amount", order_level_value("row_seq")
    )
    return (
        partial_aggregates.groupBy("sale")
        .agg(
            F.min("row_seq").alias("kept_seq"),
            min_by("order_id", order_level_value("row_seq")).alias("kept_order_id"),
            F.sum(order_level_value("rows")).alias("row_count"),
            count("order_id").alias("id_count"),
            count("clean_unit_price").alias("price_count"),
            bit_count(bit_or("statuses")).cast("long").alias("status_count"),
            revenue_at_risk.cast(schema.AMOUNT).alias("amount_at_stake"),
        )
        .filter(col("id_count") > 1)
        .drop("sale")
    )


def split_customers(staged: DataFrame) -> DataFrame:
    """Return customers without an email whose name and phone match a customer who has one."""
    staged = materialize(staged.select(*model.CUSTOMER_SOURCE_COLUMNS))
    customers = model.build_customers(staged).dropna(subset="phone")
    candidates = (
        customers.dropna(subset="email")
        .groupBy("full_name", "phone")
        .agg(
            count("*").alias("candidate_count"),
            F.min("customer_id").alias("suggested_id"),
            min_by("email", "customer_id").alias("suggested_email"),
        )
    )
    order_counts = staged.groupBy("identity_key").agg(count("*").alias("order_count"))
    # Without an email the phone is the identity key, so the join keys are unique on both sides.
    return (
        customers.filter(col("email").isNull())
        .join(candidates, ["full_name", "phone"])
        .join(order_counts, "identity_key")
        .select("customer_id", *candidates.columns, "order_count")
    )


def ambiguous_date_impact(raw: DataFrame) -> DataFrame:
    """Compute monthly revenue both as parsed and with day and month swapped in ambiguous dates."""
    is_year_last = dates.detect_date_format(col("order_date")) != "ymd"
    daily_totals = (
        staging.stage(raw, [is_year_last.alias("year_last")])
        .dropna(subset="clean_order_date")
        .groupBy(col("clean_order_date").alias("day"), "year_last")
        .agg(count("*").alias("orders"), F.sum(staging.sale_value()).alias("amount"))
        .withColumn(
            "other_day", when(col("year_last"), dates.swap_day_and_month(col("day")))
        )
    )
    interpretations = [
        make_struct(month_start=trunc("day", "month"), standard=True),
        make_struct(
            month_start=trunc(coalesce("other_day", "day"), "month"), standard=False
        ),
    ]
    is_standard = col("standard")
    is_ambiguous = col("other_day").isNotNull()
    return (
        daily_totals.select("*", explode_structs(interpretations))
        .groupBy("month_start")
        .agg(
            total_count(when(is_standard, col("orders"))).alias("order_count"),
            total_count(when(is_standard & is_ambiguous, col("orders"))).alias(
                "ambiguous_orders"
            ),
            sum_amounts(when(is_standard, col("amount"))).alias("revenue"),
            sum_amounts(when(~is_standard, col("amount"))).alias("swapped_revenue"),
        )
    )


def price_outliers(staged: DataFrame, factor: int = 3, min_rows: int = 5) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below their product's median."""
    lines = materialize(staged.select("order_id", "product_key", "clean_unit_price"))
    medians = lower_median(lines, ["product_key"], "clean_unit_price").filter(
        (col("row_count") >= min_rows) & (col("median") > 0)
    )
    price = col("clean_unit_price")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        skew_join(lines, medians, "product_key")
        .select(
            *lines.columns, median.alias("median_price"), direction.alias("direction")
        )
        .dropna(subset="direction")
    )
