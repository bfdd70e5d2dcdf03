"""Per-item sales metrics over all purchase lines, including repeats, voids and refunds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    log,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from tillwise.runtime.ordering import top_n
from tillwise.runtime.scratch import materialize


def compute_item_totals(purchases: DataFrame) -> DataFrame:
    """Return `(item_id, n_sold, revenue)` with total units and revenue per item."""
    return purchases.groupBy("item_id").agg(
        expr("sum(quantity) as n_sold"), expr("sum(sales_value) as revenue")
    )


def compute_item_totals_and_reach(purchases: DataFrame) -> DataFrame:
    """Return `(item_id, n_sold, revenue, n_users)`, where `n_users` counts distinct buyers.

    The distinct count shuffles every user-item pair, so the sums are aggregated separately to stay out of that shuffle.
    """
    reach = purchases.groupBy("item_id").agg(expr("count(distinct user_id) as n_users"))
    return compute_item_totals(purchases).join(reach, "item_id")


def best_sellers(purchases: DataFrame, n: int) -> DataFrame:
    """Return `(item_id, n_sold, rank)` for the top `n` items by units sold, breaking ties by ascending id."""
    return top_n(
        compute_item_totals(purchases).drop("revenue"), [desc("n_sold"), "item_id"], n
    )


def total_users(purchases: DataFrame) -> Column:
    """Return the number of distinct users as a scalar subquery."""
    return purchases.selectExpr("count(distinct user_id)").scalar()


def compute_sales_stats(purchases: DataFrame) -> DataFrame:
    """Compute units sold, revenue, reach, mean price and log revenue per item.

    For log revenue, zero or negative revenue is replaced with the smallest positive item revenue.
    """
    item_totals = materialize(compute_item_totals_and_reach(purchases))
    min_positive_revenue = (
        item_totals.filter("revenue > 0").selectExpr("min(revenue)").scalar()
    )
    revenue = col("revenue")
    return item_totals.withColumns(
        {
            "user_share": col("n_users") / total_users(purchases),
            "mean_price": expr("try_divide(double(revenue), n_sold)"),
            "log_revenue": log(
                when(revenue > 0, revenue).otherwise(min_positive_revenue)
            ),
        }
    )


def compute_item_prices(purchases: DataFrame) -> DataFrame:
    """Return `(item_id, price)` with the mean unit price of each item with positive units and revenue."""
    sold_items = compute_item_totals(purchases).filter("n_sold > 0 and revenue > 0")
    return sold_items.selectExpr("item_id", "double(revenue) / n_sold as price")


def estimate_reach(
    purchases: DataFrame, min_user_share: float = 0.01, log2_entries: int = 13
) -> DataFrame:
    """Estimate distinct buyers per item with mergeable, bounded-size Theta sketches to avoid a user-item shuffle.

    A sketch keeps the 2^`log2_entries` smallest user hashes. It is exact below that many buyers, has a
    relative standard error of 2^(-`log2_entries` / 2) above, and does not depend on row order.
    """
    approx_user_count = theta_sketch_estimate(theta_sketch_agg("user_id", log2_entries))
    return (
        purchases.groupBy("item_id")
        .agg(approx_user_count.alias("n_users"))
        .withColumn("total_users", purchases.agg(approx_user_count).scalar())
        .withColumn("user_share", expr("n_users / total_users"))
        .withColumn("is_rare", col("user_share") < min_user_share)
    )
