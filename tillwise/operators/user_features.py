"""Per-user features aggregated from purchase line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, try_divide

BEHAVIOUR_FEATURES = ("bill_avg", "week_last_bill", "items_per_week")


def basket_totals(purchases: DataFrame) -> DataFrame:
    """Return `(basket_id, user_id, total, n_lines)`; a basket shared by two users produces two rows."""
    return purchases.groupBy("basket_id", "user_id").agg(
        expr("sum(sales_value) as total"), expr("count(*) as n_lines")
    )


def count_weekly_lines(purchases: DataFrame) -> DataFrame:
    """Return `(user_id, week_no, item_cnt)`: the line item count for each week in which the user made a purchase."""
    return purchases.groupBy("user_id", "week_no").agg(expr("count(*) as item_cnt"))


def compute_user_totals(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the per-user aggregates that the features derive from. Results from separate loads can be merged."""
    return purchases.groupBy("user_id").agg(
        expr("count(*) as n_lines"),
        expr("sum(sales_value) as revenue"),
        expr("min(week_no) as week_oldest_bill"),
        expr("max(week_no) as week_last_bill"),
        *extra_aggs,
    )


def with_rates(totals: DataFrame, as_of_week: Column | int) -> DataFrame:
    """Add `bill_avg` (revenue per line item) and `items_per_week` (line items per week since the first purchase).

    `items_per_week` is null for a user first seen in `as_of_week`.
    """
    return totals.withColumns(
        {
            "bill_avg": expr("double(revenue) / n_lines"),
            "items_per_week": try_divide(
                "n_lines", as_of_week - expr("bigint(week_oldest_bill)")
            ),
        }
    )


def compute_behaviour_features(
    purchases: DataFrame, as_of_week: int | None = None
) -> DataFrame:
    """Compute all features per user, as of the last week by default. `basket_avg` is the revenue per basket."""
    reference_week = (
        purchases.selectExpr("max(week_no)").scalar()
        if as_of_week is None
        else as_of_week
    )
    basket_counts = purchases.groupBy("user_id").agg(
        expr("count(distinct basket_id) as n_baskets")
    )
    totals = compute_user_totals(purchases).join(basket_counts, "user_id", "left")
    return with_rates(totals, reference_week).withColumn(
        "basket_avg", expr("double(revenue) / n_baskets")
    )
