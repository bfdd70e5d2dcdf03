"""Exploratory jobs that profile the source tables and compute item and user statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import item_stats, profiling, user_features
from tillwise.runtime.frames import union_tables
from tillwise.runtime.ordering import top_n
from tillwise.runtime.scratch import materialize
from tillwise.sources.tables import Tables

MEASURES = ("quantity", "sales_value", "week_no", "shelf_discount", "coupon_discount")

# Leaderboard name -> (measure, descending, limit).
LEADERBOARDS = {
    "most_units": ("n_sold", True, 50),
    "fewest_units": ("n_sold", False, 7),
    "most_buyers": ("n_users", True, 5),
    "fewest_buyers": ("n_users", False, 5),
    "highest_price": ("price", True, 15),
}


def profile_retail_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the row, non-null, blank and distinct counts of each source column."""
    profiles = {
        name: profiling.profile_columns(table)
        for name, table in _load_source_tables(spark, data_dir).items()
    }
    return union_tables(profiles, "table_name")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each numeric column of purchases and products."""
    tables = Tables(spark, data_dir)
    return profiling.summarize_numeric_columns(
        {"purchases": tables.purchases, "products": tables.products}
    )


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the purchase measures in one scan, to profile very large tables quickly."""
    return profiling.estimate_quartiles(Tables(spark, data_dir).purchases, MEASURES)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for each string or integer source column with fewer than 310 distinct values."""
    counts = {
        name: profiling.compute_value_frequencies(table)
        for name, table in _load_source_tables(spark, data_dir).items()
    }
    return union_tables(counts, "table_name")


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many buyers have demographics and how many sold items have a product record."""
    tables = Tables(spark, data_dir)
    return union_tables(
        {
            "user": profiling.compute_key_coverage(
                tables.purchases, tables.households, "user_id"
            ),
            "item": profiling.compute_key_coverage(
                tables.purchases, tables.products, "item_id"
            ),
        },
        "entity",
    )


def item_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's units sold, revenue, reach and mean price, which are used for masking and sampling."""
    return item_stats.compute_sales_stats(Tables(spark, data_dir).purchases)


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct buyers with sketches, and flag items bought by under 1% of users."""
    return item_stats.estimate_reach(Tables(spark, data_dir).purchases)


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item leaderboards by units sold, buyer count and price, joined with product attributes."""
    tables = Tables(spark, data_dir)
    stats = item_stats.compute_item_totals_and_reach(tables.purchases)
    stats = materialize(
        stats.selectExpr("*", "if(n_sold > 0, double(revenue) / n_sold, null) as price")
    )

    def build_leaderboard(measure: str, descending: bool, limit: int) -> DataFrame:
        sort_key = F.round("measure", 6)
        item_measures = stats.selectExpr(
            "item_id", f"double({measure}) as measure"
        ).filter("measure is not null")
        return top_n(
            item_measures,
            [sort_key.desc() if descending else sort_key, "item_id"],
            limit,
        )

    leaderboards = union_tables(
        {name: build_leaderboard(*spec) for name, spec in LEADERBOARDS.items()}, "board"
    )
    return leaderboards.join(tables.products, "item_id", "left").select(
        "board",
        "rank",
        "item_id",
        "measure",
        "department",
        "brand",
        "sub_commodity_desc",
    )


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales total and line count per basket and user."""
    return user_features.basket_totals(Tables(spark, data_dir).purchases)


def user_weekly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's purchase lines per week."""
    return user_features.count_weekly_lines(Tables(spark, data_dir).purchases)


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-buyer features: average spend, first and last week, purchase rate and any available demographics."""
    tables = Tables(spark, data_dir)
    behaviour_features = user_features.compute_behaviour_features(
        tables.purchases
    ).select(
        "user_id",
        "bill_avg",
        "basket_avg",
        "week_oldest_bill",
        "week_last_bill",
        "items_per_week",
    )
    return behaviour_features.join(tables.households, "user_id", "left")


def _load_source_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    return {
        "purchases": tables.purchases,
        "products": tables.products,
        "households": tables.households,
    }
