"""Build the second-stage training set: candidates with labels and features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillwise.operators.interactions import PAIR_KEYS
from tillwise.operators.ranked_lists import deduplicate_candidates
from tillwise.operators.splits import WeekSplit, get_distinct_users
from tillwise.operators.user_features import (
    BEHAVIOUR_FEATURES,
    compute_behaviour_features,
)
from tillwise.runtime.joins import lookup_join
from tillwise.runtime.ordering import with_exclusive_cumsum
from tillwise.runtime.scratch import materialize

HISTORY_FEATURES = (
    "pair_lines",
    "pair_last_week",
    "commodity_share",
    "item_buyers",
    "item_lines_per_buyer",
    "item_recent_share",
    "item_price",
)


def label_pairs(candidates: DataFrame, window: DataFrame) -> DataFrame:
    """Return `(user_id, item_id, slot, target, n_purchases)` for the deduplicated candidates of buyers in `window`."""
    return with_labels(deduplicate_candidates(candidates), window).select(
        *PAIR_KEYS, "slot", "target", "n_purchases"
    )


def with_labels(pairs: DataFrame, window: DataFrame) -> DataFrame:
    """Add `n_purchases`, the pair's line item count in `window`, and `target`, 1 if that count is positive.

    Users with no purchases in the window are dropped, because inactivity is not negative feedback on the items.
    """
    purchase_counts = window.groupBy(*PAIR_KEYS).agg(expr("count(*) as n_purchases"))
    return (
        pairs.join(purchase_counts, PAIR_KEYS, "left")
        .join(get_distinct_users(window), "user_id", "left_semi")
        .fillna({"n_purchases": 0})
        .selectExpr("*", "int(n_purchases > 0) as target")
    )


def with_attributes(
    pairs: DataFrame, split: WeekSplit, products: DataFrame, households: DataFrame
) -> DataFrame:
    """Add product and household attributes and behaviour features from `split.history`, keeping every pair.

    `has_product` and `has_household` distinguish an unmatched join key from null attribute values.
    """
    user_features = households.selectExpr("*", "true as has_household").join(
        behaviour(split), "user_id", "full"
    )
    enriched = lookup_join(
        pairs, products.selectExpr("*", "true as has_product"), "item_id"
    )
    return lookup_join(enriched, user_features, "user_id").fillna(
        False, ["has_product", "has_household"]
    )


def behaviour(split: WeekSplit) -> DataFrame:
    """Return each user's `BEHAVIOUR_FEATURES` as of the end of `split.history`."""
    return compute_behaviour_features(split.history, split.label_start - 1).select(
        "user_id", *BEHAVIOUR_FEATURES
    )


def with_history(pairs: DataFrame, split: WeekSplit, products: DataFrame) -> DataFrame:
    """Add `HISTORY_FEATURES`: frequency, recency and price features at the user-item and item level.

    `commodity_share` is the fraction of the user's line items in the item's commodity; it is null for a user without
    history and for an item without a commodity. The other features are null when there are no matching purchases.
    """
    pair_totals = materialize(
        split.history.groupBy(*PAIR_KEYS).agg(
            expr("count(*) as n_lines"),
            expr("max(week_no) as last_week"),
            expr("sum(quantity) as quantity"),
            expr("sum(sales_value) as revenue"),
        )
    )
    recent_start = 2 * split.label_start - split.holdout_start
    item_features = pair_totals.groupBy("item_id").agg(
        expr("count(*) as item_buyers"),
        expr("avg(n_lines) as item_lines_per_buyer"),
        expr(f"avg(int(last_week >= {recent_start})) as item_recent_share"),
        expr("try_divide(double(sum(revenue)), sum(quantity)) as item_price"),
    )
    commodities = materialize(products.select("item_id", "commodity_desc"))
    commodity_keys = ["user_id", "commodity_desc"]
    commodity_totals = (
        lookup_join(pair_totals, commodities, "item_id")
        .groupBy(*commodity_keys)
        .agg(expr("sum(n_lines) as commodity_lines"))
    )
    user_totals = pair_totals.groupBy("user_id").agg(expr("sum(n_lines) as user_lines"))
    pair_features = pair_totals.selectExpr(
        *PAIR_KEYS, "n_lines as pair_lines", "last_week as pair_last_week"
    )
    enriched = lookup_join(
        lookup_join(
            pairs, item_features.join(commodities, "item_id", "full"), "item_id"
        ),
        user_totals,
        "user_id",
    )
    share = expr(
        "if(commodity_desc is null, null, zeroifnull(commodity_lines) / user_lines)"
    )
    enriched = (
        enriched.join(commodity_totals, commodity_keys, "left")
        .join(pair_features, PAIR_KEYS, "left")
        .withColumn("commodity_share", share)
    )
    return enriched.select(*pairs.columns, *HISTORY_FEATURES)


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill nulls with 0 in numeric columns and '0' in string columns. Empty and blank strings are unchanged."""
    return df.fillna(0).fillna("0")


def compute_ranking_groups(labelled_pairs: DataFrame) -> DataFrame:
    """Return each user's row range, `first_row` to `last_row` inclusive, in the pairs sorted by user."""
    group_sizes = labelled_pairs.groupBy("user_id").agg(
        expr("count(*) as group_size"), expr("sum(target) as n_positive")
    )
    return with_exclusive_cumsum(
        group_sizes, [], ["user_id"], col("group_size"), "first_row"
    ).selectExpr(
        "user_id",
        "first_row",
        "first_row + group_size - 1 as last_row",
        "group_size",
        "n_positive",
    )
