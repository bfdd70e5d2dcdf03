"""Rule-based masking of items that should not be recommended.

Masking replaces a purchase line's item id with a placeholder and preserves the row and its user. All rules are
evaluated on a single per-item aggregate, which is joined back to the purchase lines once.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from tillwise.operators.item_stats import total_users
from tillwise.operators.splits import last_week
from tillwise.runtime.frames import create_single_column_table
from tillwise.runtime.joins import lookup_join
from tillwise.runtime.ordering import top_n
from tillwise.runtime.scratch import materialize

PLACEHOLDER_ITEM_ID = 999999

# Departments that are never recommended: wholesale, services and store supplies.
SERVICE_DEPARTMENTS = (
    "PROD-WHS SALES",
    "RX",
    "MEAT-WHSE",
    "HBC",
    "CNTRL/STORE SUP",
    "POSTAL CENTER",
    "PHOTO",
    "VIDEO",
    "PHARMACY SUPPLY",
)
# The strict preset also excludes drugstore goods, fuel and coupons.
NON_GROCERY_DEPARTMENTS = (
    "DRUG GM",
    "KIOSK-GAS",
    "COUP/STR & MFG",
    *SERVICE_DEPARTMENTS,
)


@dataclass(frozen=True)
class MaskRules:
    """Masking rules, their precedence and their thresholds. Each line is labelled with the first matching rule.

    - `long_tail`: the item is outside the top `catalog_size` by units sold.
    - `best_seller`: the item is in the top `n_best_sellers`, so it sells without being recommended.
    - `rare`: the item was bought by less than `min_user_share` of all users.
    - `stale`: the line is more than `fresh_weeks` old. Later buyer and price rules use only fresh lines.
    - `dormant`: all of the item's lines are more than `fresh_weeks` old.
    - `department`: the item's department exactly matches one of `departments`.
    - `cheap`, `expensive`: the item's revenue per unit is below `min_price` or above `max_price`, respectively.
    """

    order: tuple[str, ...]
    catalog_size: int = 5000
    n_best_sellers: int = 50
    min_user_share: Decimal = Decimal("0.01")
    fresh_weeks: int = 53
    departments: tuple[str, ...] = NON_GROCERY_DEPARTMENTS
    min_price: Decimal = Decimal("0.9")
    max_price: Decimal = Decimal("1500")
    placeholder: int = PLACEHOLDER_ITEM_ID


FULL_RULES = MaskRules(
    ("long_tail", "best_seller", "rare", "stale", "department", "cheap", "expensive")
)
LIGHT_RULES = MaskRules(
    ("best_seller", "stale", "cheap", "rare", "department"),
    n_best_sellers=3,
    min_user_share=Decimal("0.005"),
    departments=SERVICE_DEPARTMENTS,
)
LONG_TAIL_RULES = MaskRules(("long_tail",))
HEAD_AND_TAIL_RULES = MaskRules(("long_tail", "best_seller"))

_ITEM_RULES = (
    "long_tail",
    "best_seller",
    "rare",
    "dormant",
    "department",
    "cheap",
    "expensive",
)


def drop_placeholder(
    df: DataFrame, placeholder: int = PLACEHOLDER_ITEM_ID
) -> DataFrame:
    """Drop rows whose `item_id` is the placeholder."""
    return df.filter(f"item_id != {placeholder}")


def get_catalog_items(
    purchases: DataFrame, placeholder: int = PLACEHOLDER_ITEM_ID
) -> DataFrame:
    """Return the distinct unmasked items, from which random candidates are sampled."""
    return drop_placeholder(purchases, placeholder).select("item_id").distinct()


def apply_mask_rules(
    purchases: DataFrame, rules: MaskRules, products: DataFrame | None = None
) -> DataFrame:
    """Add the columns `masked_item_id` and `rule` (the first matching rule, or null if none match).

    `products` is required only for the department rule.
    """
    cutoff_week = _get_recency_cutoff_week(purchases, rules)
    item_flags = _evaluate_item_rules(purchases, products, rules, cutoff_week)

    def build_first_match_expr(stale_predicate: str) -> str:
        predicates = {
            rule: stale_predicate if rule == "stale" else rule for rule in rules.order
        }
        return (
            "case "
            + " ".join(
                f"when {predicate} then '{rule}'"
                for rule, predicate in predicates.items()
            )
            + " end"
        )

    matched_rules = item_flags.selectExpr(
        "item_id",
        f"{build_first_match_expr('true')} as _if_stale",
        f"{build_first_match_expr('false')} as _if_fresh",
    )
    return (
        lookup_join(purchases, matched_rules, "item_id")
        .withColumn("rule", expr(f"if(week_no < {cutoff_week}, _if_stale, _if_fresh)"))
        .withColumn(
            "masked_item_id", expr(f"if(rule is null, item_id, {rules.placeholder})")
        )
        .select(*purchases.columns, "masked_item_id", "rule")
    )


def mask_items(
    purchases: DataFrame, rules: MaskRules, products: DataFrame | None = None
) -> DataFrame:
    """Replace `item_id` with the placeholder on lines that match a rule, preserving all rows and columns."""
    flagged_purchases = apply_mask_rules(purchases, rules, products)
    return flagged_purchases.withColumn("item_id", col("masked_item_id")).select(
        *purchases.columns
    )


def compute_item_flags(
    purchases: DataFrame, products: DataFrame, thresholds: MaskRules = FULL_RULES
) -> DataFrame:
    """Return one row per item with a boolean column per item rule, each evaluated independently over all lines."""
    rules = replace(thresholds, order=_ITEM_RULES)
    return _evaluate_item_rules(
        purchases, products, rules, _get_recency_cutoff_week(purchases, rules)
    )


def summarize_mask_impact(flagged_purchases: DataFrame) -> DataFrame:
    """Summarize `apply_mask_rules` output in one row: items before and after, masked lines and fully masked users."""
    per_item = flagged_purchases.groupBy("item_id").agg(
        expr("sum(quantity) as units"),
        expr("count(*) as lines"),
        expr("count(rule) as masked"),
    )
    items_after = flagged_purchases.selectExpr("count(distinct masked_item_id)")
    per_user = flagged_purchases.groupBy("user_id").agg(
        expr("every(rule is not null) as all_masked")
    )
    return per_item.selectExpr(
        "count(*) as n_items_before",
        "count_if(units = 0) as n_zero_unit_items",
        "zeroifnull(sum(lines)) as n_lines",
        "zeroifnull(sum(masked)) as n_lines_masked",
    ).select(
        "n_items_before",
        items_after.scalar().alias("n_items_after"),
        "n_zero_unit_items",
        "n_lines",
        "n_lines_masked",
        per_user.selectExpr("count_if(all_masked)")
        .scalar()
        .alias("n_users_all_masked"),
    )


def audit_departments(
    purchases: DataFrame, products: DataFrame, departments: Sequence[str]
) -> DataFrame:
    """Count the products and purchase lines that masking each department would affect, with 0 where there are none."""
    departments_df = create_single_column_table(
        purchases.sparkSession, departments, "department string"
    )
    department_counts = (
        products.filter(col("department").isin(*departments))
        .join(purchases.groupBy("item_id").count(), "item_id", "left")
        .groupBy("department")
        .agg(expr("count(*) as n_products"), expr("sum(count) as n_lines"))
    )
    return departments_df.join(department_counts, "department", "left").fillna(0)


def _get_recency_cutoff_week(purchases: DataFrame, rules: MaskRules) -> int:
    has_recency_rule = "stale" in rules.order or "dormant" in rules.order
    return last_week(purchases) - rules.fresh_weeks if has_recency_rule else 0


def _evaluate_item_rules(
    purchases: DataFrame, products: DataFrame | None, rules: MaskRules, cutoff_week: int
) -> DataFrame:
    """Return `item_id` and a boolean column named after each item rule in `rules.order`."""
    item_metrics = _compute_item_metrics(
        purchases, cutoff_week, max(rules.catalog_size, rules.n_best_sellers)
    )
    if "department" in rules.order:
        if products is None:
            raise ValueError("The department rule needs the products table.")
        excluded_products = products.filter(col("department").isin(*rules.departments))
        item_metrics = item_metrics.join(
            excluded_products.select("item_id", "department"), "item_id", "left"
        )

    flag_exprs, scope = [], "all"
    for rule in rules.order:
        if rule == "stale":
            scope = "fresh"
        else:
            flag_exprs.append(f"{_build_rule_predicate(rule, rules, scope)} as {rule}")
    return item_metrics.selectExpr("item_id", *flag_exprs)


def _compute_item_metrics(
    purchases: DataFrame, cutoff_week: int, max_rank: int
) -> DataFrame:
    """Compute per-item buyers, units and revenue over all and fresh lines, and rank the top `max_rank` by units.

    Counting buyers is the expensive step, and Spark prunes it from the plan unless a rule references the counts.
    """
    fresh_predicate = f"week_no >= {cutoff_week}"
    totals = purchases.groupBy("item_id").agg(
        expr("sum(quantity) as all_units"),
        expr("sum(sales_value) as all_revenue"),
        expr(f"sum(if({fresh_predicate}, quantity, 0)) as fresh_units"),
        expr(f"sum(if({fresh_predicate}, sales_value, 0)) as fresh_revenue"),
    )
    totals = materialize(totals)
    ranked = top_n(totals, [desc("all_units"), "item_id"], max_rank).select(
        "item_id", "rank"
    )
    reach = (
        purchases.groupBy("item_id", "user_id")
        .agg(expr(f"any({fresh_predicate}) as is_fresh"))
        .groupBy("item_id")
        .agg(expr("count(*) as all_buyers"), expr("count_if(is_fresh) as fresh_buyers"))
    )
    item_metrics = totals.join(broadcast(ranked), "item_id", "left").join(
        reach, "item_id", "left"
    )
    return item_metrics.withColumn("total_users", total_users(purchases))


def _build_rule_predicate(rule: str, rules: MaskRules, scope: str) -> str:
    """Build the SQL predicate for an item rule, using the metrics for `scope` (`all` or `fresh` lines)."""
    # Compare prices by cross-multiplying decimals, which is exact. With zero units, the price is treated as
    # infinite with the sign of the revenue; an item with zero units and zero revenue matches neither price rule.
    revenue_expr = f"if({scope}_units < 0, -{scope}_revenue, {scope}_revenue)"
    predicates = {
        "long_tail": f"coalesce(rank > {rules.catalog_size}, true)",
        "best_seller": f"coalesce(rank <= {rules.n_best_sellers}, false)",
        "rare": f"{scope}_buyers < {rules.min_user_share} * total_users",
        "dormant": "fresh_buyers = 0",
        "department": "department is not null",
        "cheap": f"{revenue_expr} < {rules.min_price} * abs({scope}_units)",
        "expensive": f"{revenue_expr} > {rules.max_price} * abs({scope}_units)",
    }
    if rule not in predicates:
        raise ValueError(f"Unknown masking rule {rule!r}")
    return predicates[rule]
