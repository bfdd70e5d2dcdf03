"""DuckDB reference queries for the splitting and masking jobs."""

from tillwise.operators.masking import NON_GROCERY_DEPARTMENTS, SERVICE_DEPARTMENTS
from tillwise.plans.shared_sql import SPLIT_CTES, rank_items_by_units_sql

_LINE_COLUMNS_SQL = "user_id, basket_id, item_id, quantity, sales_value, week_no"


def _items_by_price_sql(operator: str, threshold: str, table: str) -> str:
    """Build a query for the items in `table` whose unit price is above or below `threshold`, per `operator`."""
    return f"""
    SELECT item_id FROM {table} GROUP BY item_id
    HAVING CASE WHEN sum(quantity) > 0 THEN sum(sales_value) {operator} {threshold} * sum(quantity)::BIGINT
                WHEN sum(quantity) < 0 THEN {threshold} * sum(quantity)::BIGINT {operator} sum(sales_value)
                ELSE sum(sales_value) {operator} 0 END"""


def _rare_items_sql(inverse_min_share: int, table: str) -> str:
    return f"""
    SELECT item_id FROM {table} GROUP BY item_id
    HAVING {inverse_min_share} * count(DISTINCT user_id) < (SELECT count(DISTINCT user_id) FROM purchases)"""


def _department_items_sql(departments: tuple[str, ...]) -> str:
    return f"SELECT product_id FROM products WHERE department IN {departments}"


_ITEM_METRICS_CTES = f"""
ranked AS ({rank_items_by_units_sql("purchases")}),
fresh AS (SELECT * FROM purchases WHERE week_no >= (SELECT max(week_no) - 53 FROM purchases))"""

HOLDOUT_SPLIT = f"""
WITH {SPLIT_CTES}
SELECT {_LINE_COLUMNS_SQL}, 'train' AS split FROM train UNION ALL SELECT {_LINE_COLUMNS_SQL}, 'test' FROM holdout"""

TWO_LEVEL_SPLIT = f"""
WITH {SPLIT_CTES}
SELECT {_LINE_COLUMNS_SQL}, 'history' AS split FROM history
UNION ALL SELECT {_LINE_COLUMNS_SQL}, 'label' FROM label_window
UNION ALL SELECT {_LINE_COLUMNS_SQL}, 'final' FROM holdout"""

WARM_COLD_USERS = f"""
WITH {SPLIT_CTES}
SELECT *, user_id IN (SELECT user_id FROM history) AS is_warm
FROM (SELECT 'label' AS split, user_id FROM label_window UNION SELECT 'final', user_id FROM holdout)"""

USER_ACTUALS = f"""
WITH {SPLIT_CTES},
first_seen AS (
    SELECT * FROM holdout
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY week_no, basket_id) = 1)
SELECT user_id, list(item_id ORDER BY week_no, basket_id, item_id) AS actual
FROM first_seen GROUP BY user_id"""

PREFILTER_ITEMS = f"""
WITH {_ITEM_METRICS_CTES},
judged AS (
    SELECT *, CASE WHEN rank > 5000 THEN 'long_tail'
                   WHEN rank <= 50 THEN 'best_seller'
                   WHEN item_id IN ({_rare_items_sql(100, "purchases")}) THEN 'rare'
                   WHEN week_no < (SELECT min(week_no) FROM fresh) THEN 'stale'
                   WHEN item_id IN ({_department_items_sql(NON_GROCERY_DEPARTMENTS)}) THEN 'department'
                   WHEN item_id IN ({_items_by_price_sql("<", "0.9", "fresh")}) THEN 'cheap'
                   WHEN item_id IN ({_items_by_price_sql(">", "1500", "fresh")}) THEN 'expensive' END AS rule
    FROM purchases JOIN ranked USING (item_id))
SELECT {_LINE_COLUMNS_SQL}, if(rule IS NULL, item_id, 999999) AS masked_item_id, rule FROM judged"""

PREFILTER_LIGHT = f"""
WITH {_ITEM_METRICS_CTES},
judged AS (
    SELECT *, CASE WHEN rank <= 3 THEN 'best_seller'
                   WHEN week_no < (SELECT min(week_no) FROM fresh) THEN 'stale'
                   WHEN item_id IN ({_items_by_price_sql("<", "0.9", "fresh")}) THEN 'cheap'
                   WHEN item_id IN ({_rare_items_sql(200, "fresh")}) THEN 'rare'
                   WHEN item_id IN ({_department_items_sql(SERVICE_DEPARTMENTS)}) THEN 'department' END AS rule
    FROM purchases JOIN ranked USING (item_id))
SELECT {_LINE_COLUMNS_SQL}, if(rule IS NULL, item_id, 999999) AS masked_item_id, rule FROM judged"""

ITEM_CATALOG = f"""
WITH {SPLIT_CTES}
SELECT DISTINCT masked_item_id AS item_id
FROM ({PREFILTER_ITEMS.replace("purchases", "history")}) WHERE masked_item_id != 999999"""

ITEM_RULE_FLAGS = f"""
WITH {_ITEM_METRICS_CTES}
SELECT item_id, rank > 5000 AS is_long_tail, rank <= 50 AS is_best_seller,
       item_id IN ({_rare_items_sql(100, "purchases")}) AS is_rare,
       item_id NOT IN (SELECT item_id FROM fresh) AS is_stale,
       item_id IN ({_department_items_sql(NON_GROCERY_DEPARTMENTS)}) AS in_excluded_department,
       item_id IN ({_items_by_price_sql("<", "0.9", "purchases")}) AS is_cheap,
       item_id IN ({_items_by_price_sql(">", "1500", "purchases")}) AS is_expensive
FROM ranked"""

FILTER_IMPACT = f"""
WITH judged AS (
    SELECT 'full' AS preset, * FROM ({PREFILTER_ITEMS}) UNION ALL SELECT 'light', * FROM ({PREFILTER_LIGHT}))
SELECT preset, count(DISTINCT item_id) AS n_items_before, count(DISTINCT masked_item_id) AS n_items_after,
       (SELECT count(*) FROM ({rank_items_by_units_sql("purchases")}) WHERE n_sold = 0) AS n_zero_unit_items,
       count(item_id) AS n_lines, count(rule) AS n_lines_masked,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (rule IS NULL) AS n_users_all_masked
FROM (VALUES ('full'), ('light')) AS presets (preset) LEFT JOIN judged USING (preset) GROUP BY preset"""

DEPARTMENT_AUDIT = f"""
SELECT department, count(DISTINCT product_id) AS n_products, count(item_id) AS n_lines
FROM (SELECT unnest({list(SERVICE_DEPARTMENTS)}) AS department)
LEFT JOIN products USING (department) LEFT JOIN purchases ON item_id = product_id
GROUP BY department"""
