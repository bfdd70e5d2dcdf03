"""DuckDB reference queries for the exploration jobs."""

from collections.abc import Callable

from tillwise.sources.tables import (
    HOUSEHOLDS_SCHEMA,
    PRODUCTS_SCHEMA,
    PURCHASES_SCHEMA,
    normalize_column_name,
)

_COLUMNS = [
    (table, *column.split(" "))
    for table, schema in {
        "purchases": PURCHASES_SCHEMA,
        "products": PRODUCTS_SCHEMA,
        "households": HOUSEHOLDS_SCHEMA,
    }.items()
    for column in schema.split(", ")
]


def _union_per_column_sql(
    build_select: Callable[[str], str],
    kinds: tuple[str, ...] = ("",),
    skip_table: str = "",
) -> str:
    """Union one query per source column whose type matches a prefix in `kinds`, aliasing the column as `x`."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{normalize_column_name(name)}' AS column_name, *
        FROM (WITH source AS (SELECT {name} AS x FROM {table}) {build_select(data_type)})"""
        for table, name, data_type in _COLUMNS
        if data_type.startswith(kinds) and table != skip_table
    )


PROFILE_RETAIL_TABLES = _union_per_column_sql(lambda data_type: f"""
    SELECT '{data_type}' AS data_type, count(*) AS n_rows, count(x) AS n_filled,
           count(*) FILTER (regexp_full_match(x::VARCHAR, ' *')) AS n_blank, count(DISTINCT x) AS n_distinct
    FROM source""")

NUMERIC_SUMMARY = _union_per_column_sql(
    lambda _: """
    SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
           max(x) AS max_value
    FROM (SELECT x::DOUBLE AS x FROM source)""",
    kinds=("int", "bigint", "decimal"),
    skip_table="households",
)

CATEGORICAL_PROFILE = _union_per_column_sql(
    lambda _: """
    SELECT x::VARCHAR AS value, count(*) AS n_rows FROM source
    WHERE x IS NOT NULL AND (SELECT count(DISTINCT x) FROM source) < 310 GROUP BY x""",
    kinds=("int", "bigint", "string"),
)

ATTRIBUTE_COVERAGE = "\nUNION ALL\n".join(
    f"""
    SELECT '{entity}' AS entity, count(DISTINCT id) AS n_active, (SELECT count(*) FROM {table}) AS n_described,
           count(DISTINCT id) FILTER (known) AS n_both, n_both / nullif(n_active, 0) AS coverage,
           count(*) FILTER (NOT known) AS n_lines_missing
    FROM (SELECT {entity}_id AS id, {entity}_id IN (SELECT {key} FROM {table}) AS known FROM purchases)"""
    for entity, table, key in (
        ("user", "households", "household_key"),
        ("item", "products", "product_id"),
    )
)

_ITEMS_CTE = """
items AS (
    SELECT item_id, sum(quantity)::BIGINT AS n_sold, sum(sales_value)::DECIMAL(28, 2) AS revenue,
           count(DISTINCT user_id) AS n_users
    FROM purchases GROUP BY item_id)"""

ITEM_SALES_STATS = f"""
WITH {_ITEMS_CTE}
SELECT *, n_users / (SELECT count(DISTINCT user_id) FROM purchases) AS user_share,
       revenue::DOUBLE / nullif(n_sold, 0) AS mean_price,
       ln(if(revenue > 0, revenue, (SELECT min(revenue) FROM items WHERE revenue > 0))) AS log_revenue
FROM items"""

TOP_ITEMS = f"""
WITH {_ITEMS_CTE},
entries AS (
    SELECT 'most_units' AS board, 50 AS length, -1 AS direction, item_id, n_sold::DOUBLE AS measure FROM items
    UNION ALL SELECT 'fewest_units', 7, 1, item_id, n_sold FROM items
    UNION ALL SELECT 'most_buyers', 5, -1, item_id, n_users FROM items
    UNION ALL SELECT 'fewest_buyers', 5, 1, item_id, n_users FROM items
    UNION ALL SELECT 'highest_price', 15, -1, item_id, revenue::DOUBLE / n_sold FROM items WHERE n_sold > 0)
SELECT board,
       row_number() OVER (PARTITION BY board ORDER BY direction * round(measure, 6), item_id)::INT AS rank,
       item_id, measure, department, brand, sub_commodity_desc
FROM entries LEFT JOIN products ON product_id = item_id QUALIFY rank <= length"""

BASKET_TOTALS = """
SELECT basket_id, user_id, sum(sales_value)::DECIMAL(28, 2) AS total, count(*) AS n_lines
FROM purchases GROUP BY ALL"""

USER_WEEKLY_LINES = (
    "SELECT user_id, week_no, count(*) AS item_cnt FROM purchases GROUP BY ALL"
)

USER_FEATURE_TABLE = """
WITH users AS (
    SELECT user_id, sum(sales_value)::DOUBLE / count(*) AS bill_avg,
           sum(sales_value)::DOUBLE / count(DISTINCT basket_id) AS basket_avg,
           min(week_no) AS week_oldest_bill, max(week_no) AS week_last_bill,
           count(*) / nullif((SELECT max(week_no) FROM purchases) - min(week_no), 0) AS items_per_week
    FROM purchases GROUP BY user_id)
SELECT * EXCLUDE (household_key) FROM users LEFT JOIN households ON household_key = user_id"""
