"""DuckDB reference queries for the second-stage jobs that do not train a model."""

from tillwise.plans.shared_sql import LOGGED_PAIRS_CTE, SPLIT_CTES
from tillwise.sources.tables import ITEM_ATTRIBUTES, USER_ATTRIBUTES

_LABELLED_CTES = f"""{SPLIT_CTES},
labelled AS (
    SELECT user_id, item_id, slot, (n IS NOT NULL)::INT AS target, coalesce(n, 0) AS n_purchases
    FROM (SELECT user_id, item_id, min(slot) AS slot FROM candidate_pairs GROUP BY ALL)
    LEFT JOIN (SELECT user_id, item_id, count(*) AS n FROM label_window GROUP BY ALL) USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM label_window))"""

_ATTRIBUTE_JOINS_SQL = "LEFT JOIN products ON product_id = item_id LEFT JOIN households ON household_key = user_id"
_TEXT_COLUMNS_SQL = ", ".join(
    f"coalesce({name}, '0') AS {name}"
    for name in (*ITEM_ATTRIBUTES[1:], *USER_ATTRIBUTES)
)
_CODE_COLUMNS_SQL = ", ".join(
    f"if({name} IS NULL, 0, dense_rank() OVER (ORDER BY {name} NULLS LAST))"
    for name in (*ITEM_ATTRIBUTES, *USER_ATTRIBUTES)
)

LABEL_CANDIDATES = f"WITH {_LABELLED_CTES} SELECT * FROM labelled"

_BEHAVIOUR_CTE = """
behaviour AS (
    SELECT user_id, sum(sales_value)::DOUBLE / count(*) AS bill_avg, max(week_no) AS week_last_bill,
           count(*) / nullif((SELECT w - 10 FROM latest) - min(week_no), 0) AS items_per_week
    FROM history GROUP BY user_id)"""

ENRICH_CANDIDATES = f"""
WITH {_LABELLED_CTES}, {_BEHAVIOUR_CTE}
SELECT user_id, item_id, target, product_id IS NOT NULL AS has_product,
       household_key IS NOT NULL AS has_household, coalesce(manufacturer, 0) AS manufacturer, {_TEXT_COLUMNS_SQL},
       coalesce(bill_avg, 0) AS bill_avg, coalesce(week_last_bill, 0) AS week_last_bill,
       coalesce(items_per_week, 0) AS items_per_week
FROM labelled LEFT JOIN behaviour USING (user_id) {_ATTRIBUTE_JOINS_SQL}"""

_FEATURE_COLUMNS = [
    *ITEM_ATTRIBUTES,
    *USER_ATTRIBUTES,
    "bill_avg",
    "week_last_bill",
    "items_per_week",
]

MISSING_ROWS = f"""
WITH {_LABELLED_CTES}, {_BEHAVIOUR_CTE},
gaps AS (
    SELECT user_id, item_id, [{", ".join(f"{name} IS NULL" for name in _FEATURE_COLUMNS)}] AS is_missing
    FROM labelled LEFT JOIN behaviour USING (user_id) {_ATTRIBUTE_JOINS_SQL})
SELECT user_id, item_id, list_where({_FEATURE_COLUMNS}, is_missing) AS missing FROM gaps WHERE list_bool_or(is_missing)"""

CATEGORY_CODES = f"""
SELECT user_id, item_id, [{_CODE_COLUMNS_SQL}]::INT[] AS codes
FROM (SELECT DISTINCT user_id, item_id FROM candidate_pairs) {_ATTRIBUTE_JOINS_SQL}"""

_UNPIVOT_ATTRIBUTES_SQL = " UNION ALL ".join(
    f"SELECT user_id, item_id, target, fold, '{name}' AS attribute, coalesce({name}::VARCHAR, '0') AS value FROM folded"
    for name in (*ITEM_ATTRIBUTES, *USER_ATTRIBUTES)
)

CATEGORY_PURCHASE_RATES = f"""
WITH {_LABELLED_CTES},
folded AS (SELECT *, (user_id % 5 + 5) % 5 AS fold FROM labelled {_ATTRIBUTE_JOINS_SQL}),
peers AS (
    SELECT *, count(*) OVER alike - count(*) OVER alike_in_fold AS n_peers,
           sum(target) OVER alike - sum(target) OVER alike_in_fold AS n_positive,
           (sum(target) OVER everyone - sum(target) OVER in_fold)
               / nullif(count(*) OVER everyone - count(*) OVER in_fold, 0) AS overall
    FROM ({_UNPIVOT_ATTRIBUTES_SQL})
    WINDOW everyone AS (PARTITION BY attribute), in_fold AS (PARTITION BY attribute, fold),
           alike AS (PARTITION BY attribute, value), alike_in_fold AS (PARTITION BY attribute, value, fold))
SELECT user_id, item_id, attribute, n_peers, (n_positive + 20 * coalesce(overall, 0)) / (n_peers + 20) AS rate
FROM peers"""

ITEM_PAIR_FEATURES = f"""
WITH {SPLIT_CTES},
lines AS (SELECT * FROM history LEFT JOIN products ON product_id = item_id),
items AS (
    SELECT item_id, count(DISTINCT user_id) AS buyers, sum(sales_value)::DOUBLE / nullif(sum(quantity), 0) AS item_price
    FROM lines GROUP BY ALL),
own AS (SELECT user_id, item_id, count(*) AS n, max(week_no) AS last_week FROM lines GROUP BY ALL),
tastes AS (SELECT user_id, commodity_desc, count(*) AS n_alike FROM lines GROUP BY ALL),
users AS (SELECT user_id, count(*) AS n_all FROM lines GROUP BY ALL)
SELECT user_id, item_id, coalesce(buyers, 0) AS item_buyers, item_price, coalesce(n, 0) AS pair_lines,
       (SELECT w - 9 FROM latest) - last_week AS weeks_since,
       if(commodity_desc IS NULL, NULL, coalesce(n_alike, 0) / n_all) AS commodity_share
FROM (SELECT DISTINCT user_id, item_id FROM candidate_pairs) LEFT JOIN products ON product_id = item_id
LEFT JOIN items USING (item_id) LEFT JOIN own USING (user_id, item_id)
LEFT JOIN tastes USING (user_id, commodity_desc) LEFT JOIN users USING (user_id)"""

RANKING_GROUPS = f"""
WITH {_LABELLED_CTES}
SELECT user_id, min(number) AS first_row, max(number) AS last_row, count(*) AS group_size,
       sum(target)::BIGINT AS n_positive
FROM (SELECT *, row_number() OVER (ORDER BY user_id, item_id) - 1 AS number FROM labelled) GROUP BY user_id"""

THRESHOLD_RECS = f"""
WITH {LOGGED_PAIRS_CTE}
SELECT user_id, list(item_id ORDER BY slot, item_id) AS items,
       list(item_id ORDER BY probability DESC, item_id) AS items_by_score
FROM logged WHERE probability > 0.5 GROUP BY user_id"""

RANK_BY_SCORE = f"""
WITH {LOGGED_PAIRS_CTE}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank_score DESC, item_id)::INT AS rank,
       item_id, rank_score AS score
FROM logged WHERE rank_score IS NOT NULL"""
