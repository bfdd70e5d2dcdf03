"""Common table expressions shared by the DuckDB reference queries."""

SPLIT_CTES = """
latest AS (SELECT max(week_no) AS w FROM purchases),
train AS (SELECT * FROM purchases WHERE week_no < (SELECT w - 3 FROM latest)),
holdout AS (SELECT * FROM purchases WHERE week_no >= (SELECT w - 3 FROM latest)),
history AS (SELECT * FROM purchases WHERE week_no < (SELECT w - 9 FROM latest)),
label_window AS (SELECT * FROM train WHERE week_no >= (SELECT w - 9 FROM latest))"""

LOGGED_PAIRS_CTE = """
logged AS (
    SELECT user_id, item_id, min(slot) AS slot,
           max(probability) FILTER (NOT isnan(probability)) AS probability,
           max(rank_score) FILTER (NOT isnan(rank_score)) AS rank_score
    FROM score_log GROUP BY ALL)"""


def rank_items_by_units_sql(relation: str) -> str:
    """Return a query that ranks the items in `relation` by total quantity."""
    return f"""
    SELECT item_id, sum(quantity)::BIGINT AS n_sold,
           row_number() OVER (ORDER BY sum(quantity) DESC, item_id)::INT AS rank
    FROM {relation} GROUP BY item_id"""


def rank_user_items_sql(relation: str) -> str:
    """Return a query that ranks each user's items in `relation` by row count."""
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, item_id)::INT AS rank,
           item_id, count(*) AS n_lines
    FROM {relation} GROUP BY user_id, item_id"""
