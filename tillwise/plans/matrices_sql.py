"""DuckDB reference queries for the interaction, weighting and encoding jobs."""

from tillwise.sources.tables import ITEM_ATTRIBUTES, USER_ATTRIBUTES

INTERACTION_MATRIX = """
SELECT user_id, item_id, count(*) AS count_weight, 1 AS binary_weight, sum(quantity)::BIGINT AS quantity_weight
FROM purchases GROUP BY user_id, item_id"""

_TERMS_CTE = """
terms AS (
    SELECT user_id, item_id, count(*) AS w, sum(count(*)) OVER (PARTITION BY item_id) AS length,
           ln((SELECT count(DISTINCT item_id) FROM purchases))
           - ln(1 + count(*) OVER (PARTITION BY user_id)) AS idf
    FROM purchases GROUP BY user_id, item_id)"""

WEIGHT_TFIDF = (
    f"WITH {_TERMS_CTE} SELECT user_id, item_id, sqrt(w) * idf AS weight FROM terms"
)

WEIGHT_BM25 = f"""
WITH {_TERMS_CTE},
typical AS (SELECT count(*) / count(DISTINCT item_id) FROM purchases)
SELECT user_id, item_id, idf * w * 101 / (100 * (0.2 + 0.8 * length / (FROM typical)) + w) AS weight
FROM terms"""

ID_INDEX = """
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY id) - 1 AS idx
FROM (SELECT 'user' AS entity, user_id AS id FROM purchases UNION SELECT 'item', item_id FROM purchases)"""


def _cells(entity: str, table: str, join_key: str, attributes: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{entity}' AS entity, id, {position} AS position, '{name}' AS attribute,
                   coalesce({name}::VARCHAR, '') AS value
            FROM {entity}s LEFT JOIN {table} ON {join_key} = id"""
        for position, name in enumerate(attributes)
    )


ONE_HOT_FEATURES = f"""
WITH users AS (SELECT DISTINCT user_id AS id FROM purchases),
items AS (SELECT item_id AS id FROM purchases UNION SELECT 999999)
SELECT entity, id, attribute, value,
       dense_rank() OVER (PARTITION BY entity ORDER BY position, value)::INT - 1 AS feature_index
FROM ({_cells("user", "households", "household_key", USER_ATTRIBUTES)}
      UNION ALL {_cells("item", "products", "product_id", ITEM_ATTRIBUTES)})"""
