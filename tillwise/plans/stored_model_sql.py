"""DuckDB SQL reference queries for the stored-model jobs. They use brute force and are meant for small datasets."""

from tillwise.plans.shared_sql import (
    LOGGED_PAIRS_CTE,
    SPLIT_CTES,
    rank_user_items_sql,
    rank_items_by_units_sql,
)

_VECTORS_CTES = """
users AS (SELECT user_id, factors::DOUBLE[] AS v FROM user_vectors),
items AS (SELECT item_id, factors::DOUBLE[] AS v FROM item_vectors WHERE item_id != 999999)"""


def _top_items_sql(k: int, predicate: str = "true") -> str:
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
           item_id, score
    FROM (SELECT user_id, item_id, list_dot_product(users.v, items.v) AS score FROM users, items) AS scored
    WHERE {predicate} QUALIFY rank <= {k}"""


def _nearest_neighbours_sql(entity: str, k: int) -> str:
    return f"""
    SELECT id AS {entity}_id,
           row_number() OVER (PARTITION BY id ORDER BY round(cosine, 9) DESC, neighbor_id)::INT AS rank,
           neighbor_id, cosine
    FROM (SELECT a.{entity}_id AS id, b.{entity}_id AS neighbor_id, list_cosine_similarity(a.v, b.v) AS cosine
          FROM {entity}s AS a JOIN {entity}s AS b ON a.{entity}_id != b.{entity}_id
          WHERE list_dot_product(a.v, a.v) > 0 AND list_dot_product(b.v, b.v) > 0)
    QUALIFY rank <= {k}"""


REC_FROM_VECTORS = f"WITH {_VECTORS_CTES} {_top_items_sql(5)}"

_NEVER_BOUGHT_SQL = "NOT EXISTS (FROM purchases AS p WHERE p.user_id = scored.user_id AND p.item_id = scored.item_id)"

REC_UNSEEN_ITEMS = f"WITH {_VECTORS_CTES} {_top_items_sql(5, _NEVER_BOUGHT_SQL)}"

SIMILAR_ITEMS = f"WITH {_VECTORS_CTES} {_nearest_neighbours_sql('item', 5)}"

SIMILAR_USERS = f"WITH {_VECTORS_CTES} {_nearest_neighbours_sql('user', 5)}"

REC_SIMILAR_ITEMS = f"""
WITH {_VECTORS_CTES},
seeds AS ({rank_user_items_sql("purchases WHERE item_id IN (SELECT item_id FROM items WHERE list_dot_product(v, v) > 0)")}),
nearest AS ({_nearest_neighbours_sql("item", 1)}),
proposals AS (
    SELECT user_id, neighbor_id, min(seeds.rank) AS seed_rank, arg_min(item_id, seeds.rank) AS seed_item_id
    FROM seeds JOIN nearest USING (item_id) WHERE seeds.rank <= 5 GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY seed_rank)::INT AS rank,
       neighbor_id AS item_id, seed_item_id
FROM proposals"""

REC_SIMILAR_USERS = f"""
WITH {_VECTORS_CTES},
offers AS (
    SELECT near.user_id, best.item_id, neighbor_id, if(best.rank = 1, near.rank, 100 + best.rank) AS turn
    FROM ({_nearest_neighbours_sql("user", 5)}) AS near JOIN ({_top_items_sql(20)}) AS best ON best.user_id = neighbor_id
    WHERE best.rank = 1 OR near.rank = 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY min(turn))::INT AS rank, item_id,
       arg_min(neighbor_id, turn) AS neighbor_id
FROM offers GROUP BY user_id, item_id QUALIFY rank <= 5"""

COLD_START_POPULAR = f"""
WITH {SPLIT_CTES}, {_VECTORS_CTES},
best AS (SELECT list(ranked) FROM ({rank_items_by_units_sql("purchases WHERE item_id != 999999")}) AS ranked WHERE rank <= 40),
unknown AS (SELECT user_id FROM holdout EXCEPT SELECT user_id FROM users)
SELECT user_id, rank, item_id, 'als' AS source FROM ({_top_items_sql(40, "user_id IN (SELECT user_id FROM holdout)")})
UNION ALL
SELECT user_id, entry.rank, entry.item_id, 'popular'
FROM (SELECT user_id, unnest((FROM best)) AS entry FROM unknown)"""

FALLBACK_CASCADE = f"""
WITH {SPLIT_CTES}, {_VECTORS_CTES}, {LOGGED_PAIRS_CTE},
liked AS (
    SELECT user_id, list(item_id ORDER BY slot, item_id) AS reranked FROM logged
    WHERE probability > 0.5 GROUP BY user_id),
modelled AS (SELECT user_id, list(item_id ORDER BY rank) AS als FROM ({_top_items_sql(5)}) GROUP BY user_id),
best AS (SELECT list(item_id ORDER BY rank) FROM ({rank_items_by_units_sql("history")}) WHERE rank <= 5),
offered AS (
    SELECT user_id, coalesce(reranked, []) AS head, coalesce(als, (FROM best), []) AS backup,
           CASE WHEN reranked IS NOT NULL THEN 'reranked' WHEN als IS NOT NULL THEN 'als' ELSE 'popular' END AS tier
    FROM (SELECT DISTINCT user_id FROM holdout) LEFT JOIN liked USING (user_id) LEFT JOIN modelled USING (user_id))
SELECT user_id, tier,
       (head || [x FOR x IN backup IF NOT list_contains(head, x)])[:greatest(5, len(head))] AS items,
       (head || backup)[:greatest(5, len(head))] AS items_plain
FROM offered"""
