"""DuckDB SQL reference queries for the baseline jobs that use no random sampling."""

from tillwise.plans.shared_sql import (
    SPLIT_CTES,
    rank_user_items_sql,
    rank_items_by_units_sql,
)

REC_POPULAR = f"""
WITH {SPLIT_CTES},
best AS (SELECT list(ranked) FROM ({rank_items_by_units_sql("train WHERE item_id != 999999")}) AS ranked WHERE rank <= 5)
SELECT user_id, entry.rank, entry.item_id, entry.n_sold
FROM (SELECT user_id, unnest((FROM best)) AS entry FROM (SELECT DISTINCT user_id FROM holdout))"""

UNTRAINED_HOLDOUT_SCORES = f"""
WITH {SPLIT_CTES},
entries AS (
    SELECT 'popular' AS model, user_id, item_id FROM ({REC_POPULAR})
    UNION ALL SELECT 'own', user_id, item_id FROM ({rank_user_items_sql("train WHERE item_id != 999999")}) WHERE rank <= 5),
scores AS (
    SELECT model, coalesce(len(list_intersect(items, actual)), 0) AS hits, len(items) AS n_listed, actual
    FROM (SELECT unnest(['popular', 'own']) AS model, user_id, list(DISTINCT item_id) AS actual
          FROM holdout GROUP BY user_id)
    LEFT JOIN (SELECT model, user_id, list(item_id) AS items FROM entries GROUP BY ALL) USING (model, user_id))
SELECT model, count(actual) AS n_users, avg(hits / coalesce(n_listed, 1)) AS precision_at_5,
       avg(hits / len(actual)) AS recall_at_5
FROM (SELECT unnest(['popular', 'own']) AS model) LEFT JOIN scores USING (model) GROUP BY model"""

USER_TOP_ITEMS = (
    f"{rank_user_items_sql('purchases WHERE item_id != 999999')} QUALIFY rank <= 5"
)

OWN_PLUS_POPULAR_RECALL = f"""
WITH {SPLIT_CTES},
own AS (SELECT user_id, list(item_id ORDER BY rank) AS own FROM ({rank_user_items_sql("history")}) GROUP BY user_id),
best AS (SELECT coalesce(list(item_id ORDER BY rank), []) FROM ({rank_items_by_units_sql("history")}) WHERE rank <= 2000),
users AS (
    SELECT actual, coalesce(own, []) AS own, (FROM best) AS popular
    FROM (SELECT user_id, list(DISTINCT item_id) AS actual FROM label_window GROUP BY user_id)
    LEFT JOIN own USING (user_id)),
lists AS (
    SELECT 'own' AS generator, actual, own AS items FROM users
    UNION ALL SELECT 'popular', actual, popular FROM users
    UNION ALL SELECT 'own_plus_popular', actual, own || [x FOR x IN popular IF NOT list_contains(own, x)]
              FROM users),
points AS (
    SELECT generator, unnest([20, 50, 100, 200, 500, 750, 1000]) AS k
    FROM (VALUES ('own'), ('popular'), ('own_plus_popular')) AS generators (generator))
SELECT generator, k, count(actual) AS n_users,
       avg(len(list_intersect(actual, items[:k])) / len(actual)) AS recall
FROM points LEFT JOIN lists USING (generator) GROUP BY ALL"""
