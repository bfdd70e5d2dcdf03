"""DuckDB reference queries for the nearest-neighbour jobs. These are brute force and intended for small datasets."""

from tillwise.plans.shared_sql import SPLIT_CTES, rank_items_by_units_sql

_BINARY_WEIGHTS_SQL = "SELECT DISTINCT user_id, item_id, 1 AS w FROM train"
_COUNT_WEIGHTS_SQL = "SELECT user_id, item_id, count(*) AS w FROM train GROUP BY ALL"
_MASKED_WEIGHTS_SQL = f"""
    SELECT DISTINCT user_id, if(rank <= 5000, item_id, 999999) AS item_id, 1 AS w
    FROM train JOIN ({rank_items_by_units_sql("train")}) USING (item_id)"""


def _knn_graph_sql(weights_sql: str, k: int) -> str:
    return f"""
    SELECT a.item_id,
           row_number() OVER (PARTITION BY a.item_id ORDER BY sum(a.w * b.w) DESC, b.item_id)::INT AS rank,
           b.item_id AS neighbor_id, sum(a.w * b.w)::BIGINT AS similarity
    FROM ({weights_sql}) AS a JOIN ({weights_sql}) AS b USING (user_id)
    GROUP BY a.item_id, b.item_id QUALIFY rank <= {k}"""


def _recommendations_sql(weights_sql: str, k: int) -> str:
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
           item_id, score
    FROM (SELECT user_id, neighbor_id AS item_id, sum(w * similarity)::BIGINT AS score
          FROM ({weights_sql}) JOIN ({_knn_graph_sql(weights_sql, k)}) USING (item_id) GROUP BY user_id, neighbor_id)
    QUALIFY rank <= 5"""


def _user_precision_sql(weights_sql: str, k: int) -> str:
    return f"""
    SELECT count(bought) / count(*) AS precision
    FROM ({_recommendations_sql(weights_sql, k)})
    LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS bought FROM holdout) USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM holdout) GROUP BY user_id"""


ITEM_KNN_FIT = f"WITH {SPLIT_CTES} {_knn_graph_sql(_BINARY_WEIGHTS_SQL, 5)}"

REC_ITEM_KNN = f"WITH {SPLIT_CTES} {_recommendations_sql(_BINARY_WEIGHTS_SQL, 5)}"

REC_OWN = f"""
WITH {SPLIT_CTES}
SELECT 'count' AS weighting, * FROM ({_recommendations_sql(_COUNT_WEIGHTS_SQL, 1)})
UNION ALL SELECT 'binary', * FROM ({_recommendations_sql(_BINARY_WEIGHTS_SQL, 1)})"""

ITEM_COSINE = f"""
WITH {SPLIT_CTES},
entries AS (
    SELECT user_id, item_id, sum(quantity) AS w, sqrt(sum(sum(quantity) ** 2) OVER (PARTITION BY item_id)) AS norm
    FROM train GROUP BY user_id, item_id),
cosines AS (
    SELECT a.item_id, b.item_id AS neighbor_id, sum(a.w * b.w) / any_value(a.norm * b.norm) AS cosine
    FROM entries AS a JOIN entries AS b ON a.user_id = b.user_id AND a.item_id != b.item_id
    GROUP BY a.item_id, b.item_id HAVING sum(a.w * b.w) != 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, neighbor_id)::INT AS rank,
       neighbor_id, cosine
FROM cosines QUALIFY rank <= 5"""

REC_USER_KNN = f"""
WITH {SPLIT_CTES},
ratings AS (SELECT user_id, item_id, sum(quantity) AS rating FROM train GROUP BY ALL),
users AS (
    SELECT user_id, sqrt(sum(rating ** 2)) AS norm, sum(rating) / (SELECT count(DISTINCT item_id) FROM train) AS mean
    FROM ratings GROUP BY user_id),
dots AS (
    SELECT a.user_id, b.user_id AS neighbor_id, sum(a.rating * b.rating) AS dot
    FROM ratings AS a JOIN ratings AS b ON a.item_id = b.item_id AND a.user_id != b.user_id GROUP BY ALL),
nearest AS (
    SELECT dots.user_id, neighbor_id, dot / (a.norm * b.norm) AS cosine, a.mean, b.mean AS neighbor_mean
    FROM dots JOIN users AS a ON a.user_id = dots.user_id JOIN users AS b ON b.user_id = neighbor_id WHERE dot > 0
    QUALIFY row_number() OVER (PARTITION BY dots.user_id ORDER BY round(cosine, 9) DESC, neighbor_id) <= 5),
candidates AS (SELECT DISTINCT nearest.user_id, item_id FROM nearest JOIN ratings ON ratings.user_id = neighbor_id),
predictions AS (
    SELECT user_id, item_id, mean + sum(cosine * (coalesce(rating, 0) - neighbor_mean)) / sum(cosine) AS predicted
    FROM candidates JOIN nearest USING (user_id)
    LEFT JOIN (SELECT user_id AS neighbor_id, item_id, rating FROM ratings) USING (neighbor_id, item_id)
    GROUP BY user_id, item_id, mean)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(predicted, 9) DESC, item_id)::INT AS rank,
       item_id, predicted, bought IS NOT NULL AS is_hit
FROM predictions LEFT JOIN (SELECT DISTINCT user_id, item_id, true AS bought FROM holdout) USING (user_id, item_id)
QUALIFY rank <= 5"""

KNN_K_SWEEP = f"WITH {SPLIT_CTES} " + " UNION ALL ".join(
    f"SELECT {k} AS k, count(*) AS n_users, avg(precision) AS precision_at_5 FROM ({_user_precision_sql(_BINARY_WEIGHTS_SQL, k)})"
    for k in range(1, 7)
)

SENTINEL_ABLATION = f"WITH {SPLIT_CTES} " + " UNION ALL ".join(
    f"""SELECT '{variant}' AS variant, count(*) AS n_users, sum(precision) AS precision_sum,
               avg(precision) AS precision_mean
        FROM ({_user_precision_sql(weights_sql, 5)})"""
    for variant, weights_sql in (
        ("unmasked", _BINARY_WEIGHTS_SQL),
        ("masked", _MASKED_WEIGHTS_SQL),
    )
)
