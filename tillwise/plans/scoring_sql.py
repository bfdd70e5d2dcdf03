"""DuckDB SQL reference queries for the scoring jobs."""

from tillwise.plans.filtering_sql import USER_ACTUALS
from tillwise.plans.reranking_sql import THRESHOLD_RECS
from tillwise.plans.shared_sql import (
    LOGGED_PAIRS_CTE,
    SPLIT_CTES,
    rank_user_items_sql,
    rank_items_by_units_sql,
)
from tillwise.sources.tables import SAVED_MODELS

PARSE_ITEM_LISTS = "SELECT user_id, {} FROM saved_predictions".format(
    ", ".join(
        f"coalesce(regexp_extract_all({name}, '[0-9]+'), [])::BIGINT[] AS {name}"
        for name in ("actual", *SAVED_MODELS)
    )
)

# One row per list entry; an empty list has one row whose position `r` is null.
_ENTRIES_CTES = f"""
lists AS (
    SELECT user_id, unnest({list(SAVED_MODELS)}) AS model, unnest([{", ".join(SAVED_MODELS)}]) AS items,
           [x FOR x, i IN actual IF list_position(actual, x) = i] AS bought
    FROM ({PARSE_ITEM_LISTS})),
entries AS (
    SELECT user_id, model, len(bought) AS n_bought, r, items[r] AS item_id,
           list_position(bought, items[r]) AS bought_at, bought_at IS NOT NULL AS is_bought,
           is_bought AND list_position(items, items[r]) = r AS is_hit
    FROM (SELECT *, unnest(if(len(items) = 0, [NULL], generate_series(1, len(items)))) AS r FROM lists))"""

LIST_HIT_METRICS = f"""
WITH {_ENTRIES_CTES},
counts AS (
    SELECT user_id, model, n_bought, count(r) AS n, count(*) FILTER (is_hit) AS hits,
           count(*) FILTER (is_hit AND r <= 5) AS early_hits
    FROM entries GROUP BY ALL)
SELECT user_id, model, hits / nullif(n, 0) AS precision_all, hits / nullif(n_bought, 0) AS recall_all,
       (hits > 0)::INT AS hit_all, early_hits / nullif(least(n, 5), 0) AS precision_at_5,
       early_hits / nullif(n_bought, 0) AS recall_at_5, (early_hits > 0)::INT AS hit_at_5
FROM counts"""

AVERAGE_PRECISION_AT_K = f"""
WITH {_ENTRIES_CTES},
running AS (
    SELECT *, sum(is_hit::INT) OVER so_far / r AS precision, lead(is_bought) OVER so_far AS next_is_bought
    FROM entries WINDOW so_far AS (PARTITION BY user_id, model ORDER BY r))
SELECT user_id, model,
       sum(if(is_hit AND r <= 5, precision, 0)) / nullif(least(5, n_bought), 0) AS ap_at_5,
       sum(if(next_is_bought AND r <= 5, precision, 0)) / greatest(count(bought_at), 1) AS legacy_ap_at_5
FROM running GROUP BY user_id, model, n_bought"""

RECIPROCAL_RANK = f"""
WITH {_ENTRIES_CTES}
SELECT user_id, model, max(if(is_bought, 1 / r, 0)) AS rr, max(if(is_bought AND r <= 8, 1 / r, 0)) AS rr_at_8,
       avg(coalesce(1 / bought_at, 0)) FILTER (r > 0) AS legacy_rr,
       avg(coalesce(1 / bought_at, 0)) FILTER (r <= 8) AS legacy_rr_at_8
FROM entries GROUP BY user_id, model"""


def _ideal_dcg_sql(n_relevant: str, k: int) -> str:
    return f"list_sum([1 / log2(i + 1) FOR i IN generate_series(1, least({k}, {n_relevant}))])"


NDCG_AT_K = f"""
WITH {_ENTRIES_CTES},
weighted AS (SELECT *, CASE WHEN r = 1 THEN 1 WHEN r <= 8 THEN 1 / ln(r) END AS weight FROM entries)
SELECT user_id, model, sum(if(is_hit AND r <= 8, 1 / log2(r + 1), 0)) / {_ideal_dcg_sql("n_bought", 8)} AS ndcg_at_8,
       sum(weight * is_bought::INT) / sum(weight) AS legacy_ndcg_at_8
FROM weighted GROUP BY user_id, model, n_bought"""

MONEY_PRECISION_AT_K = f"""
WITH {_ENTRIES_CTES},
prices AS (
    SELECT item_id, sum(sales_value)::DOUBLE / sum(quantity) AS price FROM purchases
    GROUP BY item_id HAVING sum(sales_value) > 0 AND sum(quantity) > 0)
SELECT user_id, model,
       sum(price * is_bought::INT) FILTER (r <= 5) / sum(price) FILTER (r <= 5) AS money_precision_at_5
FROM entries LEFT JOIN prices USING (item_id) GROUP BY user_id, model"""

MODEL_LEADERBOARD = f"""
WITH cells AS (SELECT model, unnest(['zero', 'skip']) AS policy FROM (SELECT unnest({list(SAVED_MODELS)}) AS model)),
means AS (
    SELECT cells.model, policy, count(user_id) AS n_users,
           avg(coalesce(precision_at_5, 0)) FILTER (user_id IS NOT NULL) AS precision_at_5,
           avg(coalesce(recall_at_5, 0)) FILTER (user_id IS NOT NULL) AS recall_at_5, avg(hit_at_5) AS hit_rate_at_5
    FROM cells LEFT JOIN ({LIST_HIT_METRICS}) AS scores
    ON cells.model = scores.model AND (policy = 'zero' OR precision_all IS NOT NULL) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY policy ORDER BY round(precision_at_5, 9) DESC NULLS LAST, model)::INT AS place
FROM means"""


def _precision_at_10_sql(items_col: str) -> str:
    return f"len(list_intersect({items_col}[:10], actual)) / nullif(len({items_col}[:10]), 0)"


CONCAT_ENSEMBLE = f"""
WITH joined AS (SELECT *, own_purchases || popular_recommendation AS items_plain FROM ({PARSE_ITEM_LISTS})),
blended AS (SELECT *, [x FOR x, i IN items_plain IF list_position(items_plain, x) = i] AS items FROM joined)
SELECT user_id, items_plain, items, {_precision_at_10_sql("own_purchases")} AS own_precision,
       {_precision_at_10_sql("popular_recommendation")} AS popular_precision,
       {_precision_at_10_sql("items_plain")} AS plain_precision, {_precision_at_10_sql("items")} AS blend_precision
FROM blended"""

_BOUGHT_CTE = (
    "bought AS (SELECT user_id, item_id, count(*) AS n FROM label_window GROUP BY ALL)"
)

ERR_AT_K = f"""
WITH {SPLIT_CTES}, {_BOUGHT_CTE},
listed AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY min(slot)) AS r
    FROM candidate_pairs WHERE user_id IN (SELECT user_id FROM bought) GROUP BY user_id, item_id QUALIFY r <= 8),
graded AS (
    SELECT user_id, r, coalesce(n, 0) AS grade, max(coalesce(n, 0)) OVER (PARTITION BY user_id) AS max_grade
    FROM listed LEFT JOIN bought USING (user_id, item_id)),
chances AS (SELECT *, pow(2, grade - max_grade) - pow(2, -max_grade) AS p FROM graded),
reached AS (
    SELECT *, product(1 - p) OVER (
        PARTITION BY user_id ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM chances)
SELECT user_id, max_grade, sum(coalesce(reach, 1) * p / r) AS err_at_8 FROM reached GROUP BY ALL"""

SCORE_LOG_LOSS = f"""
WITH {SPLIT_CTES}, {_BOUGHT_CTE}, {LOGGED_PAIRS_CTE}
SELECT count(*) AS n_pairs, count(n) AS n_positive,
       avg(-ln(greatest(if(n IS NULL, 1 - probability, probability), 1e-15))) AS log_loss
FROM logged LEFT JOIN bought USING (user_id, item_id)
WHERE probability IS NOT NULL AND user_id IN (SELECT user_id FROM bought)"""

SCORE_NDCG = f"""
WITH {SPLIT_CTES}, {_BOUGHT_CTE}, {LOGGED_PAIRS_CTE},
ranked AS (
    SELECT user_id, n, row_number() OVER (PARTITION BY user_id ORDER BY rank_score DESC, item_id) AS r
    FROM logged LEFT JOIN bought USING (user_id, item_id)
    WHERE rank_score IS NOT NULL AND user_id IN (SELECT user_id FROM bought)),
gains AS (
    SELECT user_id, count(n) AS n_positive, sum(if(n > 0 AND r <= 5, 1 / log2(r + 1), 0)) AS at_5,
           sum(if(n > 0 AND r <= 10, 1 / log2(r + 1), 0)) AS at_10
    FROM ranked GROUP BY user_id)
SELECT user_id, n_positive, at_5 / {_ideal_dcg_sql("n_positive", 5)} AS ndcg_at_5,
       at_10 / {_ideal_dcg_sql("n_positive", 10)} AS ndcg_at_10
FROM gains"""

JOIN_TRUTH = f"""
WITH {SPLIT_CTES}
SELECT user_id, actual, coalesce(liked.items, []) AS items, user_id IN (SELECT user_id FROM history) AS is_warm,
       len(list_intersect(liked.items[:5], actual)) / len(liked.items[:5]) AS precision_at_5
FROM ({USER_ACTUALS}) LEFT JOIN ({THRESHOLD_RECS}) AS liked USING (user_id)"""

FALLBACK_COMPARISON = f"""
WITH {SPLIT_CTES}, {LOGGED_PAIRS_CTE},
models AS (
    SELECT user_id, list(item_id ORDER BY slot, item_id) AS first_stage,
           list(item_id ORDER BY slot, item_id) FILTER (probability > 0.5) AS classifier,
           list(item_id ORDER BY rank_score DESC, item_id) FILTER (rank_score IS NOT NULL) AS ranker
    FROM logged GROUP BY user_id),
own AS (SELECT user_id, list(item_id ORDER BY rank) AS own FROM ({rank_user_items_sql("history")}) GROUP BY user_id),
best AS (SELECT list(item_id ORDER BY rank) FROM ({rank_items_by_units_sql("history")}) WHERE rank <= 5),
lists AS (
    SELECT actual, unnest(['first_stage', 'classifier', 'ranker']) AS model,
           unnest([first_stage[:5], classifier[:5], ranker[:5]]) AS items, coalesce(own[:5], (FROM best)) AS filler
    FROM (SELECT user_id, list(DISTINCT item_id) AS actual FROM holdout GROUP BY user_id)
    LEFT JOIN models USING (user_id) LEFT JOIN own USING (user_id)),
scores AS (
    SELECT model, unnest(['zero', 'skip', 'fill']) AS policy,
           unnest([coalesce(listed, 0), listed, coalesce(listed, filled, 0)]) AS precision
    FROM (SELECT model, len(list_intersect(items, actual)) / len(items) AS listed,
                 len(list_intersect(filler, actual)) / len(filler) AS filled FROM lists)),
cells AS (
    SELECT model, unnest(['zero', 'skip', 'fill']) AS policy
    FROM (SELECT unnest(['first_stage', 'classifier', 'ranker']) AS model))
SELECT model, policy, count(precision) AS n_users, avg(precision) AS precision_at_5
FROM cells LEFT JOIN scores USING (model, policy) GROUP BY ALL"""
