"""Offline evaluation of recommendation lists against holdout purchases.

`holdout` is always a purchases table, and its distinct users are the evaluation users. Recommendations are joined
to purchases on the user-item key; a user's items are collected into an array only when that array is the output.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode_outer,
    expr,
    row_number,
    when,
)

from tillwise.functions import metrics
from tillwise.functions.lists import collect_ordered, cut, empty_if_null
from tillwise.operators.interactions import PAIR_KEYS, get_distinct_pairs
from tillwise.operators.item_stats import total_users
from tillwise.runtime.frames import (
    create_single_column_table,
    create_local_table,
    union_tables,
)
from tillwise.runtime.joins import lookup_join, prefilter_by_keys
from tillwise.runtime.ordering import score_desc, top_k_per_group
from tillwise.runtime.scratch import materialize


def collect_actual_items(holdout: DataFrame) -> DataFrame:
    """Return `(user_id, actual)` with each user's distinct items, ordered by first purchase."""
    weekly = holdout.groupBy(*PAIR_KEYS, "week_no").agg(
        expr("min(basket_id) as basket_id")
    )
    first_purchases = weekly.groupBy(*PAIR_KEYS).agg(
        expr("min(week_no) as week_no"), expr("min_by(basket_id, week_no) as basket_id")
    )
    return first_purchases.groupBy("user_id").agg(
        collect_ordered("week_no", "basket_id").alias("actual")
    )


def with_actuals(
    recs: DataFrame, holdout: DataFrame, include_all_users: bool = True
) -> DataFrame:
    """Join `(user_id, items)` to the actual purchases and return `(user_id, actual, items)`.

    Evaluation users without recommendations get an empty list, or are dropped if `include_all_users` is false.
    """
    joined = collect_actual_items(holdout).join(
        recs, "user_id", "left" if include_all_users else "inner"
    )
    return joined.withColumn("items", empty_if_null("items"))


def count_actual_items(holdout: DataFrame) -> DataFrame:
    """Return `(user_id, n_bought)` with the distinct item count of each evaluation user."""
    return (
        get_distinct_pairs(holdout).groupBy("user_id").agg(expr("count(*) as n_bought"))
    )


def compute_user_metrics(
    recs: DataFrame, holdout: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return `(*by, user_id, precision, recall)` for each evaluation user with recommendations.

    `recs` must already be truncated to the top k. Duplicates count towards the list length but score only one hit.
    """
    with_hits = recs.join(
        get_distinct_pairs(holdout).selectExpr("*", "item_id as hit"), PAIR_KEYS, "left"
    )
    return (
        with_hits.groupBy(*by, "user_id")
        .agg(expr("count(*) as n_listed"), expr("count(distinct hit) as n_hits"))
        .join(count_actual_items(holdout), "user_id")
        .selectExpr(
            *by,
            "user_id",
            "n_hits / n_listed as precision",
            "n_hits / n_bought as recall",
        )
    )


def build_precision_report(
    user_metrics: DataFrame, report_keys: DataFrame
) -> DataFrame:
    """Aggregate `compute_user_metrics` output to `n_users`, `precision_sum` and `precision_mean` per report key."""
    key_cols = report_keys.columns
    totals = user_metrics.groupBy(*key_cols).agg(
        expr("count(*) as n_users"),
        deterministic_sum("precision").alias("precision_sum"),
    )
    report = report_keys.join(totals, key_cols, "left").selectExpr(
        "*", "precision_sum / n_users as precision_mean"
    )
    return report.fillna({"n_users": 0})


def compute_mean_metrics(
    recs_by_model: Mapping[str, DataFrame], holdout: DataFrame
) -> DataFrame:
    """Return `(model, n_users, precision, recall)` averaged over all evaluation users; users without a list score 0."""
    user_metrics = compute_user_metrics(
        union_tables(recs_by_model, "model"), holdout, by=["model"]
    )
    sums = user_metrics.groupBy("model").agg(
        expr("sum(precision) as precision"), expr("sum(recall) as recall")
    )
    report = create_single_column_table(
        holdout.sparkSession, recs_by_model, "model string"
    ).join(sums, "model", "left")
    mean_exprs = [
        f"try_divide(zeroifnull({name}), n_users) as {name}"
        for name in ("precision", "recall")
    ]
    return report.withColumn("n_users", total_users(holdout)).selectExpr(
        "model", "n_users", *mean_exprs
    )


def compute_recall_curves(
    recs_by_generator: Mapping[str, DataFrame],
    holdout: DataFrame,
    cutoffs: Sequence[tuple[str, int]],
) -> DataFrame:
    """Compute mean recall@k over all evaluation users for each `(generator, k)` in `cutoffs`.

    A hit counts for every `k` >= `rank`, so one long list per user covers the whole curve. Nearly all entries in
    these lists are misses, so they are filtered map-side to avoid shuffling them for the join.
    """
    actual_pairs = materialize(get_distinct_pairs(holdout))
    actual_counts = count_actual_items(actual_pairs)
    gains = (
        prefilter_by_keys(
            union_tables(recs_by_generator, "generator"), actual_pairs, PAIR_KEYS
        )
        .join(actual_pairs, PAIR_KEYS)
        .groupBy("generator", *PAIR_KEYS)
        .agg(expr("min(rank) as rank"))
        .join(actual_counts, "user_id")
        .groupBy("generator", "rank")
        .agg(expr("sum(1 / n_bought) as gain"))
    )
    recall_sum = deterministic_sum("if(rank <= k, gain, 0)").alias("found")
    cutoffs_df = create_local_table(
        holdout.sparkSession, cutoffs, "generator string, k int"
    )
    curves = (
        cutoffs_df.join(gains, "generator", "left")
        .groupBy("generator", "k")
        .agg(recall_sum)
    )
    return curves.withColumn(
        "n_users", actual_counts.selectExpr("count(*)").scalar()
    ).selectExpr("generator", "k", "n_users", "try_divide(found, n_users) as recall")


def compare_fallback_policies(
    user_metrics: DataFrame, users: DataFrame, models: Sequence[str], fill: str
) -> DataFrame:
    """Return `(model, policy, n_users, precision)` under three policies for users without recommendations.

    `zero` scores them 0, `skip` excludes them, and `fill` falls back to the model named by `fill`.
    `user_metrics` is the output of `compute_user_metrics` grouped by `model`.
    """
    precision_cols = [
        expr(f"max(if(model = '{name}', precision, null)) as {name}")
        for name in (*models, fill)
    ]
    per_user = users.join(
        user_metrics.groupBy("user_id").agg(*precision_cols), "user_id", "left"
    )
    policies = {
        "zero": "coalesce({}, 0)",
        "skip": "{}",
        "fill": f"coalesce({{}}, {fill}, 0)",
    }
    row_exprs = [
        f"""struct('{model}' as model, '{policy}' as policy,
            count({template.format(model)}) as n_users, avg({template.format(model)}) as precision)"""
        for model in models
        for policy, template in policies.items()
    ]
    return per_user.selectExpr(f"array({', '.join(row_exprs)}) as cells").selectExpr(
        "inline(cells)"
    )


def compute_paired_gains(
    user_metrics: DataFrame, models: Sequence[str], metric: str
) -> DataFrame:
    """Compare each model with every earlier one in `models` (its `baseline`) using paired differences in `metric`.

    `user_metrics` is `(model, user_id, <metric>)`, with the same users for every model. Pairing by user removes
    between-user variance, so `std_error`, the standard error of `mean_gain`, is smaller than an unpaired estimate.
    """
    metric_cols = [F.max(when(col("model") == name, col(metric))) for name in models]
    per_user = user_metrics.groupBy("user_id").agg(array(*metric_cols).alias("own"))
    row_exprs = [
        f"""struct('{model}' as model, '{baseline}' as baseline, count(*) as n_users,
            avg(own[{model_idx}]) as {metric}, avg(own[{baseline_idx}]) as baseline_{metric},
            count_if(own[{model_idx}] > own[{baseline_idx}]) as n_better, count_if(own[{model_idx}] < own[{baseline_idx}]) as n_worse,
            avg(own[{model_idx}] - own[{baseline_idx}]) as mean_gain,
            try_divide(stddev_samp(own[{model_idx}] - own[{baseline_idx}]), sqrt(count(*))) as std_error)"""
        for model_idx, model in enumerate(models)
        for baseline_idx, baseline in enumerate(models[:model_idx])
    ]
    return per_user.selectExpr(f"array({', '.join(row_exprs)}) as cells").selectExpr(
        "inline(cells)"
    )


def with_leaderboard_rank(
    report: DataFrame,
    metric: str,
    tie_breakers: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based `place` column to a small report, ranking by `metric` descending with nulls last."""
    sort_cols = [score_desc(metric), *tie_breakers]
    return report.withColumn(
        "place", row_number().over(Window.partitionBy(*within).orderBy(*sort_cols))
    )


def money_precision(recs: DataFrame, prices: DataFrame, k: int) -> DataFrame:
    """Compute price-weighted precision@k, grouped by all columns except `items` and `bought`.

    Missing prices count as 0, and duplicate items count once per occurrence.
    """
    key_cols = [name for name in recs.columns if name not in ("items", "bought")]
    exploded = recs.select(
        *key_cols, "bought", explode_outer(cut("items", k)).alias("item_id")
    )
    with_hits = exploded.selectExpr(
        *key_cols, "item_id", "array_contains(bought, item_id) as hit"
    )
    weighted_precision = expr(
        "try_divide(sum(if(hit, price, 0)), sum(price)) as money_precision"
    )
    return (
        lookup_join(with_hits, prices, "item_id")
        .groupBy(*key_cols)
        .agg(weighted_precision)
    )


def compute_ndcg_by_user(
    scored_pairs: DataFrame, score_col: str, ks: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return `(user_id, *by, n_positive, ndcg_at_<k>...)` from scored pairs labelled with `target`.

    NDCG is null for users without positives.
    """
    key_cols = ["user_id", *by]
    top_pairs = top_k_per_group(
        scored_pairs, key_cols, [desc(score_col), "item_id"], max(ks)
    )
    dcg = top_pairs.groupBy(*key_cols).agg(
        *(_dcg_at_k(k).alias(f"gain_{k}") for k in ks)
    )
    positive_counts = (
        scored_pairs.filter("target = 1")
        .groupBy(*key_cols)
        .agg(expr("count(*) as n_positive"))
    )
    ndcg_cols = [
        (col(f"gain_{k}") / metrics.ideal_dcg(col("n_positive"), k)).alias(
            f"ndcg_at_{k}"
        )
        for k in ks
    ]
    return (
        dcg.join(positive_counts, key_cols, "left")
        .fillna({"n_positive": 0})
        .select(*key_cols, "n_positive", *ndcg_cols)
    )


def deterministic_sum(value_expr: str) -> Column:
    """Sum as decimals to be independent of row order, so equal results tie exactly and curves stay monotonic."""
    return expr(f"double(sum(cast({value_expr} as decimal(38, 18))))")


def _dcg_at_k(k: int) -> Column:
    return F.sum(expr(f"if(rank <= {k}, target, 0)") * metrics.discount(col("rank")))
