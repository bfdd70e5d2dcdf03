"""Jobs that evaluate saved recommendations and logged scores against actual purchases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, avg, col, explode, expr

from tillwise.functions import metrics
from tillwise.functions.lists import blend
from tillwise.operators import baselines, evaluation, ranked_lists
from tillwise.operators.interactions import PAIR_KEYS, compute_count_weights
from tillwise.operators.item_stats import compute_item_prices
from tillwise.operators.ranked_lists import (
    LIST_COLUMNS,
    deduplicate_scores,
    unpivot_saved_predictions,
)
from tillwise.operators.splits import get_distinct_users, with_warm_flag, split_by_week
from tillwise.operators.training_set import with_labels
from tillwise.runtime.frames import create_local_table
from tillwise.runtime.ordering import top_k_per_group
from tillwise.runtime.scratch import materialize
from tillwise.sources.tables import SAVED_MODELS, Tables


def parse_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved item lists from strings into arrays."""
    return ranked_lists.parse_saved_predictions(
        Tables(spark, data_dir).saved_predictions
    )


def list_hit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and hit rate per user and saved model, for the full list and at k=5."""
    return _evaluate_saved_lists(
        Tables(spark, data_dir),
        precision_all=metrics.precision("items", "bought"),
        recall_all=metrics.recall("items", "bought"),
        hit_all=metrics.hit_rate("items", "bought"),
        precision_at_5=metrics.precision("items", "bought", 5),
        recall_at_5=metrics.recall("items", "bought", 5),
        hit_at_5=metrics.hit_rate("items", "bought", 5),
    )


def average_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard and legacy average precision (AP@5) per user and saved model."""
    return _evaluate_saved_lists(
        Tables(spark, data_dir),
        ap_at_5=metrics.average_precision("items", "bought", 5),
        legacy_ap_at_5=metrics.legacy_average_precision("items", "bought", 5),
    )


def reciprocal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard and legacy reciprocal rank per user and saved model, for the full list and at k=8."""
    return _evaluate_saved_lists(
        Tables(spark, data_dir),
        rr=metrics.reciprocal_rank("items", "bought"),
        rr_at_8=metrics.reciprocal_rank("items", "bought", 8),
        legacy_rr=metrics.legacy_reciprocal_rank("items", "bought"),
        legacy_rr_at_8=metrics.legacy_reciprocal_rank("items", "bought", 8),
    )


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard and legacy NDCG@8 per user and saved model."""
    return _evaluate_saved_lists(
        Tables(spark, data_dir),
        ndcg_at_8=metrics.ndcg("items", "bought", 8),
        legacy_ndcg_at_8=metrics.legacy_ndcg("items", "bought", 8),
    )


def money_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price-weighted precision@5 per user and saved model."""
    tables = Tables(spark, data_dir)
    user_metrics = evaluation.money_precision(
        unpivot_saved_predictions(tables.saved_predictions),
        compute_item_prices(tables.purchases),
        5,
    )
    return user_metrics.withColumnRenamed("money_precision", "money_precision_at_5")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank saved models by mean precision@5, with users lacking recommendations either scored as zero or skipped."""
    user_metrics = _evaluate_saved_lists(
        Tables(spark, data_dir),
        precision_at_5=metrics.precision("items", "bought", 5),
        recall_at_5=metrics.recall("items", "bought", 5),
        hit_rate_at_5=metrics.hit_rate("items", "bought", 5),
        policies=expr("if(size(items) > 0, array('zero', 'skip'), array('zero'))"),
    )
    group_keys = ["model", "policy"]
    metric_columns = ["precision_at_5", "recall_at_5", "hit_rate_at_5"]
    mean_metrics = (
        user_metrics.withColumn("policy", explode("policies"))
        .groupBy(*group_keys)
        .agg(
            expr("count(*) as n_users"),
            *(expr(f"avg(zeroifnull({name})) as {name}") for name in metric_columns),
        )
    )
    model_policy_pairs = [
        (model, policy) for model in SAVED_MODELS for policy in ("zero", "skip")
    ]
    report = create_local_table(
        spark, model_policy_pairs, "model string, policy string"
    ).join(mean_metrics, group_keys, "left")
    return evaluation.with_leaderboard_rank(
        report.fillna({"n_users": 0}), "precision_at_5", ["model"], within=["policy"]
    )


def concat_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append popular items to each user's own purchases, and compute precision@10 for the blends and their inputs."""
    predictions = ranked_lists.parse_saved_predictions(
        Tables(spark, data_dir).saved_predictions
    ).withColumns(
        {
            "items_plain": blend(
                "own_purchases", "popular_recommendation", keep_repeats=True
            ),
            "items": blend("own_purchases", "popular_recommendation"),
        }
    )
    variant_columns = {
        "own": "own_purchases",
        "popular": "popular_recommendation",
        "plain": "items_plain",
        "blend": "items",
    }
    precision_columns = [
        metrics.precision(column, "actual", 10).alias(f"{name}_precision")
        for name, column in variant_columns.items()
    ]
    return predictions.select("user_id", "items_plain", "items", *precision_columns)


def err_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected reciprocal rank (ERR@8) per candidate list, using label-window purchase counts as relevance."""
    tables = Tables(spark, data_dir)
    top_candidates = ranked_lists.get_top_candidates(tables.candidate_pairs, 8)
    labelled_by_user = with_labels(
        top_candidates, split_by_week(tables.purchases).label
    ).groupBy("user_id")
    return labelled_by_user.agg(
        expr(
            "sort_array(collect_list(struct(rank, n_purchases))).n_purchases as grades"
        )
    ).select(
        "user_id",
        array_max("grades").alias("max_grade"),
        metrics.expected_reciprocal_rank("grades", 8).alias("err_at_8"),
    )


def score_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss of the logged purchase probabilities against the label window."""
    return _get_labelled_scores(Tables(spark, data_dir), "probability").agg(
        expr("count(*) as n_pairs"),
        expr("count_if(target = 1) as n_positive"),
        avg(metrics.log_loss(col("target"), col("probability"))).alias("log_loss"),
    )


def score_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user NDCG@5 and NDCG@10 of the logged ranker scores against the label window."""
    return evaluation.compute_ndcg_by_user(
        _get_labelled_scores(Tables(spark, data_dir), "rank_score"),
        "rank_score",
        (5, 10),
    )


def join_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join final-window ground truth to the classifier's lists, to find misses and users without recommendations."""
    tables = Tables(spark, data_dir)
    split = split_by_week(tables.purchases)
    predicted_positives = ranked_lists.filter_by_probability(
        deduplicate_scores(tables.score_log)
    ).withColumnRenamed("slot", "rank")
    recs_with_actuals = with_warm_flag(
        evaluation.with_actuals(
            ranked_lists.to_arrays(predicted_positives), split.holdout
        ),
        split.history,
    )
    return recs_with_actuals.withColumn(
        "precision_at_5", metrics.precision("items", "actual", 5)
    )


def fallback_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision@5 of the logged first stage and both re-rankers under each fallback policy for missing lists."""
    tables = Tables(spark, data_dir)
    split = split_by_week(tables.purchases)
    users = materialize(get_distinct_users(split.holdout))
    # Ascending sort expression for each model; a null value excludes the user-item pair.
    sort_exprs = {
        "first_stage": "slot",
        "classifier": "if(probability > 0.5, slot, null)",
        "ranker": "-rank_score",
    }
    stack_args = ", ".join(
        f"'{model}', double({sort_expr})" for model, sort_expr in sort_exprs.items()
    )
    logged_scores = deduplicate_scores(tables.score_log).join(
        users, "user_id", "left_semi"
    )
    candidates = logged_scores.selectExpr(
        *PAIR_KEYS, f"stack({len(sort_exprs)}, {stack_args}) as (model, position)"
    )
    recs = top_k_per_group(
        candidates.filter("position is not null"),
        ["user_id", "model"],
        ["position", "item_id"],
        5,
    )

    fallback_recs = ranked_lists.coalesce_lists(
        {
            "own": baselines.recommend_repeat_purchases(
                compute_count_weights(split.history), 5, users
            ),
            "popular": baselines.popular(users, split.history, 5),
        }
    )
    recs = recs.select("model", *LIST_COLUMNS).union(
        fallback_recs.selectExpr("'fallback'", *LIST_COLUMNS)
    )
    user_metrics = evaluation.compute_user_metrics(recs, split.holdout, by=["model"])
    report = evaluation.compare_fallback_policies(
        user_metrics, users, list(sort_exprs), fill="fallback"
    )
    return report.withColumnRenamed("precision", "precision_at_5")


def _evaluate_saved_lists(tables: Tables, **columns: Column) -> DataFrame:
    return (
        unpivot_saved_predictions(tables.saved_predictions)
        .withColumns(columns)
        .select("user_id", "model", *columns)
    )


def _get_labelled_scores(tables: Tables, score_column: str) -> DataFrame:
    scored_pairs = deduplicate_scores(tables.score_log).filter(
        f"{score_column} is not null"
    )
    return with_labels(scored_pairs, split_by_week(tables.purchases).label)
