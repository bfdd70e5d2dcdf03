"""Convert, rank and combine recommendation lists in long format `(user_id, rank, item_id, ...)`."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    expr,
    size,
    sort_array,
    struct,
    when,
)

from tillwise.functions.lists import (
    collect_ordered,
    empty_if_null,
    parse_items,
    pad_items,
)
from tillwise.runtime.ordering import rank_within_groups, top_k_per_group

LIST_COLUMNS = ["user_id", "rank", "item_id"]


def to_arrays(recs: DataFrame, array_col: str = "items") -> DataFrame:
    """Collect each user's items into an array ordered by rank, returning one row per user."""
    return recs.groupBy("user_id").agg(collect_ordered("rank").alias(array_col))


def from_arrays(recs: DataFrame, array_col: str = "items") -> DataFrame:
    """Explode `array_col` into one row per item with its 1-based `rank`, keeping the other columns."""
    other_cols = [column for column in recs.columns if column != array_col]
    # With a non-outer explode, Spark infers a non-empty filter and pushes it down, duplicating the array expression.
    exploded = recs.selectExpr(
        *other_cols, f"posexplode_outer({array_col}) as (position, item_id)"
    )
    return exploded.filter("position is not null").selectExpr(
        *other_cols, "position + 1 as rank", "item_id"
    )


def parse_saved_predictions(predictions: DataFrame) -> DataFrame:
    """Parse every column except `user_id` from a serialized list into an array of ids."""
    return predictions.withColumns(
        {name: parse_items(name) for name in predictions.columns if name != "user_id"}
    )


def unpivot_saved_predictions(predictions: DataFrame) -> DataFrame:
    """Unpivot an export with `actual` and one string column per model to `(user_id, bought, model, items)`."""
    models = [name for name in predictions.columns if name not in ("user_id", "actual")]
    parsed = parse_saved_predictions(predictions).withColumn(
        "bought", array_distinct("actual")
    )
    structs_sql = ", ".join(
        f"struct('{name}' as model, {name} as items)" for name in models
    )
    return parsed.selectExpr("user_id", "bought", f"inline(array({structs_sql}))")


def to_array_subquery(ranked: DataFrame) -> Column:
    """Collect a short global ranking `(rank, item_id)` into an array, returned as a scalar subquery."""
    return ranked.agg(collect_ordered("rank")).scalar()


def assign_to_all_users(users: DataFrame, ranked: DataFrame) -> DataFrame:
    """Assign the same short list, such as a `top_n` result, to every user without shuffling `users`."""
    entry = struct("rank", *(name for name in ranked.columns if name != "rank"))
    entries = ranked.agg(sort_array(collect_list(entry))).scalar()
    return users.select("user_id", entries.alias("entries")).selectExpr(
        "user_id", "inline(entries)"
    )


def deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates to one `(user_id, item_id, slot)` row per pair, keeping the lowest slot."""
    return candidates.groupBy("user_id", "item_id").agg(expr("min(slot) as slot"))


def get_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each user's top `k` distinct candidates, ranked by slot."""
    return top_k_per_group(
        deduplicate_candidates(candidates), ["user_id"], ["slot", "item_id"], k
    ).select(*LIST_COLUMNS)


def deduplicate_scores(score_log: DataFrame) -> DataFrame:
    """Deduplicate by user-item pair, keeping the lowest slot and the maximum of each score. NaN is treated as null."""
    score_cols = [
        name for name in score_log.columns if name not in ("user_id", "item_id", "slot")
    ]
    return score_log.groupBy("user_id", "item_id").agg(
        expr("min(slot) as slot"),
        *(expr(f"max(nanvl({name}, null)) as {name}") for name in score_cols),
    )


def order_by_score(pairs: DataFrame, score_col: str, k: int | None = None) -> DataFrame:
    """Drop null scores and add a per-user `rank` by descending `score_col`, keeping the top `k` if `k` is given."""
    scored = pairs.filter(f"{score_col} is not null")
    sort_cols = [desc(score_col), "item_id"]
    return (
        rank_within_groups(scored, ["user_id"], sort_cols)
        if k is None
        else top_k_per_group(scored, ["user_id"], sort_cols, k)
    )


def filter_by_probability(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the pairs whose `probability` is strictly above `threshold`."""
    return pairs.filter(col("probability") > threshold)


def concat_lists(sources: Mapping[str, DataFrame], k: int) -> DataFrame:
    """Concatenate each user's lists in source order, deduplicate and keep the top `k`. `source` records the origin."""
    entries = _union_sources(sources)
    extra_cols = [
        name
        for name in entries.columns
        if name not in ("user_id", "item_id", "tier", "rank")
    ]
    deduped = entries.groupBy("user_id", "item_id").agg(
        F.min(struct("tier", "rank", *extra_cols)).alias("first")
    )
    ranked = top_k_per_group(deduped, ["user_id"], ["first.tier", "first.rank"], k)
    return ranked.select(*LIST_COLUMNS, *(f"first.{name}" for name in extra_cols))


def coalesce_lists(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each user's list from the first source that has one, recording its name in `source`.

    The lists must already be truncated to the top k.
    """
    entries = _union_sources(sources).selectExpr(
        "*", "min(tier) over (partition by user_id) as first_tier"
    )
    return entries.filter("tier = first_tier").drop("tier", "first_tier")


def apply_fallback_tiers(
    users: DataFrame, tiers: Mapping[str, Column], k: int
) -> DataFrame:
    """Select the first non-empty array column in `tiers` for each row of `users`.

    A list from the primary tier is padded to `k` from the next non-empty tier: `items` skips items that are
    already in the list, while `items_plain` allows duplicates.
    """
    tier_lists = users.select(
        "user_id", *(empty_if_null(items).alias(name) for name, items in tiers.items())
    )
    primary_tier, *middle_tiers, last_tier = tiers

    def coalesce_tiers(tier_names: list[str], template: str) -> Column:
        cases = [
            f"if(size({name}) > 0, {template.format(name)}, null)"
            for name in tier_names
        ]
        return expr(f"coalesce({', '.join([*cases, template.format(last_tier)])})")

    def build_items(allow_duplicates: bool) -> Column:
        return when(
            size(primary_tier) > 0,
            pad_items(primary_tier, "backup", k, allow_duplicates),
        ).otherwise(col("backup"))

    return tier_lists.withColumn("backup", coalesce_tiers(middle_tiers, "{}")).select(
        "user_id",
        coalesce_tiers([primary_tier, *middle_tiers], "'{}'").alias("tier"),
        build_items(allow_duplicates=False).alias("items"),
        build_items(allow_duplicates=True).alias("items_plain"),
    )


def _union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sources on their common columns, adding each source's position (`tier`) and name (`source`)."""
    tables = list(sources.values())
    common_cols = [
        name for name in tables[0].columns if all(name in df.columns for df in tables)
    ]
    labelled = [
        recs.selectExpr(*common_cols, f"{tier} as tier", f"'{name}' as source")
        for tier, (name, recs) in enumerate(sources.items())
    ]
    return reduce(DataFrame.unionByName, labelled)
