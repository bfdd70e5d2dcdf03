"""Jobs that split purchases by time and mask items to exclude them from recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import evaluation, masking
from tillwise.operators.splits import split_by_week, get_window_users
from tillwise.runtime.frames import union_tables
from tillwise.runtime.tasks import map_values_concurrently
from tillwise.sources.tables import LINE_COLUMNS, Tables


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign purchase lines from the last four week numbers to `test` and the rest to `train`."""
    split = split_by_week(Tables(spark, data_dir).purchases)
    return split.purchases.select(
        *LINE_COLUMNS, split.window_name("train", "train", "test").alias("split")
    )


def two_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchase line to the `history`, `label` or `final` window for two-stage training and evaluation."""
    split = split_by_week(Tables(spark, data_dir).purchases)
    return split.purchases.select(*LINE_COLUMNS, split.window_name().alias("split"))


def warm_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users in the label and final windows as warm if they appear in the first-stage training history."""
    return get_window_users(split_by_week(Tables(spark, data_dir).purchases))


def user_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's distinct holdout items, in first-purchase order, as the ground truth for evaluation."""
    return evaluation.collect_actual_items(
        split_by_week(Tables(spark, data_dir).purchases).holdout
    )


def prefilter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seven rules of the full masking preset to each purchase line."""
    return _apply_mask_rules(Tables(spark, data_dir), masking.FULL_RULES)


def prefilter_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the five rules of the light masking preset, used by the two-stage recommenders, to each purchase line."""
    return _apply_mask_rules(Tables(spark, data_dir), masking.LIGHT_RULES)


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the history-window items left unmasked by the full preset. The first stage can recommend only these."""
    tables = Tables(spark, data_dir)
    history = split_by_week(tables.purchases).history
    return masking.get_catalog_items(
        masking.mask_items(history, masking.FULL_RULES, tables.products)
    )


def item_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the items that each masking rule matches independently, to help choose and combine rules."""
    tables = Tables(spark, data_dir)
    return masking.compute_item_flags(tables.purchases, tables.products).selectExpr(
        "item_id",
        "long_tail as is_long_tail",
        "best_seller as is_best_seller",
        "rare as is_rare",
        "dormant as is_stale",
        "department as in_excluded_department",
        "cheap as is_cheap",
        "expensive as is_expensive",
    )


def filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each masking preset's reduction in catalog size and the number of lines and users affected."""
    tables = Tables(spark, data_dir)
    presets = {"full": masking.FULL_RULES, "light": masking.LIGHT_RULES}
    impacts = map_values_concurrently(
        spark,
        presets,
        lambda rules: masking.summarize_mask_impact(_apply_mask_rules(tables, rules)),
    )
    return union_tables(impacts, "preset")


def department_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products and purchase lines in each department masked by the light preset."""
    tables = Tables(spark, data_dir)
    return masking.audit_departments(
        tables.purchases, tables.products, masking.LIGHT_RULES.departments
    )


def _apply_mask_rules(tables: Tables, rules: masking.MaskRules) -> DataFrame:
    return masking.apply_mask_rules(
        tables.purchases.select(*LINE_COLUMNS), rules, tables.products
    )
