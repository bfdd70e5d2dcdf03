"""Data profiling of tables before modelling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

from tillwise.operators.encoding import unpivot_attributes
from tillwise.runtime.frames import create_local_table, union_tables
from tillwise.runtime.ordering import with_exclusive_cumsum
from tillwise.runtime.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
HISTOGRAM_BUCKETS = 4096


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact row, non-null, blank and distinct counts."""

    def profile_column(name: str, data_type: DataType) -> DataFrame:
        blank_predicate = (
            "trim(value) = ''" if isinstance(data_type, StringType) else "false"
        )
        return _value_counts(df, name).selectExpr(
            f"'{data_type.simpleString()}' as data_type",
            "zeroifnull(sum(n_rows)) as n_rows",
            "zeroifnull(sum(if(value is null, 0, n_rows))) as n_filled",
            f"zeroifnull(sum(if({blank_predicate}, n_rows, 0))) as n_blank",
            "count(value) as n_distinct",
        )

    return union_tables(
        {field.name: profile_column(field.name, field.dataType) for field in df.schema},
        "column_name",
    )


def summarize_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact interpolated quartiles per numeric column.

    A histogram locates the few buckets that contain a quartile, and only their distinct values are sorted, in parallel.
    Unlike the built-in exact percentile, this never holds a whole column in a single task.
    """
    columns = [
        (name, column)
        for name, df in tables.items()
        for column in _columns_of_type(df, NumericType)
    ]
    counts = {
        column_idx: _value_counts(tables[name], column).selectExpr(
            "double(value) as value", "n_rows"
        )
        for column_idx, (name, column) in enumerate(columns)
    }
    counts = materialize(union_tables(counts, "number").filter("value is not null"))
    summary = _describe_counts(counts)
    labels = [(column_idx, *column) for column_idx, column in enumerate(columns)]
    labels = create_local_table(
        counts.sparkSession, labels, "number int, table_name string, column_name string"
    )
    return labels.join(summary, "number", "left").drop("number").fillna({"n": 0})


def _describe_counts(counts: DataFrame) -> DataFrame:
    """Compute summary statistics per column index `number` from `(number, value, n_rows)` value counts.

    Each broadcast has at most six rows per `number`.
    """

    def build_rank_predicate(
        round_fn: str, quantile: float, start: str, size: str
    ) -> str:
        return f"{round_fn}({quantile}D * (n - 1)) between {start} and {start} + {size} - 1"

    def interpolate_quantile(name: str, quantile: float) -> Column:
        low, high = (
            f"max(if({build_rank_predicate(round_fn, quantile, 'below + within', 'n_rows')}, value, null))"
            for round_fn in round_fns
        )
        return expr(f"{low} + ({high} - {low}) * ({quantile}D * (n - 1) % 1) as {name}")

    round_fns = ("floor", "ceil")
    column_stats = materialize(
        counts.groupBy("number").agg(
            expr("sum(n_rows) as n"),
            expr("sum(value * n_rows) / sum(n_rows) as mean"),
            expr("min(value) as min_value"),
            expr("max(value) as max_value"),
        )
    )
    bucket = expr(
        f"zeroifnull(width_bucket(value, min_value, max_value, {HISTOGRAM_BUCKETS}))"
    )
    bucketed = counts.join(broadcast(column_stats), "number").withColumn(
        "bucket", bucket
    )
    quartile_buckets = (
        bucketed.groupBy("number", "n", "bucket")
        .agg(
            expr("sum(n_rows) as size"),
            expr("sum(n_rows * (value - mean) * (value - mean)) as squares"),
        )
        .withColumn(
            "below", expr("sum(size) over (partition by number order by bucket) - size")
        )
        .withColumn(
            "stddev",
            expr("sqrt(try_divide(sum(squares) over (partition by number), n - 1))"),
        )
        .filter(
            " or ".join(
                build_rank_predicate(round_fn, quantile, "below", "size")
                for round_fn in round_fns
                for quantile in QUARTILES.values()
            )
        )
        .select("number", "bucket", "below", "stddev")
    )
    candidate_values = bucketed.join(broadcast(quartile_buckets), ["number", "bucket"])
    return (
        with_exclusive_cumsum(
            candidate_values, ["number", "bucket"], ["value"], col("n_rows"), "within"
        )
        .groupBy(*column_stats.columns, "stddev")
        .agg(
            *(
                interpolate_quantile(name, quantile)
                for name, quantile in QUARTILES.items()
            )
        )
        .select("number", "n", "mean", "stddev", "min_value", *QUARTILES, "max_value")
    )


def estimate_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles within relative `rank_error`, in a single scan."""
    quantiles_sql = ", ".join(map(str, QUARTILES.values()))
    summary_exprs = [
        f"""struct('{name}' as column_name, count(`{name}`) as n,
            double(min(`{name}`)) as min_value, double(max(`{name}`)) as max_value,
            percentile_approx(double(`{name}`), array({quantiles_sql}), {round(1 / rank_error)}) as quartiles)"""
        for name in columns
    ]
    quartile_exprs = [
        f"quartiles[{idx}] as {name}" for idx, name in enumerate(QUARTILES)
    ]
    summary = df.selectExpr(
        f"array({', '.join(summary_exprs)}) as sketches"
    ).selectExpr("inline(sketches)")
    return summary.selectExpr(
        "column_name", "n", "min_value", *quartile_exprs, "max_value"
    )


def compute_value_frequencies(df: DataFrame, max_distinct: int = 309) -> DataFrame:
    """Return `(column_name, value, n_rows)` for string and integer columns with at most `max_distinct` distinct values.

    An approximate distinct count first excludes columns far above the limit, so high-cardinality id columns are
    never shuffled. The remaining columns are filtered by their exact distinct count.
    """
    columns = _columns_of_type(df, (StringType, IntegralType))
    estimates = (
        df.selectExpr(*(f"approx_count_distinct(`{name}`)" for name in columns)).first()
        or ()
    )
    candidate_cols = [
        name
        for name, estimate in zip(columns, estimates)
        if estimate <= 3 * max_distinct
    ]
    if not candidate_cols:
        return create_local_table(
            df.sparkSession, [], "column_name string, value string, n_rows bigint"
        )
    counts = (
        df.selectExpr(*(f"string(`{name}`) as `{name}`" for name in candidate_cols))
        .unpivot([], candidate_cols, "column_name", "value")
        .filter("value is not null")
        .groupBy("column_name", "value")
        .agg(expr("count(*) as n_rows"))
    )
    with_cardinality = counts.selectExpr(
        "*", "count(*) over (partition by column_name) as n_distinct"
    )
    return with_cardinality.filter(f"n_distinct <= {max_distinct}").drop("n_distinct")


def compute_key_coverage(
    facts: DataFrame, attributes: DataFrame, join_key: str
) -> DataFrame:
    """Return a one-row summary of the join key overlap between a fact table and an attribute table."""
    attribute_keys = attributes.selectExpr(join_key, "true as described")
    return (
        facts.groupBy(join_key)
        .agg(expr("count(*) as lines"))
        .join(attribute_keys, join_key, "full")
        .selectExpr(
            "count(lines) as n_active",
            "count(described) as n_described",
            "count(lines, described) as n_both",
            "try_divide(count(lines, described), count(lines)) as coverage",
            "zeroifnull(sum(if(described, 0, lines))) as n_lines_missing",
        )
    )


def _columns_of_type(df: DataFrame, data_types: type | tuple[type, ...]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def aggregate_sales_by_attribute(
    purchases: DataFrame, products: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute the id count, purchase line count and revenue for each non-null item and user attribute value."""

    def aggregate_entity(attributes: DataFrame, key: str) -> DataFrame:
        sales = purchases.groupBy(col(key).alias("id")).agg(
            expr("count(*) n"), expr("sum(sales_value) paid")
        )
        return (
            unpivot_attributes(attributes, key)
            .filter("value is not null")
            .join(sales, "id", "left")
            .groupBy("attribute", "value")
            .agg(
                expr("count(*) as n_ids"),
                expr("zeroifnull(sum(n)) as n_lines"),
                expr("cast(zeroifnull(sum(paid)) as decimal(28, 2)) as revenue"),
            )
        )

    return union_tables(
        {
            "item": aggregate_entity(products, "item_id"),
            "user": aggregate_entity(households, "user_id"),
        },
        "entity",
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return `(value, n_rows)` for one column, including nulls.

    With columnar files, one scan per column reads no more data than a single full scan, and aggregates twice as fast.
    """
    return df.groupBy(expr(f"`{column}` as value")).agg(expr("count(*) as n_rows"))
