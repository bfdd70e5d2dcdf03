"""Time-based splits of purchases, so that models are always evaluated on later weeks than they were trained on."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

LABEL_WEEKS = 6


def last_week(purchases: DataFrame) -> int:
    """Return the maximum `week_no`, or 0 for an empty table."""
    return purchases.selectExpr("zeroifnull(max(week_no))").first()[0]


def get_distinct_users(purchases: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values."""
    return purchases.select("user_id").distinct()


@dataclass(frozen=True)
class WeekSplit:
    """Three consecutive windows of purchases: `history`, `label` and `holdout`.

    A single-stage model is fitted on `train`, the first two windows combined. A two-stage model fits its first stage on
    `history` and its second on `label`. The bounds are literals, which enables file and partition pruning.
    """

    purchases: DataFrame
    label_start: int
    holdout_start: int

    @property
    def history(self) -> DataFrame:
        return self.purchases.filter(f"week_no < {self.label_start}")

    @property
    def label(self) -> DataFrame:
        return self.purchases.filter(
            f"week_no >= {self.label_start} and week_no < {self.holdout_start}"
        )

    @property
    def train(self) -> DataFrame:
        return self.purchases.filter(f"week_no < {self.holdout_start}")

    @property
    def holdout(self) -> DataFrame:
        return self.purchases.filter(f"week_no >= {self.holdout_start}")

    def over(self, purchases: DataFrame) -> "WeekSplit":
        """Apply the same week boundaries to another DataFrame, such as the masked purchases."""
        return replace(self, purchases=purchases)

    def moved_to(self, label_start: int) -> "WeekSplit":
        """Shift the label window to begin at `label_start`, keeping its length; all earlier weeks become history."""
        return WeekSplit(
            self.purchases,
            label_start,
            label_start + self.holdout_start - self.label_start,
        )

    def window_name(
        self, history: str = "history", label: str = "label", holdout: str = "final"
    ) -> Column:
        """Return a column with the name of the window each row falls in."""
        week = col("week_no")
        return (
            when(week < self.label_start, history)
            .when(week < self.holdout_start, label)
            .otherwise(holdout)
        )


def split_by_week(
    purchases: DataFrame,
    label_weeks: int = LABEL_WEEKS,
    holdout_weeks: int = 3,
    as_of_week: int | None = None,
) -> WeekSplit:
    """Split purchases so that the holdout starts `holdout_weeks` before `as_of_week` (default: the last week)."""
    holdout_start = (
        last_week(purchases) if as_of_week is None else as_of_week
    ) - holdout_weeks
    return WeekSplit(purchases, holdout_start - label_weeks, holdout_start)


def with_warm_flag(users: DataFrame, history: DataFrame) -> DataFrame:
    """Add `is_warm`: whether the user has any row in `history`."""
    warm_users = get_distinct_users(history).withColumn("is_warm", lit(True))
    return users.join(warm_users, "user_id", "left").fillna({"is_warm": False})


def get_window_users(split: WeekSplit) -> DataFrame:
    """Return `(split, user_id, is_warm)` for the users of the label and final windows, in a single pass."""
    user_flags = split.purchases.groupBy("user_id").agg(
        expr(f"min(week_no) < {split.label_start} as is_warm"),
        expr(
            f"any(week_no >= {split.label_start} and week_no < {split.holdout_start}) as label"
        ),
        expr(f"max(week_no) >= {split.holdout_start} as final"),
    )
    active_users = user_flags.unpivot(
        ["user_id", "is_warm"], ["label", "final"], "split", "bought"
    ).filter("bought")
    return active_users.select("split", "user_id", "is_warm")
