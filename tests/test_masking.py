from dataclasses import replace
from decimal import Decimal

import pytest

from tests.helpers import rows_of
from tests.shops import line
from tillwise.operators import masking
from tillwise.operators.masking import MaskRules
from tillwise.operators.splits import split_by_week
from tillwise.runtime.frames import create_local_table
from tillwise.sources.tables import PURCHASES_SCHEMA, Tables

PURCHASE_LINES = [
    line(1, 100, 10, 2, "4.00", 1),
    line(1, 100, 20, 1, "0.50", 1),
    line(1, 101, 10, 1, "2.00", 90),
    line(1, 102, 30, 1, "2000.00", 93),
    line(2, 200, 10, 3, "6.00", 50),
    line(2, 200, 40, 0, "0.00", 50),
    line(2, 201, 20, 4, "2.00", 86),
    line(2, 201, 20, 1, "0.50", 86),
    line(3, 300, 10, 1, "2.00", 92),
    line(4, 400, 50, 0, "3.00", 95),
]


@pytest.fixture
def purchases(spark):
    return create_local_table(spark, PURCHASE_LINES, PURCHASES_SCHEMA)


@pytest.mark.parametrize(
    ("rules", "masked_items"),
    [
        (MaskRules(("long_tail",), catalog_size=4), [50]),
        (MaskRules(("best_seller",), n_best_sellers=1), [10] * 4),
        (MaskRules(("rare",), min_user_share=Decimal("0.5")), [30, 40, 50]),
        (MaskRules(("stale",)), [10, 20]),
        (MaskRules(("dormant",)), []),
        (MaskRules(("dormant",), fresh_weeks=10), [40]),
        (MaskRules(("cheap",)), [20] * 3),
        (MaskRules(("cheap",), min_price=Decimal("0.5")), []),
        (MaskRules(("expensive",)), [30, 50]),
    ],
)
def test_single_rule_masks_expected_items(purchases, rules, masked_items):
    flagged_df = masking.apply_mask_rules(purchases, rules).filter("rule is not null")
    assert [item for (item,) in rows_of(flagged_df, "item_id")] == masked_items


def test_placeholder_is_configurable(purchases):
    masked_df = masking.mask_items(purchases, MaskRules(("cheap",), placeholder=-1))
    assert rows_of(masked_df.select("item_id").distinct()) == [
        (-1,),
        (10,),
        (30,),
        (40,),
        (50,),
    ]


def test_single_pass_matches_applying_rules_sequentially(spark, small_dir):
    tables = Tables(spark, small_dir)
    sequential_df = tables.purchases
    for rule in masking.LIGHT_RULES.order:
        sequential_df = masking.mask_items(
            sequential_df, replace(masking.LIGHT_RULES, order=(rule,)), tables.products
        )
    assert rows_of(
        masking.mask_items(tables.purchases, masking.LIGHT_RULES, tables.products)
    ) == rows_of(sequential_df)


def test_rejects_unknown_rule_and_missing_products(purchases):
    with pytest.raises(ValueError, match="Unknown masking rule"):
        masking.mask_items(purchases, MaskRules(("unheard_of",)))
    with pytest.raises(ValueError, match="products"):
        masking.mask_items(purchases, masking.FULL_RULES)


def test_split_sizes(purchases):
    split = split_by_week(purchases)
    assert [
        df.count() for df in (split.history, split.label, split.holdout, split.train)
    ] == [4, 3, 3, 7]
    assert split_by_week(purchases, holdout_weeks=0, as_of_week=90).holdout.count() == 4
