"""Small retail input datasets for tests. All rows are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources import tables

SCHEMAS = {
    "purchases": tables.PURCHASES_SCHEMA,
    "products": tables.PRODUCTS_SCHEMA,
    "households": tables.HOUSEHOLDS_SCHEMA,
    "purchase_files": tables.PURCHASE_FILES_SCHEMA,
    "saved_predictions": tables.SAVED_PREDICTIONS_SCHEMA,
    "candidate_pairs": tables.CANDIDATE_PAIRS_SCHEMA,
    "score_log": tables.SCORE_LOG_SCHEMA,
    "user_vectors": tables.USER_VECTORS_SCHEMA,
    "item_vectors": tables.ITEM_VECTORS_SCHEMA,
}
WIDE_ID = 2**40
NAN = float("nan")
NULL_LIKE_STRINGS = [None, "", " ", "NULL", "NA"]
NULL_LIKE_STRINGS += [
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "\t",
    "two\r\nlines\n",
    "é",
    "e\u0301",
]
CSV_HEADER = "user_id,basket_id,item_id,quantity,sales_value,week_no"


def write_shop(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all nine input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def line(
    user_id: int,
    basket_id: int,
    item_id: int,
    quantity: int,
    sales_value: str,
    week: int,
    weeks_late: int = 0,
) -> tuple:
    loaded_at = datetime(2022, 1, 4, 3) + timedelta(weeks=week + weeks_late)
    sold_at, discount = (
        (loaded_at - timedelta(days=1, microseconds=7), Decimal("0.10"))
        if basket_id % 2
        else (None, None)
    )
    return (
        user_id,
        basket_id,
        item_id,
        quantity,
        Decimal(sales_value),
        week,
        sold_at,
        discount,
        None,
        loaded_at,
    )


def make_edge_case_shop() -> dict[str, list[tuple]]:
    """Build a dataset of edge cases.

    Covers ties, duplicates, voids, refunds, 64-bit and negative IDs, purchases of the
    placeholder item, NaN scores, and zero and identical vectors.
    """
    rng = np.random.default_rng(7)

    def pick(values: list):
        return values[rng.integers(len(values))]

    users = [-3, 0, *range(1, 22), WIDE_ID]
    items = [-8, *range(1, 70), 999999, WIDE_ID + 1]
    amounts = [
        (1, "1.00"),
        (1, "2.50"),
        (2, "0.90"),
        (3, "7.00"),
        (0, "0.00"),
        (-1, "-1.00"),
    ]
    purchases = [
        line(
            pick([1] * 12 + users),
            int(rng.integers(90)),
            pick([5] * 30 + items),
            *pick(amounts),
            week,
            n % 3 // 2,
        )
        for n, week in enumerate([1, 5, 6, 7, 30, 49, 50, 50, 51, 53, 56, 57, 60] * 45)
    ]
    purchases += purchases[:40]
    purchases += [line(1000 + n, 900, 5, 1, "1.00", 20) for n in range(230)]
    purchases += [line(user, 901, 71, 0, "3.00", 40) for user in (1, 2, 3)]
    purchases += [line(user, 902, 72, 0, "0.00", 40) for user in (1, 2, 3)]
    purchases += [line(user, 903, 73, -2, "-9000.00", 40) for user in (1, 2, 3)]
    purchases += [line(user, 904, 74, 0, "-1.00", 40) for user in (1, 2, 3)]
    purchases += [line(30, 905, 75, 1, "0.90", 2), line(31, 906, 76, 1, "5.00", 50)]
    purchases += [line(32, 907, 77, 1, "5.00", 52), line(33, 908, 78, 1, "5.00", 60, 1)]

    departments = ["RX", "rx", " RX", "KIOSK-GAS", "FOOD", "FOOD", "FOOD", None]
    products = [
        (
            item,
            pick([2, 10, WIDE_ID, None]),
            pick(departments),
            *(pick(NULL_LIKE_STRINGS) for _ in range(4)),
        )
        for item in [*items[3:], 500]
    ]
    households = [
        (user, *(pick(NULL_LIKE_STRINGS) for _ in range(6)))
        for user in [*users[::2], 33, 600]
    ]
    households.append((601, *[None] * 6))

    # Synthetic CSV files with intentionally malformed rows and headers.
    base_csv = f"{CSV_HEADER}\n1,2,3,4,5.5,96\n\n1,2,3,4,5.5,96\n{CSV_HEADER}\n1,2,3\n1,2,3,4,5,50,96\n-1,2,3,-4,-5,97"
    invalid_rows = [
        "1,2,3,,5,96",
        "1,2,3, 4,5,96",
        "1,2,3,4,1e3,96",
        "1,2,3,4,5.555,96",
        "1,2,3,4,5,3000000000",
    ]
    invalid_rows += [
        f"{2**63},2,3,4,5,96",
        f"1,2,3,4,{10**16},96",
        "1,2,+3,4,5,96",
        "1,2,3,4,5,96\r",
    ]
    purchase_files = [
        ("good.csv", base_csv),
        ("good.csv", base_csv),
        (
            "aliases.csv",
            "WEEK_NO,Note,Household_Key,basket_id,PRODUCT_ID,sales_value,quantity\r\n96,,7,8,9,1.25,2\r\n",
        ),
        ("values.csv", "\n".join([CSV_HEADER, *invalid_rows])),
        ("short.csv", "user_id,basket_id,item_id,quantity,week_no\n1,2,3,4,96\n"),
        ("twice.csv", f"{CSV_HEADER},household_key\n1,2,3,4,5,96,1\n"),
        ("header.csv", CSV_HEADER),
        ("empty.csv", ""),
        ("null.csv", None),
    ]

    prediction_strings = [
        None,
        "",
        "[]",
        "nan",
        "[1,2]",
        "[1, 1, 2]",
        "[ 3\n 999999  1]",
        "[5 5 5 5 5 5 5]",
    ]
    prediction_strings.append(str(list(range(12, 0, -1))))
    saved_predictions = [
        (user, *(pick(prediction_strings) for _ in range(4)))
        for user in [*users, *range(700, 740)]
    ]

    candidate_pairs = [
        (user, pick([5] * 9 + items), 2 * slot + 1)
        for user in [*users[2:], 32, 800]
        for slot in range(pick([1, 3, 12, 60]))
    ]
    score_log = [
        (
            user,
            item,
            slot // 4,
            pick([None, NAN, 0.0, 0.5, 0.7, 0.7, 1.0]),
            pick([None, NAN, -1.0, 0.0, 2.0, 2.0]),
        )
        for user, item, slot in candidate_pairs + candidate_pairs[::5]
    ]

    def make_vectors(ids: list[int]) -> list[tuple]:
        factors = rng.normal(size=(len(ids), 50))
        factors[1], factors[3], factors[4] = 0, factors[2], 2 * factors[2]
        return list(zip(ids, factors.tolist()))

    return {
        "purchases": purchases,
        "products": products,
        "households": households,
        "purchase_files": purchase_files,
        "saved_predictions": saved_predictions,
        "candidate_pairs": candidate_pairs + candidate_pairs[:20],
        "score_log": score_log,
        "user_vectors": make_vectors(users[:-6] + [WIDE_ID, 801]),
        "item_vectors": make_vectors(items[4:] + [501]),
    }


def make_synthetic_shop(
    n_users: int = 400, n_items: int = 260, n_segments: int = 4
) -> dict[str, list[tuple]]:
    """Build a dataset in which users mostly buy their favourite items within a preference segment.

    One household attribute and one product attribute identify the segment.
    """
    rng = np.random.default_rng(11)
    purchases, candidate_pairs = [], []
    for user in range(n_users):
        segment_items = np.arange(user % n_segments, n_items, n_segments)
        favourites = rng.choice(segment_items, 8, replace=False)
        for basket in range(60):
            item_pool = (favourites, segment_items, np.arange(n_items))[
                rng.choice(3, p=[0.6, 0.3, 0.1])
            ]
            purchases.append(
                line(
                    user,
                    100 * user + basket,
                    int(rng.choice(item_pool)),
                    1,
                    "2.00",
                    1 + basket % 30,
                )
            )
        candidate_items = rng.permutation(
            np.union1d(favourites, rng.choice(n_items, 16))
        )
        candidate_pairs += [
            (user, int(item), slot) for slot, item in enumerate(candidate_items, 1)
        ]
    new_users = range(n_users, n_users + 8)
    purchases += [
        line(user, 100 * user, user % n_items, 1, "2.00", 30) for user in new_users
    ]
    purchases += [
        line(user, 100 * user + 1, user % n_items, 1, "2.00", 24)
        for user in new_users[:4]
    ]
    return {
        "purchases": purchases,
        "products": [
            (item, item % 7, "FOOD", "Own", f"taste {item % n_segments}", None, "")
            for item in range(n_items)
        ],
        "households": [
            (user, f"taste {user % n_segments}", f"noise {user % 3}", None, "", "", "")
            for user in range(n_users + 8)
        ],
        "candidate_pairs": candidate_pairs,
    }
