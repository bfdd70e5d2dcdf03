"""Input table schemas, column name normalization and a Parquet-backed table catalog."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maps source system key columns to the canonical names used by all jobs.
KEY_ALIASES = {"household_key": "user_id", "product_id": "item_id"}

LINE_TYPES = {
    "user_id": "bigint",
    "basket_id": "bigint",
    "item_id": "bigint",
    "quantity": "bigint",
    "sales_value": "decimal(18,2)",
    "week_no": "int",
}
LINE_COLUMNS = tuple(LINE_TYPES)
ITEM_ATTRIBUTES = (
    "manufacturer",
    "department",
    "brand",
    "commodity_desc",
    "sub_commodity_desc",
    "curr_size_of_product",
)
USER_ATTRIBUTES = (
    "age_group",
    "marital_status",
    "income_group",
    "housing",
    "hh_comp_desc",
    "children",
)
SAVED_MODELS = ("popular_recommendation", "itemitem", "own_purchases")

LINE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in LINE_TYPES.items())
PURCHASES_SCHEMA = (
    f"{LINE_SCHEMA}, sold_at timestamp_ntz, shelf_discount decimal(18,2), coupon_discount decimal(18,2), "
    "loaded_at timestamp_ntz"
)
PRODUCTS_SCHEMA = (
    "product_id bigint, manufacturer bigint, department string, brand string, commodity_desc string, "
    "sub_commodity_desc string, curr_size_of_product string"
)
HOUSEHOLDS_SCHEMA = "household_key bigint, " + ", ".join(
    f"{name} string" for name in USER_ATTRIBUTES
)
PURCHASE_FILES_SCHEMA = "file_name string, csv_text string"
SAVED_PREDICTIONS_SCHEMA = "user_id bigint, actual string, " + ", ".join(
    f"{name} string" for name in SAVED_MODELS
)
CANDIDATE_PAIRS_SCHEMA = "user_id bigint, item_id bigint, slot int"
SCORE_LOG_SCHEMA = f"{CANDIDATE_PAIRS_SCHEMA}, probability double, rank_score double"
USER_VECTORS_SCHEMA = "user_id bigint, factors array<float>"
ITEM_VECTORS_SCHEMA = "item_id bigint, factors array<float>"


def normalize_column_name(name: str) -> str:
    """Lowercase a source column name and map key aliases to `user_id` and `item_id`."""
    return KEY_ALIASES.get(name.lower(), name.lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns to their canonical names."""
    names = [normalize_column_name(name) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


@dataclass(frozen=True)
class Tables:
    """Reads tables with their declared schemas from a folder with one `<name>.parquet` file or directory per table."""

    spark: SparkSession
    folder: str

    @property
    def purchases(self) -> DataFrame:
        """One row per purchase line. There is no primary key; duplicates, voids and refunds are ordinary rows."""
        return self._read("purchases", PURCHASES_SCHEMA)

    @cached_property
    def products(self) -> DataFrame:
        """One row per catalog item, keyed by `item_id`, including any extra attribute columns in the source."""
        return self._read_attributes("products", PRODUCTS_SCHEMA)

    @cached_property
    def households(self) -> DataFrame:
        """Demographics for a subset of users, keyed by `user_id`, including any extra attribute columns in the source."""
        return self._read_attributes("households", HOUSEHOLDS_SCHEMA)

    @property
    def purchase_files(self) -> DataFrame:
        """One row per delivery of a CSV file of purchase lines."""
        return self._read("purchase_files", PURCHASE_FILES_SCHEMA)

    @property
    def saved_predictions(self) -> DataFrame:
        """One row per user with the purchased items and three models' recommendations, all serialized as strings."""
        return self._read("saved_predictions", SAVED_PREDICTIONS_SCHEMA)

    @property
    def candidate_pairs(self) -> DataFrame:
        """First-stage candidates; slot 1 is a user's top-ranked item."""
        return self._read("candidate_pairs", CANDIDATE_PAIRS_SCHEMA)

    @property
    def score_log(self) -> DataFrame:
        """Candidates with classifier and ranker scores. A user-item pair may be logged more than once."""
        return self._read("score_log", SCORE_LOG_SCHEMA)

    @property
    def user_vectors(self) -> DataFrame:
        """User factors of a saved factor model."""
        return self._read("user_vectors", USER_VECTORS_SCHEMA)

    @property
    def item_vectors(self) -> DataFrame:
        """Item factors of a saved factor model."""
        return self._read("item_vectors", ITEM_VECTORS_SCHEMA)

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return normalize_columns(
            self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        )

    def _read_attributes(self, name: str, schema: str) -> DataFrame:
        declared_schema = StructType.fromDDL(schema)
        file_schema = self.spark.read.parquet(f"{self.folder}/{name}.parquet").schema
        extra_fields = [
            field
            for field in file_schema
            if field.name.lower() not in declared_schema.names
        ]
        return self._read(name, StructType([*declared_schema, *extra_fields]))
