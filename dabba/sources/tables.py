"""The nine marketplace tables: declared schemas and readers.

Every job reads its inputs through :class:`Marketplace`, which knows where the
Parquet tables live and how to drop exact repeated rows.  Repeated rows are
removed on the table's row id (rows equal in that id are copies), which is one
hash shuffle on the id and lines the table up for joins on the same id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "app_users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("gold_member", T.StringType()),
        T.StructField("created_at", _TS),
    ]),
    "app_sessions": T.StructType([
        T.StructField("app_session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", _TS),
        T.StructField("utm_source", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]),
    "app_pageviews": T.StructType([
        T.StructField("app_pageview_id", T.LongType()),
        T.StructField("app_session_id", T.LongType()),
        T.StructField("created_at", _TS),
        T.StructField("pageview_url", T.StringType()),
    ]),
    "food_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("app_session_id", T.LongType()),
        T.StructField("order_time", _TS),
        T.StructField("delivery_time", _TS),
        T.StructField("sales_quantity", T.IntegerType()),
        T.StructField("payment_mode", T.StringType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("primary_product_id", T.LongType()),
        T.StructField("delivery_agent_id", T.LongType()),
        T.StructField("total_price", _MONEY),
        T.StructField("delivery_fee_paid", _MONEY),
    ]),
    "order_items": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("food_item_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", _MONEY),
        T.StructField("is_primary_item", T.StringType()),
    ]),
    "order_items_cancelled": T.StructType([
        T.StructField("order_item_cancelled_id", T.LongType()),
        T.StructField("created_at", _TS),
        T.StructField("order_id", T.LongType()),
        T.StructField("food_item_id", T.LongType()),
        T.StructField("amount_of_refund", _MONEY),
        T.StructField("food_rescue_availed", T.StringType()),
    ]),
    "restaurants": T.StructType([
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("cost_for_2", _MONEY),
        T.StructField("city", T.StringType()),
        T.StructField("license_no", T.StringType()),
        T.StructField("rating", T.DecimalType(2, 1)),
        T.StructField("number_of_reviews", T.LongType()),
    ]),
    "menu": T.StructType([
        T.StructField("food_item_id", T.LongType()),
        T.StructField("restaurant_id", T.LongType()),
        T.StructField("fooditem_name", T.StringType()),
        T.StructField("price", _MONEY),
    ]),
    "delivery_agents": T.StructType([
        T.StructField("delivery_agent_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("joined_at", _TS),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# The column that identifies a row of each table.  For the activity tables,
# rows equal in this column are exact copies; for the dimensions it is unique.
ROW_IDS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Dimension tables hold one row per key already; activity tables may repeat rows.
DIMENSIONS = frozenset({"app_users", "restaurants", "menu", "delivery_agents"})


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema; nothing is inferred."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeated rows of table ``name`` by hashing only its row id."""
    if name in DIMENSIONS:
        return df
    return df.dropDuplicates([ROW_IDS[name]])


@dataclass
class Marketplace:
    """Lazy access to the nine tables in one folder.

    ``raw(name)`` is the table as stored; ``clean(name)`` drops repeated rows.
    DataFrames are created once per instance so that one job reuses the same
    scan (and Spark can reuse its exchanges).
    """

    spark: SparkSession
    folder: str
    _raw: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _clean: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.folder, name)
        return self._raw[name]

    def clean(self, name: str) -> DataFrame:
        if name not in self._clean:
            self._clean[name] = distinct_rows(self.raw(name), name)
        return self._clean[name]

    @property
    def users(self) -> DataFrame:
        return self.clean("app_users")

    @property
    def sessions(self) -> DataFrame:
        return self.clean("app_sessions")

    @property
    def pageviews(self) -> DataFrame:
        return self.clean("app_pageviews")

    @property
    def orders(self) -> DataFrame:
        return self.clean("food_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.clean("order_items")

    @property
    def cancelled(self) -> DataFrame:
        return self.clean("order_items_cancelled")

    @property
    def restaurants(self) -> DataFrame:
        return self.clean("restaurants")

    @property
    def menu(self) -> DataFrame:
        return self.clean("menu")

    @property
    def agents(self) -> DataFrame:
        return self.clean("delivery_agents")
