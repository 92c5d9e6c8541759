"""Table specs: the declared schema, identity key and sort key of each table.

Schemas are never inferred. Each column carries its type at the source (as the
change feed delivers it) and in landing, and whether landing requires it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

UINT32_MAX = 4294967295

_TS = T.TimestampNTZType()
_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_DBL = T.DoubleType()
_SHORT = T.ShortType()
_MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    feed_type: T.DataType
    landing_type: T.DataType
    required: bool = False
    unsigned: bool = False


def _col(name, feed_type, landing_type=None, required=False, unsigned=False):
    return ColumnSpec(name, feed_type, landing_type or feed_type, required, unsigned)


@dataclass(frozen=True)
class TableSpec:
    """One landing table: columns in feed order, keys and version columns."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    sort_key: tuple[str, ...] = ()
    version: str = "updated_at"
    poll: str = "batch_id"
    extra: tuple[ColumnSpec, ...] = field(default=())

    @property
    def all_columns(self) -> tuple[ColumnSpec, ...]:
        return self.columns + self.extra

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.all_columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.all_columns if c.required]

    @property
    def keyed(self) -> bool:
        return bool(self.key)

    def feed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.feed_type, True) for c in self.all_columns])

    def landing_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.landing_type, True) for c in self.all_columns]
        )

    def with_columns(self, *cols: ColumnSpec) -> "TableSpec":
        """The spec widened by nullable columns appended at the end."""
        return replace(self, extra=self.extra + tuple(cols))


def _stamp_cols():
    return (_col("updated_at", _TS), _col("batch_id", _LONG, required=True))


SHOP_ORDERS = TableSpec(
    "shop_orders",
    (
        _col("order_id", _STR, required=True),
        _col("customer_id", _STR),
        _col("order_status", _STR),
        _col("order_purchase_timestamp", _TS),
        _col("order_approved_at", _TS),
        _col("order_delivered_carrier_date", _TS),
        _col("order_delivered_customer_date", _TS),
        _col("order_estimated_delivery_date", _TS),
    )
    + _stamp_cols(),
    key=("order_id",),
    sort_key=("order_id",),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _col("order_id", _STR, required=True),
        _col("order_item_id", _INT, _LONG, required=True, unsigned=True),
        _col("product_id", _STR),
        _col("seller_id", _STR),
        _col("shipping_limit_date", _TS),
        _col("price", _MONEY),
        _col("freight_value", _MONEY),
    )
    + _stamp_cols(),
    key=("order_id", "order_item_id"),
    sort_key=("order_id", "order_item_id"),
)

ORDER_PAYMENTS = TableSpec(
    "order_payments",
    (
        _col("order_id", _STR, required=True),
        _col("payment_sequential", _INT, _LONG, required=True, unsigned=True),
        _col("payment_type", _STR),
        _col("payment_installments", _INT),
        _col("payment_value", _MONEY),
    )
    + _stamp_cols(),
    key=("order_id", "payment_sequential"),
    sort_key=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    (
        _col("review_id", _STR, required=True),
        _col("order_id", _STR, required=True),
        _col("review_score", _SHORT),
        _col("review_comment_title", _STR),
        _col("review_comment_message", _STR),
        _col("review_creation_date", _TS),
        _col("review_answer_timestamp", _TS),
    )
    + _stamp_cols(),
    key=("order_id", "review_id"),
    sort_key=("order_id", "review_id"),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        _col("customer_id", _STR, required=True),
        _col("customer_unique_id", _STR),
        _col("customer_zip_code_prefix", _STR),
        _col("customer_city", _STR),
        _col("customer_state", _STR),
    )
    + _stamp_cols(),
    key=("customer_id",),
    sort_key=("customer_id",),
)

PRODUCTS = TableSpec(
    "products",
    (
        _col("product_id", _STR, required=True),
        _col("product_category_name", _STR),
        _col("product_name_lenght", _INT),
        _col("product_description_lenght", _INT),
        _col("product_photos_qty", _INT),
        _col("product_weight_g", _INT),
        _col("product_length_cm", _INT),
        _col("product_height_cm", _INT),
        _col("product_width_cm", _INT),
    )
    + _stamp_cols(),
    key=("product_id",),
    sort_key=("product_id",),
)

SELLERS = TableSpec(
    "sellers",
    (
        _col("seller_id", _STR, required=True),
        _col("seller_zip_code_prefix", _STR),
        _col("seller_city", _STR),
        _col("seller_state", _STR),
    )
    + _stamp_cols(),
    key=("seller_id",),
    sort_key=("seller_id",),
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        _col("geolocation_zip_code_prefix", _STR, required=True),
        _col("geolocation_lat", _DBL),
        _col("geolocation_lng", _DBL),
        _col("geolocation_city", _STR),
        _col("geolocation_state", _STR),
    )
    + _stamp_cols(),
    key=(),
    sort_key=("geolocation_zip_code_prefix",),
)

CATEGORY_TRANSLATION = TableSpec(
    "product_category_name_translation",
    (
        _col("product_category_name", _STR, required=True),
        _col("product_category_name_english", _STR),
    )
    + _stamp_cols(),
    key=("product_category_name",),
    sort_key=("product_category_name",),
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        SHOP_ORDERS,
        ORDER_ITEMS,
        ORDER_PAYMENTS,
        ORDER_REVIEWS,
        CUSTOMERS,
        PRODUCTS,
        SELLERS,
        GEOLOCATION,
        CATEGORY_TRANSLATION,
    )
}

TABLE_NAMES: tuple[str, ...] = tuple(SPECS)
KEYED_TABLES: tuple[str, ...] = tuple(n for n, s in SPECS.items() if s.keyed)


def spec(name: str) -> TableSpec:
    return SPECS[name]
