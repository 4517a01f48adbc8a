"""Schemas of the marketplace's eight exports. Timestamps are exported as strings."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_COUNT = LongType()
_REAL = DoubleType()
_MONEY = DecimalType(18, 2)

_COLUMNS = {
    "shop_orders": {
        "order_id": _TEXT,
        "customer_id": _TEXT,
        "order_status": _TEXT,
        "order_purchase_timestamp": _TEXT,
        "order_approved_at": _TEXT,
        "order_delivered_carrier_date": _TEXT,
        "order_delivered_customer_date": _TEXT,
        "order_estimated_delivery_date": _TEXT,
    },
    "order_items": {
        "order_id": _TEXT,
        "order_item_id": _COUNT,
        "product_id": _TEXT,
        "seller_id": _TEXT,
        "shipping_limit_date": _TEXT,
        "price": _MONEY,
        "freight_value": _MONEY,
    },
    "order_payments": {
        "order_id": _TEXT,
        "payment_sequential": _COUNT,
        "payment_type": _TEXT,
        "payment_installments": _COUNT,
        "payment_value": _MONEY,
    },
    "order_reviews": {
        "review_id": _TEXT,
        "order_id": _TEXT,
        "review_score": _COUNT,
        "review_comment_title": _TEXT,
        "review_comment_message": _TEXT,
        "review_creation_date": _TEXT,
        "review_answer_timestamp": _TEXT,
    },
    "products": {
        "product_id": _TEXT,
        "product_category_name": _TEXT,
        "product_name_lenght": _REAL,
        "product_description_lenght": _REAL,
        "product_photos_qty": _REAL,
        "product_weight_g": _REAL,
        "product_length_cm": _REAL,
        "product_height_cm": _REAL,
        "product_width_cm": _REAL,
    },
    "shop_customers": {
        "customer_id": _TEXT,
        "customer_unique_id": _TEXT,
        "customer_zip_code_prefix": _TEXT,
        "customer_city": _TEXT,
        "customer_state": _TEXT,
    },
    "sellers": {
        "seller_id": _TEXT,
        "seller_zip_code_prefix": _TEXT,
        "seller_city": _TEXT,
        "seller_state": _TEXT,
    },
    "category_translation": {
        "product_category_name": _TEXT,
        "product_category_name_english": _TEXT,
    },
}

SCHEMAS = {
    table: StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )
    for table, columns in _COLUMNS.items()
}

CUSTOMER = "customer_unique_id"
CATEGORY = "product_category_name_english"
COMMENTS = ("review_comment_title", "review_comment_message")

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
HANDED_OFF = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
SHIP_BY = "shipping_limit_date"
REVIEW_SENT = "review_creation_date"
REVIEW_ANSWERED = "review_answer_timestamp"

MILESTONES = (APPROVED, HANDED_OFF, DELIVERED)
TIME_COLUMNS = (
    PURCHASED,
    *MILESTONES,
    ESTIMATED,
    SHIP_BY,
    REVIEW_SENT,
    REVIEW_ANSWERED,
)
