"""Schemas and shared constants for the shop's data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

APPROVED = "APPROVED"
BLOCKED = "BLOCKED"
UNKNOWN = "UNKNOWN"

OK = "OK"
RISK_COUNTRY = "RISK_COUNTRY"
HIGH_VELOCITY = "HIGH_VELOCITY"
SUSPICIOUS_PRICE = "SUSPICIOUS_PRICE"

BY_COUNTRY = "analytics_by_country"
BY_STATUS = "analytics_by_status"
BY_PRODUCT = "analytics_by_product"
RECENT_ORDERS = "recent_orders"

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER = build_schema(
    order_id=TEXT, user_id=TEXT, country_code=TEXT, product=TEXT, amount=DOUBLE
)
ORDER_FIELDS = tuple(ORDER.names)
ORDER_TEXT_FIELDS = tuple(field.name for field in ORDER if field.dataType == TEXT)

REQUEST = build_schema(request_id=LONG, received_at=TIME, body=TEXT)
MESSAGE = build_schema(
    message_id=LONG, partition_no=INT, sent_at=TIME, msg_key=TEXT, msg_value=BINARY
)
ORDER_EVENT = build_schema(
    build_schema(seq=LONG), ORDER, ordered_at=TIME, queued_at=TIME
)
STORED_ORDER = build_schema(ORDER, status=TEXT, timestamp_text=TEXT)
TYPED_ORDER = build_schema(ORDER, status=TEXT, decided_at=TIME)
SAVED_COUNTER = build_schema(user_id=TEXT, state_json=TEXT)
REVIEW = build_schema(review_id=LONG, order_id=TEXT, is_fraud=BOOLEAN, reviewed_at=TIME)
RISK_FLAG = build_schema(country_code=TEXT, is_risk=BOOLEAN)
RISK_UPDATE = build_schema(build_schema(update_id=LONG), RISK_FLAG, changed_at=TIME)

FIELD_ERROR = build_schema(field_name=TEXT, error_type=TEXT, message=TEXT)
QUARANTINED_MESSAGE = build_schema(
    MESSAGE, stage=TEXT, error_type=TEXT, quarantined_at=TIME
)

INPUT_TABLES = {
    "order_requests": REQUEST,
    "order_messages": MESSAGE,
    "order_events": ORDER_EVENT,
    "verdict_messages": MESSAGE,
    "stored_orders": STORED_ORDER,
    "velocity_states": SAVED_COUNTER,
    "order_reviews": REVIEW,
    "risk_countries": RISK_FLAG,
    "risk_updates": RISK_UPDATE,
}

SNAPSHOT_ENTRY = build_schema(
    STORED_ORDER,
    total_revenue=DOUBLE,
    total_orders=LONG,
    row_no=LONG,
    snapshot_name=TEXT,
)
SNAPSHOT_COLUMNS = {
    BY_COUNTRY: ("country_code", "total_revenue", "total_orders", "row_no"),
    BY_STATUS: ("status", "total_orders"),
    BY_PRODUCT: ("product", "total_revenue", "total_orders", "row_no"),
    RECENT_ORDERS: (*STORED_ORDER.names, "row_no"),
}
