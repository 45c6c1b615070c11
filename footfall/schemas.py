"""Schemas for visits, the tables derived from them, and their source feeds."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIME = TimestampType()
DOUBLE = DoubleType()
INTEGER = LongType()
INT32 = IntegerType()


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Event types.
PAGE_VIEW = "page_view"
CART_ADD = "add_item_to_cart"
PURCHASE = "purchase"

# Required ``details`` fields for each event type.
REQUIRED_DETAILS = {
    PAGE_VIEW: ("page_url", "referrer_url"),
    CART_ADD: ("product_id", "product_name", "category", "price", "quantity"),
    PURCHASE: ("order_id", "amount", "currency", "items"),
}

# Values allowed by the published visit schema. These are not enforced at load time.
DEVICE_TYPES = ("desktop", "mobile", "tablet")
CATEGORIES = ("hardware", "software", "peripherals")

# A session's composite key, and the full set of session-level fields.
KEY_FIELDS = ("session_id", "user_id", "device_type")
SESSION_FIELDS = (*KEY_FIELDS, "geolocation", "user_agent")

ITEM = make_struct(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    price=DOUBLE,
    quantity=INTEGER,
)
DETAILS = make_struct(
    page_url=STRING,
    referrer_url=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    price=DOUBLE,
    quantity=INTEGER,
    order_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    items=ArrayType(ITEM),
)
EVENT = make_struct(event_type=STRING, timestamp=TIME, details=DETAILS)
VISIT = make_struct(
    **dict.fromkeys(SESSION_FIELDS, STRING), events=ArrayType(make_struct(event=EVENT))
)

# Table names.
VISITS = "visits"
SESSIONS = "sessions"
PAGEVIEWS = "pageview_events"
CART_ADDS = "addtocart_events"
PURCHASES = "purchase_events"
REALTIME_EVENTS = "realtime_events"
DEAD_LETTERS = "dead_letters"

# Maps each event table to the event type it stores.
EVENT_TABLES = {PAGEVIEWS: PAGE_VIEW, CART_ADDS: CART_ADD, PURCHASES: PURCHASE}

STAR_SCHEMAS = {
    SESSIONS: make_struct(
        session_key=STRING,
        session_id=STRING,
        user_id=STRING,
        user_agent=STRING,
        geolocation=STRING,
        device_type=STRING,
    ),
    PAGEVIEWS: make_struct(
        session_key=STRING, timestamp=TIME, page_url=STRING, referrer_url=STRING
    ),
    CART_ADDS: make_struct(
        session_key=STRING,
        timestamp=TIME,
        product_id=STRING,
        product_name=STRING,
        category=STRING,
        quantity=INTEGER,
        price=DOUBLE,
    ),
    PURCHASES: make_struct(
        session_key=STRING,
        timestamp=TIME,
        order_id=STRING,
        currency=STRING,
        amount=DOUBLE,
        items=ArrayType(ITEM),
    ),
}

# Star tables derived from the lake, where events also include ``session_id`` and ``user_id``.
STAR_SCHEMAS_WITH_IDS = {
    SESSIONS: STAR_SCHEMAS[SESSIONS],
    **{
        name: StructType([*STAR_SCHEMAS[SESSIONS][:3], *STAR_SCHEMAS[name][1:]])
        for name in EVENT_TABLES
    },
}

MINUTE_COUNT = make_struct(event_type=STRING, count=INTEGER, timestamp=TIME)

# ``level`` is "session" or "event". The fields after ``payload`` record provenance and are
# populated when the source provides it.
DEAD_LETTER = make_struct(
    level=STRING,
    reason=STRING,
    payload=STRING,
    session_key=STRING,
    event_index=INT32,
    file_name=STRING,
    line_no=INTEGER,
    message_id=INTEGER,
    request_id=INTEGER,
)

VISIT_LINE = make_struct(file_name=STRING, line_no=INTEGER, line=STRING)
MESSAGE = make_struct(message_id=INTEGER, publish_time=TIME, data=BinaryType())
LATE_DELIVERY = StructType([*MESSAGE, *make_struct(output=STRING, closed_until=TIME)])
PUSH_REQUEST = make_struct(request_id=INTEGER, received_at=TIME, body=STRING)

LEDGER_ENTRY = make_struct(
    file_name=STRING,
    run=INT32,
    lines=INTEGER,
    sessions=INTEGER,
    page_views=INTEGER,
    cart_adds=INTEGER,
    purchases=INTEGER,
    rejected_lines=INTEGER,
    rejected_events=INTEGER,
)
