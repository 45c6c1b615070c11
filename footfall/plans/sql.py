"""DuckDB SQL fragments shared by the ``*_SQL`` constants. They assume a UTC session time zone."""

TIME_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
)
LOCATION_PATTERN = r" *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *"


def round_to_cents(amount: str) -> str:
    return f"({amount})::VARCHAR::DECIMAL(18, 2)"


def line_total(price: str = "price", quantity: str = "quantity") -> str:
    return f"coalesce({round_to_cents(price)} * {quantity}, 0)"


def host(url: str) -> str:
    return f"nullif(lower(regexp_extract({url}, '://([^/:?#]*)', 1)), '')"


def window_start(timestamp: str, seconds: int) -> str:
    return f"to_timestamp(epoch_us({timestamp}) // {seconds}000000 * {seconds})"


def window_end(timestamp: str, seconds: int) -> str:
    return f"({window_start(timestamp, seconds)} + INTERVAL {seconds} SECONDS)"


def parse_coordinate(position: int) -> str:
    return f"TRY_CAST(split_part(geolocation, ',', {position}) AS DOUBLE)"


def json_object(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text}::JSON END"


def json_text(json_expr: str, path: str) -> str:
    json_args = f"{json_expr}, '$.{path}'"
    is_scalar = f"json_type({json_args}) NOT IN ('OBJECT', 'ARRAY')"
    return f"CASE WHEN {is_scalar} THEN json_extract_string({json_args}) END"


def json_time(json_expr: str, path: str) -> str:
    text = f"json_extract_string({json_expr}, '$.{path}')"
    is_timestamp = f"regexp_full_match({text}, '{TIME_PATTERN}')"
    return f"CASE WHEN {is_timestamp} THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def json_number(json_expr: str, path: str, sql_type: str = "DOUBLE") -> str:
    json_args = f"{json_expr}, '$.{path}'"
    is_compatible = f"json_type({json_args}) IN ('BIGINT', 'UBIGINT', '{sql_type}')"
    return f"CASE WHEN {is_compatible} THEN TRY_CAST(json_extract_string({json_args}) AS {sql_type}) END"


IS_VALID_LOCATION = f"""coalesce(regexp_full_match(geolocation, '{LOCATION_PATTERN}')
    AND abs({parse_coordinate(1)}) <= 90 AND abs({parse_coordinate(2)}) <= 180, false)"""

GRID_CELL = f"""
    CASE WHEN {IS_VALID_LOCATION} THEN floor({parse_coordinate(1)})::INTEGER END AS lat_cell,
    CASE WHEN {IS_VALID_LOCATION} THEN floor({parse_coordinate(2)})::INTEGER END AS lng_cell"""

KEY_TEXT = "session_id || ':' || user_id || ':' || device_type"

UNIQUE_SESSIONS = """unique_sessions AS (
    FROM dw_sessions
    QUALIFY row_number() OVER (
        PARTITION BY session_key
        ORDER BY session_id, user_id, user_agent NULLS FIRST, geolocation NULLS FIRST, device_type
    ) = 1
)"""

STAR_EVENTS = """star_events AS (
    SELECT 'page_view' AS event_type, session_key, timestamp, page_url AS detail FROM dw_pageviews
    UNION ALL SELECT 'add_item_to_cart', session_key, timestamp, product_id FROM dw_cart_adds
    UNION ALL SELECT 'purchase', session_key, timestamp, order_id FROM dw_purchases
)"""

SOLD_ITEMS = """sold_items AS (
    SELECT session_key, timestamp, order_id, unnest(item)
    FROM (SELECT *, unnest(items) AS item FROM dw_purchases)
    WHERE item IS NOT NULL
)"""

# ``lake`` assigns each visit a row number; ``lake_events`` explodes the visits to one row per event.
LAKE_EVENTS = """lake AS MATERIALIZED (SELECT row_number() OVER () AS visit, * FROM lake_visits),
lake_events AS (
    SELECT * EXCLUDE (element), element.event.event_type, element.event.timestamp,
        unnest(element.event.details)
    FROM (
        SELECT * EXCLUDE (events), unnest(events) AS element,
            (generate_subscripts(events, 1) - 1)::INTEGER AS event_index
        FROM lake
    )
)"""

VIEW_SEQUENCE = """view_sequence AS (
    SELECT session_key, page_url,
        coalesce(epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER w > 1800e6, true) AS is_entry,
        (lead(epoch_us(timestamp)) OVER w - epoch_us(timestamp)) / 1e6 AS gap,
        CASE WHEN gap <= 1800 THEN gap END AS stay,
        lead(page_url) OVER w AS next_url
    FROM (SELECT DISTINCT session_key, timestamp, page_url FROM dw_pageviews)
    WHERE timestamp IS NOT NULL AND page_url IS NOT NULL
    WINDOW w AS (PARTITION BY session_key ORDER BY timestamp, page_url)
)"""

# Each of the next three fragments defines a ``lines`` CTE with the raw visit payloads of one feed.
FILE_LINES = "lines AS (FROM visit_lines WHERE ends_with(file_name, '.jsonl'))"

MESSAGE_LINES = (
    "lines AS (SELECT * EXCLUDE (data), try(decode(data)) AS line FROM topic_messages)"
)

PUSHED_LINES = rf"""lines AS (
    SELECT request_id, received_at,
        CASE WHEN json_type(data) = 'VARCHAR'
            THEN try(decode(from_base64(regexp_replace(data ->> '$', '\s', '', 'g')))) END AS line
    FROM (
        SELECT *, json_extract({json_object("body")}, '$.message.data') AS data FROM push_requests
    )
)"""

# Requires a ``lines`` CTE. Defines ``visits`` and their event ``elements``, each with a rejection
# reason (null if valid), then filters them into ``valid_visits`` and ``valid_events``.
VALIDATION_CTES = f"""visits AS (
    SELECT *,
        {json_text("doc", "session_id")} AS session_id,
        {json_text("doc", "user_id")} AS user_id,
        {json_text("doc", "device_type")} AS device_type,
        {json_text("doc", "geolocation")} AS geolocation,
        {json_text("doc", "user_agent")} AS user_agent,
        CASE
            WHEN line IS NULL THEN 'bad_encoding'
            WHEN doc IS NULL THEN 'malformed_json'
            WHEN NOT list_has_all(json_keys(doc),
                ['session_id', 'user_id', 'device_type', 'geolocation', 'user_agent', 'events'])
                THEN 'missing_field'
            WHEN json_type(doc, ['$.session_id', '$.user_id', '$.device_type'])
                <> ['VARCHAR', 'VARCHAR', 'VARCHAR'] THEN 'bad_key_field'
            WHEN json_type(doc, '$.events') <> 'ARRAY' THEN 'bad_events'
        END AS visit_reason,
        CASE WHEN visit_reason IS NULL THEN sha256({KEY_TEXT}) END AS session_key
    FROM (SELECT *, {json_object("line")} AS doc FROM lines)
),
typed_elements AS (
    SELECT *,
        json_extract(element, '$.event') AS event,
        json_extract(element, '$.event.details') AS details,
        {json_text("event", "event_type")} AS event_type,
        {json_time("event", "timestamp")} AS timestamp,
        {json_text("details", "page_url")} AS page_url,
        {json_text("details", "referrer_url")} AS referrer_url,
        {json_text("details", "product_id")} AS product_id,
        {json_text("details", "product_name")} AS product_name,
        {json_text("details", "category")} AS category,
        {json_number("details", "price")} AS price,
        {json_number("details", "quantity", "BIGINT")} AS quantity,
        {json_text("details", "order_id")} AS order_id,
        {json_number("details", "amount")} AS amount,
        {json_text("details", "currency")} AS currency,
        CASE WHEN json_type(details, '$.items') = 'ARRAY'
            THEN json_extract(details, '$.items[*]') END AS items
    FROM (
        SELECT * EXCLUDE (line, doc),
            unnest(json_extract(doc, '$.events[*]')) AS element,
            unnest(range(json_array_length(doc, '$.events')::BIGINT))::INTEGER AS event_index
        FROM visits
    )
),
event_rules(event_type, table_name, required) AS (VALUES
    ('page_view', 'pageview_events', ['page_url', 'referrer_url']),
    ('add_item_to_cart', 'addtocart_events',
        ['product_id', 'product_name', 'category', 'price', 'quantity']),
    ('purchase', 'purchase_events', ['order_id', 'amount', 'currency', 'items'])
),
elements AS (
    SELECT * EXCLUDE (event, details, required),
        CASE
            WHEN list_has_all(json_keys(event), ['event_type', 'timestamp', 'details']) IS NOT TRUE
                THEN 'missing_field'
            WHEN required IS NULL THEN 'unknown_event_type'
            WHEN list_has_all(json_keys(details), required) IS NOT TRUE THEN 'missing_field'
            WHEN timestamp IS NULL AND json_type(event, '$.timestamp') <> 'NULL'
                OR event_type = 'add_item_to_cart' AND (
                    price IS NULL AND json_type(details, '$.price') <> 'NULL'
                    OR quantity IS NULL AND json_type(details, '$.quantity') <> 'NULL')
                OR event_type = 'purchase' AND (
                    amount IS NULL AND json_type(details, '$.amount') <> 'NULL'
                    OR items IS NULL AND json_type(details, '$.items') <> 'NULL')
                THEN 'bad_value'
        END AS event_reason
    FROM typed_elements LEFT JOIN event_rules USING (event_type)
),
valid_visits AS (SELECT * EXCLUDE (line, doc) FROM visits WHERE visit_reason IS NULL),
valid_events AS (FROM elements WHERE visit_reason IS NULL AND event_reason IS NULL)"""

VALIDATED_FILES = f"{FILE_LINES},\n{VALIDATION_CTES}"
VALIDATED_MESSAGES = f"{MESSAGE_LINES},\n{VALIDATION_CTES}"
VALIDATED_PUSHES = f"{PUSHED_LINES},\n{VALIDATION_CTES}"
VALIDATED_DISTINCT_MESSAGES = f"""lines AS (
    SELECT DISTINCT * EXCLUDE (data), try(decode(data)) AS line FROM topic_messages
),
{VALIDATION_CTES}"""

SESSION_COLUMNS = (
    "session_key, session_id, user_id, user_agent, geolocation, device_type"
)
PAGEVIEW_FIELDS = "timestamp, page_url, referrer_url"
CART_ADD_FIELDS = "timestamp, product_id, product_name, category, quantity, price"
PURCHASE_FIELDS = (
    "timestamp, order_id, currency, amount, len(items)::INTEGER AS item_count"
)

# Requires VALIDATION_CTES. Lists every star schema row and dead letter with its main descriptive
# field and monetary value.
SHORT_LISTING = """
SELECT table_name, session_key, timestamp,
    CASE event_type WHEN 'page_view' THEN page_url WHEN 'purchase' THEN order_id ELSE product_id END
        AS detail,
    CASE event_type WHEN 'add_item_to_cart' THEN price WHEN 'purchase' THEN amount END AS value
FROM valid_events
UNION ALL SELECT 'sessions', session_key, NULL, user_id, NULL FROM valid_visits
UNION ALL SELECT 'dead_letters', NULL, NULL, visit_reason, NULL
    FROM visits WHERE visit_reason IS NOT NULL
UNION ALL SELECT 'dead_letters', session_key, NULL, event_reason, NULL
    FROM elements WHERE visit_reason IS NULL AND event_reason IS NOT NULL
"""
