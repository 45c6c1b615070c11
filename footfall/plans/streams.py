"""Replay a dataset's feed through a streaming job and read back the job's output.

Dataset files are unordered, so a replay never treats records as late. It processes the files in
bounded micro-batches, then drains the job so that every window is emitted.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.decoding import decode_messages
from footfall.plans import sql
from footfall.reports import inventory
from footfall.runtime import new_scratch_dir
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.tables import Table
from footfall.sinks.warehouse import Warehouse
from footfall.sources import datasets
from footfall.sources.files import read_archive
from footfall.streaming import corrections, ingest, quality, sales, traffic, users
from footfall.streaming.runner import (
    UNTIL_DRAINED,
    LateDeliveries,
    StreamJob,
    window_end,
)


class Replay:
    """A new streaming job with empty sinks in the shared scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._fits_one_batch = datasets.feeds_fit_one_batch(spark, data_dir)
        self.folder = new_scratch_dir(spark, "replay")
        self.job = StreamJob(spark, f"{self.folder}/checkpoint", lateness=UNTIL_DRAINED)
        self.warehouse = Warehouse(spark, f"{self.folder}/warehouse")
        self.dead_letters = DeadLetterStore(spark, f"{self.folder}/dead_letters")
        self.raw = f"{self.folder}/raw"
        self.metrics = f"{self.folder}/metrics"

    def run(self) -> None:
        self.job.drain(in_one_batch=self._fits_one_batch)


def stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one feed to the archive, star schema tables and per-minute counts.

    Return the totals per output and period.
    """
    replay = Replay(spark, data_dir)
    messages = datasets.read_message_stream(spark, data_dir)
    warehouse = replay.warehouse
    dead_letter_store = replay.dead_letters
    ingest.add_main_outputs(
        replay.job, messages, replay.raw, warehouse, dead_letter_store, replay.metrics
    )
    replay.run()
    return inventory.stream_totals(
        read_archive(spark, replay.raw),
        warehouse.read(),
        warehouse.realtime_events.read(),
        dead_letter_store.read(),
    )


STREAM_JOB_SQL = f"""
WITH {sql.VALIDATED_MESSAGES},
written(output, period) AS (
    SELECT 'archive', {sql.window_start("publish_time", 300)} FROM lines WHERE line IS NOT NULL
    UNION ALL SELECT 'realtime_events', {sql.window_end("publish_time", 60)}
        FROM elements WHERE event_type = 'page_view'
    UNION ALL SELECT table_name, date_trunc('hour', timestamp) FROM ({sql.SHORT_LISTING})
)
SELECT output, period, count(*) AS total FROM written GROUP BY ALL
"""


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered message with its payload decoded as UTF-8 (null if invalid)."""

    def add_lines_sink(job: StreamJob, messages: DataFrame, output_dir: str):
        lines = decode_messages(messages).drop("undecoded")
        table = Table(spark, f"{output_dir}/lines", lines.schema)
        job.on_raw_batch(
            "lines",
            lines,
            lambda batch_df, batch: table.append(batch_df, batch.load_id),
        )
        return table

    return _replay_to_table(spark, data_dir, add_lines_sink)


STREAM_MESSAGES_SQL = f"WITH {sql.MESSAGE_LINES} FROM lines"


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived line with the start of its five-minute window."""
    replay = Replay(spark, data_dir)
    messages = datasets.read_message_stream(spark, data_dir)
    ingest.archive_messages(
        replay.job, messages, replay.raw, dead_letters=replay.dead_letters
    )
    replay.run()
    return read_archive(spark, replay.raw)


STREAM_RAW_ARCHIVE_SQL = rf"""
WITH {sql.MESSAGE_LINES}
SELECT {sql.window_start("publish_time", 300)} AS window_start,
    regexp_replace(line, '[\r\n]', ' ', 'g') AS line
FROM lines WHERE line IS NOT NULL
"""


def stream_star_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages into an empty warehouse and list the star schema rows and dead letters."""
    return _replay_to_warehouse(
        data_dir, datasets.read_message_stream(spark, data_dir), ingest.ingest_messages
    )


STREAM_STAR_APPEND_SQL = f"WITH {sql.VALIDATED_MESSAGES} {sql.SHORT_LISTING}"


def push_subscriber_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest push requests into an empty warehouse and list the star schema rows and dead letters."""
    requests = datasets.read_push_request_stream(spark, data_dir)
    return _replay_to_warehouse(data_dir, requests, ingest.ingest_push_requests)


PUSH_SUBSCRIBER_JOB_SQL = f"WITH {sql.VALIDATED_PUSHES} {sql.SHORT_LISTING}"


def pageviews_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per one-minute window of publish time, omitting windows with no views."""

    def add_minute_counts_sink(job: StreamJob, messages: DataFrame, output_dir: str):
        minute_counts = traffic.page_views_per_minute(job.watermarked(messages)).filter(
            "page_views > 0"
        )
        late_deliveries = LateDeliveries(
            messages, output_dir, window_end(traffic.MINUTE)
        )
        return job.append_to("minutes", minute_counts, "window_end", late_deliveries)

    return _replay_to_table(spark, data_dir, add_minute_counts_sink)


_MINUTE_COUNTS_CTE = f"""{sql.VALIDATED_MESSAGES},
minutes AS (
    SELECT {sql.window_end("publish_time", 60)} AS window_end,
        count(*) FILTER (event_type = 'page_view') AS page_views
    FROM (FROM elements UNION ALL BY NAME FROM lines) GROUP BY ALL
)"""

PAGEVIEWS_PER_MINUTE_SQL = (
    f"WITH {_MINUTE_COUNTS_CTE} FROM minutes WHERE page_views > 0"
)


def realtime_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring table of page views per minute, timestamped by window end."""
    return _replay_minute_counts(spark, data_dir).warehouse.realtime_events.read()


REALTIME_EVENTS_SQL = f"""
WITH {_MINUTE_COUNTS_CTE}
SELECT 'page_view' AS event_type, page_views AS count, window_end AS timestamp
FROM minutes WHERE page_views > 0
"""


def stream_metric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric line emitted for each row of the monitoring table."""
    return traffic.read_metric_lines(
        spark, _replay_minute_counts(spark, data_dir).metrics
    )


STREAM_METRIC_LINES_SQL = f"""
SELECT 'stats:pageviews:' || json_object('event_type', event_type, 'count', count,
    'timestamp', strftime(timestamp, '%Y-%m-%dT%H:%M:%S.000Z')) AS line
FROM ({REALTIME_EVENTS_SQL})
"""


def live_clicks_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of valid page views per URL."""
    return _replay_to_table(spark, data_dir, traffic.keep_clicks_per_page)


LIVE_CLICKS_PER_PAGE_SQL = f"""
WITH {sql.VALIDATED_MESSAGES}
SELECT page_url AS url, count(*) AS visits
FROM valid_events WHERE event_type = 'page_view' GROUP BY ALL
"""


def stream_event_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type and event-time minute, reporting clock-skewed events separately."""
    return _replay_to_table(spark, data_dir, traffic.count_by_event_time)


STREAM_EVENT_TIME_COUNTS_SQL = f"""
WITH {sql.VALIDATED_DISTINCT_MESSAGES},
judged AS (
    SELECT *,
        CASE WHEN timestamp IS NULL THEN 'untimed'
            WHEN timestamp < publish_time - INTERVAL 1 HOUR THEN 'late'
            WHEN timestamp > publish_time + INTERVAL 10 MINUTES THEN 'early'
            ELSE 'on_time' END AS status
    FROM valid_events
)
SELECT {sql.window_end("if(status = 'on_time', timestamp, publish_time)", 60)} AS window_end,
    event_type, status, count(*) AS event_count
FROM judged GROUP BY ALL
"""


def stream_traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which page views spike above the rolling baseline."""
    return _replay_to_table(spark, data_dir, traffic.raise_traffic_alerts)


STREAM_TRAFFIC_ALERTS_SQL = f"""
WITH {_MINUTE_COUNTS_CTE}
SELECT window_end, page_views, recent / 30 AS baseline
FROM (
    SELECT *, min(window_end) OVER () AS first_end,
        sum(page_views) OVER (ORDER BY epoch(window_end) RANGE 1800 PRECEDING) - page_views
            AS recent
    FROM minutes
)
WHERE page_views >= 20 AND page_views * 10 > recent
    AND window_end >= first_end + INTERVAL 30 MINUTES
"""


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected messages and events by reason, per five-minute window."""
    return _replay_to_table(spark, data_dir, quality.report_reject_rates)


STREAM_REJECT_RATES_SQL = f"""
WITH {sql.VALIDATED_MESSAGES},
verdicts(publish_time, level, reason) AS (
    SELECT publish_time, 'session', visit_reason FROM visits
    UNION ALL SELECT publish_time, 'event', event_reason FROM elements WHERE visit_reason IS NULL
)
SELECT *, records / sum(records) OVER (PARTITION BY window_end, level) AS share
FROM (
    SELECT {sql.window_end("publish_time", 300)} AS window_end, level,
        coalesce(reason, 'valid') AS outcome, count(*) AS records
    FROM verdicts GROUP BY ALL
)
"""


def stream_deduplicated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders and aggregate order count, revenue and units per 15-minute window."""
    return _replay_to_table(spark, data_dir, sales.report_sales)


STREAM_DEDUPLICATED_SALES_SQL = f"""
WITH {sql.VALIDATED_MESSAGES},
orders AS (
    SELECT *, list_sum([{sql.json_number("i", "quantity", "BIGINT")} FOR i IN items]) AS bought
    FROM valid_events WHERE event_type = 'purchase' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_key, order_id ORDER BY publish_time, message_id, event_index) = 1
)
SELECT {sql.window_end("publish_time", 900)} AS window_end, count(*) AS order_count,
    coalesce(sum({sql.round_to_cents("amount")}), 0)::DOUBLE AS revenue,
    coalesce(sum(bought), 0)::BIGINT AS units
FROM orders GROUP BY ALL
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five products by cart adds over a one-hour window sliding every 15 minutes."""
    return _replay_to_table(spark, data_dir, sales.rank_trending_products)


STREAM_TRENDING_PRODUCTS_SQL = f"""
WITH {sql.VALIDATED_DISTINCT_MESSAGES},
additions AS (
    SELECT product_id,
        {sql.window_end("publish_time", 900)} + to_minutes(unnest([0, 15, 30, 45])) AS window_end
    FROM valid_events WHERE event_type = 'add_item_to_cart' AND product_id IS NOT NULL
)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, product_id))::INTEGER
        AS rank,
    product_id, count(*) AS cart_adds
FROM additions GROUP BY window_end, product_id QUALIFY rank <= 5
"""


def stream_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned cart items, with a recovery time if the user bought them within two hours."""
    return _replay_to_table(spark, data_dir, sales.track_cart_recovery)


STREAM_CART_RECOVERY_SQL = f"""
WITH {sql.VALIDATED_DISTINCT_MESSAGES},
bought AS (
    SELECT message_id, unnest([{sql.json_text("i", "product_id")} FOR i IN items]) AS product_id,
        user_id, publish_time
    FROM valid_events WHERE event_type = 'purchase'
),
left_behind AS (
    SELECT message_id, product_id, user_id, publish_time AS abandoned_at
    FROM valid_events WHERE event_type = 'add_item_to_cart' AND product_id IS NOT NULL
    EXCEPT FROM bought
)
SELECT l.*, min(b.publish_time) AS recovered_at
FROM left_behind l LEFT JOIN bought b ON b.user_id = l.user_id AND b.product_id = l.product_id
    AND b.publish_time > abandoned_at AND b.publish_time <= abandoned_at + INTERVAL 2 HOURS
GROUP BY ALL
"""


def stream_user_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's visits into session windows with a 30-minute inactivity gap."""
    return _replay_to_table(spark, data_dir, users.record_activity_spells)


_PER_MESSAGE_CTE = f"""{sql.VALIDATED_DISTINCT_MESSAGES},
per_message AS (
    SELECT message_id, v.publish_time, v.user_id, v.device_type,
        count(*) FILTER (event_type = 'page_view') AS viewed,
        count(*) FILTER (event_type = 'add_item_to_cart') AS carted,
        count(*) FILTER (event_type = 'purchase') AS bought,
        coalesce(sum({sql.round_to_cents("amount")}) FILTER (event_type = 'purchase'), 0) AS spent
    FROM valid_visits v LEFT JOIN valid_events USING (message_id) GROUP BY ALL
)"""

STREAM_USER_ACTIVITY_SPELLS_SQL = f"""
WITH {_PER_MESSAGE_CTE},
cuts AS (
    SELECT *, publish_time > lag(publish_time) OVER (PARTITION BY user_id ORDER BY publish_time)
        + INTERVAL 30 MINUTES AS is_cut
    FROM per_message
),
spells AS (
    SELECT *, count(*) FILTER (is_cut) OVER (PARTITION BY user_id ORDER BY publish_time) AS spell
    FROM cuts
)
SELECT user_id, min(publish_time) AS started_at, max(publish_time) AS ended_at, count(*) AS visits,
    sum(viewed)::BIGINT AS page_views, sum(bought)::BIGINT AS purchases
FROM spells GROUP BY user_id, spell
"""


def stream_user_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running totals and return the current row for each user."""
    return _replay_to_table(spark, data_dir, users.keep_user_totals)


STREAM_USER_TOTALS_UPSERT_SQL = f"""
WITH {_PER_MESSAGE_CTE}
SELECT user_id, count(*) AS visits, sum(viewed)::BIGINT AS page_views,
    sum(carted)::BIGINT AS cart_adds, sum(bought)::BIGINT AS purchases,
    sum(spent)::DOUBLE AS revenue,
    min(publish_time) AS first_seen, max(publish_time) AS last_seen,
    last(device_type ORDER BY publish_time, message_id) AS last_device
FROM per_message GROUP BY ALL
"""


def stream_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly visits by new users, returning users and past buyers."""
    add_sink = partial(
        users.split_new_and_returning, star=datasets.star(spark, data_dir)
    )
    return _replay_to_table(spark, data_dir, add_sink)


STREAM_NEW_VS_RETURNING_SQL = f"""
WITH {_PER_MESSAGE_CTE},
buyers AS (SELECT user_id FROM dw_sessions SEMI JOIN dw_purchases USING (session_key))
SELECT date_trunc('hour', publish_time) AS hour,
    CASE WHEN user_id IN (FROM buyers) THEN 'buyer'
        WHEN user_id IN (SELECT user_id FROM dw_sessions) THEN 'returning' ELSE 'new' END AS status,
    count(*) AS visits, sum(viewed)::BIGINT AS page_views, sum(bought)::BIGINT AS purchases
FROM per_message GROUP BY 1, 2
"""


def stream_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users over a 30-minute window sliding every five minutes."""
    return _replay_to_table(spark, data_dir, users.estimate_active_users)


def late_delivery_correction_job(
    spark: SparkSession, data_dir: str, lateness_seconds: int = 60
) -> DataFrame:
    """Count page views per minute from push requests, both excluding and including late arrivals."""
    output_dir = new_scratch_dir(spark, "corrections")
    job = StreamJob(
        spark, f"{output_dir}/checkpoint", timedelta(seconds=lateness_seconds)
    )
    requests = datasets.read_push_request_stream(spark, data_dir)
    minute_counts = corrections.count_pushed_views(job, requests, output_dir)
    job.catch_up()
    return minute_counts.read()


LATE_DELIVERY_CORRECTION_JOB_SQL = f"""
WITH {sql.VALIDATED_PUSHES},
headers AS (
    SELECT request_id, envelope ->> '$.message.messageId' AS message_id,
        {sql.json_time("envelope", "message.publishTime")} AS published
    FROM (SELECT *, {sql.json_object("body")} AS envelope FROM push_requests)
    WHERE json_type(envelope, '$.message.messageId') = 'VARCHAR'
),
firsts AS (
    SELECT request_id, date_trunc('minute', published) + INTERVAL 1 MINUTE AS window_end,
        received_at > window_end + INTERVAL 60 SECONDS AS is_late
    FROM headers JOIN valid_visits USING (request_id) WHERE published IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, request_id) = 1
)
SELECT window_end, count(*) FILTER (NOT is_late) AS first_count, count(*) AS corrected_count,
    max(received_at) FILTER (is_late) AS corrected_at
FROM firsts JOIN valid_events USING (request_id) WHERE event_type = 'page_view' GROUP BY ALL
"""


def _replay_to_table(
    spark: SparkSession, data_dir: str, add_sink: Callable
) -> DataFrame:
    replay = Replay(spark, data_dir)
    table = add_sink(
        replay.job, datasets.read_message_stream(spark, data_dir), replay.folder
    )
    replay.run()
    return table.read()


def _replay_to_warehouse(
    data_dir: str, source_stream: DataFrame, add_sink: Callable
) -> DataFrame:
    replay = Replay(source_stream.sparkSession, data_dir)
    add_sink(replay.job, source_stream, replay.warehouse, replay.dead_letters)
    replay.run()
    return inventory.short_listing(replay.warehouse.read(), replay.dead_letters.read())


def _replay_minute_counts(spark: SparkSession, data_dir: str) -> Replay:
    replay = Replay(spark, data_dir)
    messages = datasets.read_message_stream(spark, data_dir)
    traffic.count_page_views(replay.job, messages, replay.warehouse, replay.metrics)
    replay.run()
    return replay
