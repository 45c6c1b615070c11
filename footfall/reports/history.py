"""Point-in-time user history features, computed as of each visit's start to avoid data leakage."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import money
from footfall.functions.events import (
    count_events,
    events_of_type,
    first_time,
    last_time,
)
from footfall.functions.times import micros
from footfall.operators.ordered import with_running_aggregates
from footfall.runtime import checkpointed
from footfall.schemas import PAGE_VIEW, PURCHASE

LOOKBACK_WINDOW = timedelta(days=30)

_COUNT_COLUMNS = ("visits", "page_views", "purchases")
_SUM_COLUMNS = (*_COUNT_COLUMNS, "exact", "excess")
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def user_history_features(visits: DataFrame) -> DataFrame:
    """For each user and visit start time, aggregate the user's visits that ended strictly earlier.

    Counts and revenue cover the last 30 days; the latest end times cover the full history.
    Identical lake rows count as one visit.

    No self-join is needed: each visit is added to its user's running totals just after it ends,
    and subtracted 30 days later.
    """
    end_micros = F.unix_micros("ended_at")
    lookback_micros = micros(LOOKBACK_WINDOW)
    sign = F.col("sign")

    def make_entry(time_micros: Column, sign: int) -> Column:
        return F.struct(
            F.timestamp_micros(time_micros).alias("at"), F.lit(sign).alias("sign")
        )

    def apply_sign(value: Column) -> Column:
        return F.when(sign == 1, value).when(sign == -1, -value).otherwise(0)

    timeline_entries = F.array(
        make_entry(F.unix_micros("started_at"), 0),
        make_entry(end_micros + 1, 1),
        make_entry(end_micros + lookback_micros + 1, -1),
    )
    added_visit_end = F.when(sign == 1, F.col("ended_at"))
    timeline = checkpointed(
        _deduplicate_visits(visits)
        .select("*", F.inline(timeline_entries))
        .groupBy("user_id", "at")
        .agg(
            F.bool_or(sign == 0).alias("is_start"),
            *[F.sum(apply_sign(F.col(name))).alias(name) for name in _SUM_COLUMNS],
            F.max(added_visit_end).alias("end"),
            F.max(F.when(F.col("purchases") > 0, added_visit_end)).alias("buying_end"),
        )
    )
    totals = with_running_aggregates(
        timeline,
        ["user_id"],
        "at",
        sums={f"{name}_30d": F.col(name) for name in _SUM_COLUMNS},
        maxima={"last_visit_end": F.col("end"), "last_buying_end": F.col("buying_end")},
    )
    revenue = money.as_double(money.from_parts(F.col("exact_30d"), F.col("excess_30d")))
    return totals.filter("is_start").select(
        "user_id",
        F.col("at").alias("started_at"),
        *[f"{name}_30d" for name in _COUNT_COLUMNS],
        revenue.alias("revenue_30d"),
        "last_visit_end",
        "last_buying_end",
    )


def _deduplicate_visits(visits: DataFrame) -> DataFrame:
    """Return per-visit metrics, deduplicated by row hash to avoid shuffling the events."""
    amounts = F.transform(events_of_type(PURCHASE, "amount")["amount"], money.cents)
    return (
        visits.select(
            F.sha2(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS), 256),
            "user_id",
            first_time().alias("started_at"),
            last_time().alias("ended_at"),
            count_events(PAGE_VIEW).alias("page_views"),
            count_events(PURCHASE).alias("purchases"),
            money.sum_array(amounts).alias("revenue"),
        )
        .dropna(subset=["user_id", "started_at"])
        .distinct()
        .select("*", "revenue.*", F.lit(1).alias("visits"))
    )
