"""Profiling of the raw feeds before loading: JSON schemas and delivery lag."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import json_values as js
from footfall.functions.binding import let
from footfall.functions.times import truncate_to_hour, micros, micros_between
from footfall.operators.decoding import with_push_header
from footfall.operators.ordered import compute_exact_medians
from footfall.runtime import checkpointed

# The traversal state holds a label for each visited value, plus the values of the next level.
_PATH_VALUES_TYPE = "array<struct<path:string,value:variant>>"
_TRAVERSAL_STATE_TYPE = f"struct<seen:array<string>,next:{_PATH_VALUES_TYPE}>"

# Nesting depth of a visit record. Only deeper lines are scanned for an upper bound on their depth.
_TYPICAL_DEPTH = 7


def profile_schema(lines: DataFrame) -> DataFrame:
    """Count each JSON path and type in lines holding a single JSON object, to detect schema drift.

    Paths look like ``events[].event.details.price``. Each line is parsed as in the load jobs and
    traversed breadth-first, to any depth, in one scan. Only the counts are shuffled.
    """

    def build_label_counts(labels: Column) -> Column:
        def with_counts(values: Column, occurrences: int, line_count: int) -> Column:
            return F.transform(
                values, lambda v: F.struct(v, F.lit(occurrences), F.lit(line_count))
            )

        counts_type = "array<struct<label:string,occurrences:int,lines:int>>"
        parts = with_counts(labels, 1, 0), with_counts(F.array_distinct(labels), 0, 1)
        return F.concat(*[part.cast(counts_type) for part in parts])

    sums = [F.sum(name).alias(name) for name in ("occurrences", "lines")]
    type_and_path = F.split("label", " ", 2)
    return (
        lines.select(
            "file_name",
            F.inline(let(_extract_typed_paths(F.col("line")), build_label_counts)),
        )
        # Taking the min of a string here would force this large aggregation to be sort-based.
        .groupBy("label", "file_name")
        .agg(*sums)
        .groupBy("label")
        .agg(*sums, F.min("file_name").alias("first_file"))
        .select(
            type_and_path[1].alias("path"), type_and_path[0].alias("json_type"), "*"
        )
        .drop("label")
    )


def push_delivery_report(
    requests: DataFrame, late_after: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Report requests, redeliveries and lag per arrival hour, to gauge a stream's lateness.

    A request is unreadable if it lacks a message id or a publish time. Lag is in seconds and is
    measured only for the first delivery of each message.
    """
    headers = checkpointed(with_push_header(requests).drop("body"))
    is_readable = F.col("message_id").isNotNull() & F.col("publish_time").isNotNull()
    lags = (
        headers.filter(is_readable)
        .groupBy("message_id")
        .agg(
            F.min(F.struct("received_at", "request_id", "publish_time")).alias("first")
        )
        .select(
            truncate_to_hour("first.received_at").alias("hour"),
            micros_between("first.publish_time", "first.received_at").alias("lag"),
        )
    )
    first_delivery_stats = lags.groupBy("hour").agg(
        F.count("*").alias("firsts"),
        F.count_if(F.col("lag") > micros(late_after)).alias("late"),
        F.max("lag").alias("max_lag"),
    )
    return (
        headers.groupBy(truncate_to_hour("received_at").alias("hour"))
        .agg(F.count("*").alias("requests"), F.count_if(is_readable).alias("readable"))
        .join(first_delivery_stats, "hour", "left")
        .join(compute_exact_medians(lags, ["hour"], "lag"), "hour", "left")
        .select(
            "hour",
            "requests",
            (F.col("requests") - F.col("readable")).alias("unreadable"),
            (F.col("readable") - F.zeroifnull("firsts")).alias("redeliveries"),
            F.zeroifnull("late").alias("late"),
            (F.col("median") / 1e6).alias("median_lag"),
            (F.col("max_lag") / 1e6).alias("max_lag"),
        )
    )


def _extract_typed_paths(line: Column) -> Column:
    """Return a ``"<type> <path>"`` label for every value below the root of a JSON object."""

    def traverse(state: Column, levels: Column) -> Column:
        return F.aggregate(
            F.array_repeat(F.lit(0), levels), state, lambda acc, _: _traverse_level(acc)
        )

    def finish_traversal(state: Column) -> Column:
        bracket_count = F.regexp_count(line, F.lit(r"[\[{]"))
        levels = F.least(bracket_count, F.lit(js.MAX_DEPTH))
        return F.when(F.size(state["next"]) > 0, traverse(state, levels)).otherwise(
            state
        )["seen"]

    root_fields = _extract_field_values(js.json_object(line, js.OBJECT_TYPE), F.lit(""))
    return let(
        traverse(
            F.struct(F.array(), root_fields).cast(_TRAVERSAL_STATE_TYPE),
            F.lit(_TYPICAL_DEPTH),
        ),
        finish_traversal,
    )


def _traverse_level(state: Column) -> Column:
    def update_state(visited_nodes: Column) -> Column:
        seen = F.concat(state["seen"], visited_nodes["label"])
        return F.struct(seen, F.flatten(F.array_compact(visited_nodes["below"]))).cast(
            _TRAVERSAL_STATE_TYPE
        )

    next_state = let(F.transform(state["next"], _visit_node), update_state)
    return F.when(F.size(state["next"]) > 0, next_state).otherwise(state)


def _visit_node(found: Column) -> Column:
    """Return a struct of a JSON node's ``label`` and its direct children (``below``)."""
    path, value = found["path"], found["value"]

    def describe_node(parts: Column) -> Column:
        members = parts["members"]
        elements = parts["elements"]
        json_type = (
            F.when(members.isNotNull(), "object ")
            .when(elements.isNotNull(), "array ")
            .when(F.is_variant_null(value), "null ")
            .when(js.as_string(value).isNotNull(), "string ")
            .when(js.is_number(value), "number ")
            .otherwise("boolean ")
        )
        element_nodes = F.transform(
            elements, lambda e: F.struct(F.concat(path, F.lit("[]")), e)
        )
        children = F.coalesce(
            _extract_field_values(members, F.concat(path, F.lit("."))),
            element_nodes.cast(_PATH_VALUES_TYPE),
        )
        return F.struct(
            F.concat(json_type, path).alias("label"), children.alias("below")
        )

    members = value.try_cast(js.OBJECT_TYPE)
    elements = value.try_cast(js.ARRAY_TYPE)
    return let(
        F.struct(members.alias("members"), elements.alias("elements")), describe_node
    )


def _extract_field_values(members: Column, prefix: Column) -> Column:
    entries = F.map_entries(members)
    path_values = F.transform(
        entries, lambda m: F.struct(F.concat(prefix, m["key"]), m["value"])
    )
    return path_values.cast(_PATH_VALUES_TYPE)
