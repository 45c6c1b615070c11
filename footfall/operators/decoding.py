"""Decode messages and push requests into raw visit lines, in batch or streaming queries.

Records that cannot be decoded are kept with a null ``line`` and their payload in ``undecoded``, so
the parser can emit them as dead letters.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from footfall.functions import json_values as js
from footfall.functions.binding import let
from footfall.functions.encoding import from_base64, to_base64, decode_utf8
from footfall.schemas import make_struct


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace ``data`` with its UTF-8 text in ``line``, keeping invalid payloads as base64."""
    data = F.col("data")
    return (
        messages.withColumn("line", decode_utf8(data))
        .withColumn("undecoded", F.when(F.col("line").isNull(), to_base64(data)))
        .drop("data")
    )


def decode_push_requests(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with its base64-decoded ``message.data`` text in ``line``."""
    data = js.as_string(_parse_push_message("data")["data"])
    return (
        requests.withColumn("line", decode_utf8(let(data, from_base64)))
        .withColumn("undecoded", F.when(F.col("line").isNull(), F.col("body")))
        .drop("body")
    )


def with_push_header(requests: DataFrame) -> DataFrame:
    """Add ``message_id`` and ``publish_time`` from the request ``body``, or null if unavailable."""
    header = F.transform(
        F.array(_parse_push_message("messageId", "publishTime")),
        lambda message: F.struct(
            js.as_string(message["messageId"]).alias("message_id"),
            js.as_time(message["publishTime"]).alias("publish_time"),
        ),
    )
    return requests.select("*", F.inline(header))


def _parse_push_message(*field_names: str) -> Column:
    """Parse the given ``message`` fields from the request ``body`` into a struct of variants."""
    envelope_schema = make_struct(
        message=make_struct(**dict.fromkeys(field_names, VariantType()))
    )
    return js.json_object(F.col("body"), envelope_schema)["message"]
