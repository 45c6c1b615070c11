"""Encoding helpers. Decoders are strict and return null on malformed input instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(data: Column) -> Column:
    return F.try_validate_utf8(data.cast("string"))


def from_base64(text: Column) -> Column:
    """Decode standard, padded base64 to bytes, ignoring whitespace."""
    stripped = F.regexp_replace(text, r"\s+", "")
    return F.when(
        F.octet_length(stripped) % 4 == 0, F.try_to_binary(stripped, F.lit("base64"))
    )


def to_base64(data: Column) -> Column:
    """Encode ``data`` as base64 without line breaks."""
    return F.regexp_replace(F.base64(data), r"\s+", "")


def replace_newlines(text: Column) -> Column:
    """Replace each CR and each LF in ``text`` with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
