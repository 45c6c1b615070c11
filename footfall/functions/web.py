"""Functions for parsing URLs, user agents and geolocation strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIRECT = "(direct)"

_LATITUDE_PATTERN = r"-?0*(90(\.0+)?|[1-8]?\d(\.\d+)?)"
_LONGITUDE_PATTERN = r"-?0*(180(\.0+)?|(1[0-7]|[1-9])?\d(\.\d+)?)"
_LOCATION_PATTERN = rf"\A *{_LATITUDE_PATTERN} *, *{_LONGITUDE_PATTERN} *\z"


def host(url: Column) -> Column:
    """Extract the lowercase host between the first ``://`` and the next ``/:?#``, or null if absent."""
    return _null_if_empty(F.lower(F.regexp_extract(url, r"://([^/:?#]*)", 1)))


def traffic_source(referrer: Column) -> Column:
    """Return the referrer's host, or ``(direct)`` if it has none."""
    return F.coalesce(host(referrer), F.lit(DIRECT))


def browser(user_agent: Column) -> Column:
    """Extract the browser name before the user agent's first slash, or null if it has no slash."""
    return F.when(user_agent.contains("/"), F.substring_index(user_agent, "/", 1))


def major_version(user_agent: Column) -> Column:
    """Extract the digits directly after the user agent's first slash, or null if there are none."""
    return _null_if_empty(F.regexp_extract(user_agent, r"\A[^/]*/(\d+)", 1))


def is_valid_location(location: Column) -> Column:
    """Return whether ``location`` is a ``lat,lng`` pair of plain decimals within the valid ranges."""
    return F.coalesce(location.rlike(_LOCATION_PATTERN), F.lit(False))


def grid_cell(location: Column) -> dict[str, Column]:
    """Return ``lat_cell`` and ``lng_cell``: the floored coordinates, or null for an invalid location."""
    is_valid = is_valid_location(location)
    return {
        name: F.when(
            is_valid,
            _floor_decimal_string(F.trim(F.substring_index(location, ",", index))),
        )
        for name, index in (("lat_cell", 1), ("lng_cell", -1))
    }


def _floor_decimal_string(text: Column) -> Column:
    """Floor a decimal string without a cast to double, which can round a long fraction to an integer."""
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return integer_part - text.rlike(r"\A-\d+\.\d*[1-9]").cast("int")


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))
