"""Parsing, validation and normalisation of stop ids and free-text labels.

A station number appears in three formats: a plain id (`1000237`), a station group id
(`Parent1000237`) and a platform id (`1000237:0:B`).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    substr,
    substring_index,
    trim,
    when,
)

GROUP_PREFIX = "Parent"


def is_group_id(stop_id: Column) -> Column:
    """Check whether the id refers to a station group."""
    return stop_id.startswith(GROUP_PREFIX)


def strip_group_prefix(stop_id: Column) -> Column:
    """Convert a group id to its station id, leaving other ids unchanged."""
    unprefixed_id = substr(stop_id, lit(len(GROUP_PREFIX) + 1))
    return when(is_group_id(stop_id), unprefixed_id).otherwise(stop_id)


def strip_platform_suffix(stop_id: Column) -> Column:
    """Return the part of the id before the first colon."""
    return substring_index(stop_id, ":", 1)


def station_of(stop_id: Column) -> Column:
    """Extract the station id, as a string, from a stop id in any format."""
    return strip_platform_suffix(strip_group_prefix(stop_id))


def station_number(stop_id: Column) -> Column:
    """Cast the id to a long, or return null if the cast does not round-trip (e.g. `007` or `+7`).

    Casting the small stops table lets the large events table be joined on its integer key.
    """
    number = stop_id.try_cast("long")
    return when(number.cast("string") == stop_id, number)


def is_composite_id(stop_id: Column) -> Column:
    """Check whether the id is a well-formed group or platform id."""
    hex_digits = "[0-9A-Fa-f]+"
    return stop_id.rlike(
        rf"\A(?:{GROUP_PREFIX}{hex_digits}|{hex_digits}(?::{hex_digits})++)\z"
    )


def is_invalid_id(stop_id: Column) -> Column:
    """Check whether the raw id cannot be matched to a station number."""
    return (
        (length(trim(stop_id)) <= 2)
        | is_group_id(stop_id)
        | ~stop_id.rlike("[A-Za-z0-9]")
        | stop_id.like("%:%:%")
    )


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a name or transport mode."""
    return lower(trim(text))
