"""Strict field parsing as Spark column expressions (JVM-side, inside whole-stage codegen).

Raw lines are split on a single separator character and read by 0-based position. A field that
is missing or does not parse yields null, and the caller decides whether the record is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: optional characters at or below U+0020 around an optional sign and ASCII
# digits. \z anchors at the very end, so a trailing line terminator above U+0020 (U+0085,
# U+2028) does not slip through as it would with $.
INTEGER_FIELD = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z"

# An access-log time field: dd/MM/yyyy:HH:mm:ss with exactly two digits per part and a
# four-digit year.
LOG_TIME_FIELD = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

# Largest magnitude of epoch seconds that still fits Spark's microsecond timestamps.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def field_count(text: Column, separator: str) -> Column:
    """Number of fields when splitting on every occurrence of one character (empty and trailing
    fields included): one more than the number of separators."""
    return F.length(text) - F.length(F.replace(text, F.lit(separator), F.lit(""))) + 1


def has_field(text: Column, separator: str, index: int) -> Column:
    """Whether splitting on one character gives more than ``index`` fields: the text before the
    ``index``-th separator is shorter than the text (byte lengths, no scan of the characters)."""
    if index == 0:
        return text.isNotNull()
    return F.octet_length(F.substring_index(text, separator, index)) < F.octet_length(text)


def nth_field(text: Column, separator: str, index: int) -> Column:
    """Field ``index`` (0-based) when splitting on every occurrence of one character, null when
    there are fewer fields. Works on the bytes in place, without building an array per row."""
    upto = F.substring_index(text, separator, index + 1)
    return F.when(has_field(text, separator, index), F.substring_index(upto, separator, -1))


def split_fields(text: Column, separator: str) -> Column:
    """Split on every occurrence of one literal character, keeping empty and trailing fields."""
    pattern = "\\" + separator if separator in r".$|()[]{}^?*+\\" else separator
    return F.split(text, pattern, -1)


def strict_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse an integer field; null unless it is a sign and digits within the range of ``dtype``,
    optionally surrounded by characters at or below U+0020.

    Spark's string-to-integer cast already accepts exactly that, except that it also trims DEL
    (U+007F); a field holding DEL is therefore rejected up front. This is equivalent to matching
    ``INTEGER_FIELD`` and about three times cheaper than a regular expression.
    """
    return F.when(~text.contains("\x7f"), text.try_cast(dtype))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a UTC instant; null when the instant is outside Spark's timestamp range."""
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def strict_log_time(text: Column) -> Column:
    """Parse a ``dd/MM/yyyy:HH:mm:ss`` field as a UTC instant; null unless it is a real time.

    The shape (two digits per part, four-digit year) is checked with one regular expression;
    the date parser then rejects impossible dates and times. An explicit ``+0000`` zone makes
    the instant independent of the session time zone.
    """
    utc = F.concat(text, F.lit("+0000"))
    return F.when(text.rlike(LOG_TIME_FIELD), F.try_to_timestamp(utc, F.lit("dd/MM/yyyy:HH:mm:ssZ")))
