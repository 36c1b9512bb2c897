"""Strict text parsers. Each returns null for invalid input instead of raising an error."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

Converter = Callable[[Column], Column]


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the whole text matches; unlike ``$``, this allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def prevent_inlining(value: Column) -> Column:
    """Wrap a new column's expression so Spark does not inline it into each downstream filter."""
    return explode(array(value))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def plain_decimal(text: Column) -> Column:
    """Parse a double from digits with an optional minus sign and optional fractional part."""
    return when(matches_fully(text, r"-?[0-9]+(\.[0-9]+)?"), text.try_cast("double"))


def plain_integer(text: Column) -> Column:
    """Parse a 64-bit integer from digits with an optional minus sign."""
    return when(matches_fully(text, "-?[0-9]+"), text.try_cast("bigint"))


def from_tenths(text: Column) -> Column:
    """Parse a plain decimal given in tenths and convert it to base units."""
    return plain_decimal(text) / 10


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(
        matches_fully(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def compact_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyyMMdd`` format."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(matches_fully(text, "(?!0000)[0-9]{8}"), iso_text.try_cast("date"))


def minute_of_day(text: Column) -> Column:
    """Parse an ``HHMM`` time, from ``0000`` through ``2400``, as minutes since midnight."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(3, 2).try_cast("int")
    return when(matches_fully(text, "([01][0-9]|2[0-3])[0-5][0-9]|2400"), minutes)


def split_fields(line: Column, delimiter: str, quoted: bool = False) -> Column:
    """Split a line into fields, keeping trailing empty fields.

    With ``quoted``, a double-quoted field may contain the delimiter and quotes escaped by doubling.
    Quotes that do not enclose a whole field are treated as literal characters.
    """
    if len(delimiter) != 1:
        raise ValueError(f"the delimiter must be one character, not {delimiter!r}")
    separator = delimiter if delimiter.isspace() else re.escape(delimiter)
    plain_fields = split(line, separator)
    if not quoted:
        return plain_fields

    quoted_pattern = '"[^"]*+(?:""[^"]*+)*+"'

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(matches_fully(field, quoted_pattern), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit(delimiter)),
        lit(f"({quoted_pattern}|[^{separator}]*+){separator}"),
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(plain_fields)
