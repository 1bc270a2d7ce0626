"""Safe casts for raw strings: unparseable values become null instead of failing the job.

Where Spark's cast is too permissive (``2018`` as a timestamp, ``1e3`` as money, ``NaN`` as a coordinate), the string
is validated against a regex first. Leading and trailing whitespace is always ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from orderlake.functions import ColumnOrName, as_column

ISO_TIME = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?)?"
DECIMAL_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)"
FLOATING_NUMBER = DECIMAL_NUMBER + r"([eE][+-]?\d{1,2})?"


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"^\s*{pattern}\s*\z"), text.try_cast(data_type))


def to_time(text: ColumnOrName) -> Column:
    """Parse an ISO date, with an optional time after a space or ``T``, as a timestamp; invalid dates become null."""
    return _cast_if_matches(text, ISO_TIME, "timestamp")


def to_int(text: ColumnOrName) -> Column:
    """Parse an optionally signed 32-bit integer; decimals such as ``3.0`` become null."""
    return as_column(text).try_cast("int")


def to_money(text: ColumnOrName) -> Column:
    """Parse a plain decimal number, rounding to cents with ties away from zero."""
    return _cast_if_matches(text, DECIMAL_NUMBER, "decimal(12,2)")


def to_degrees(text: ColumnOrName) -> Column:
    """Parse a coordinate with ``.`` as the decimal separator; ``NaN`` and infinities become null."""
    return _cast_if_matches(text, FLOATING_NUMBER, "double")
