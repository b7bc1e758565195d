"""Parsing and rounding of numbers that arrive as text.

Exchanges send amounts as JSON numbers or as text, sometimes padded or
malformed ('', 'NaN', '1,234.50', 'n/a'). Spark's own string-to-double cast
accepts more than a decimal number ('NaN', 'Infinity', '1.5d'), so each
parser first checks the trimmed text against a pattern and only then casts.
All of it stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A decimal number without exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space of any kind (not only ' ')."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(c: Column) -> Column:
    """Trimmed text in plain or exponent notation as DOUBLE, else null."""
    t = trim_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(T.DoubleType()))


def is_plain_decimal(c: Column) -> Column:
    return F.coalesce(trim_space(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c: Column, dtype: T.DecimalType) -> Column:
    """Trimmed plain decimal text as ``dtype``, rounded half-up to its scale.

    Null when the text is not a plain decimal or does not fit the type.
    """
    t = trim_space(c)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast(dtype))


def round_half_up(c: Column, places: int) -> Column:
    """Round half-up to ``places`` and return DOUBLE.

    Decimals are rounded exactly; doubles are rounded on their shortest
    decimal representation, which is what a reader of the number sees.
    """
    return F.round(c, places).cast(T.DoubleType())


def ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, null when den is 0 or null."""
    n = num.cast(T.DoubleType())
    d = den.cast(T.DoubleType())
    return F.when(d != 0, n / d)
