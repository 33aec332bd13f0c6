"""Column expressions for names and text values.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation; there are no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a 32-bit integer: an optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Text that reads as a floating-point number: optional sign, digits with an optional
# fraction (or a bare fraction), and an optional exponent.
FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def last_name_part(name: Column) -> Column:
    """The part after the last '.', so 'accounts.customer_id' gives 'customer_id'."""
    return F.substring_index(name, ".", -1)


def strip_last_extension(file_name: Column) -> Column:
    """'loans.csv' gives 'loans' and 'loans.csv.bak' gives 'loans.csv'; no dot, no change."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def reads_as_integer(value: Column) -> Column:
    """True when text is an optionally signed run of digits within the 32-bit range."""
    return value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull()


def reads_as_float(value: Column) -> Column:
    """True when text is a decimal number with optional sign, fraction and exponent."""
    return value.rlike(FLOAT_PATTERN)


def reads_as(value: Column, type_name: Column) -> Column:
    """Whether text reads as the dictionary type ('integer' or 'float'); NULL for other types."""
    t = F.lower(type_name)
    return F.when(t == "integer", reads_as_integer(value)).when(t == "float", reads_as_float(value))


def normalized_text(value: Column) -> Column:
    """Lower-cased text without surrounding white space, for case-insensitive matching."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}
_FRACTIONAL_PREFIX = ("float", "double", "decimal")


def convert_text(text: Column, type_name: str) -> Column:
    """Text converted to a column type, NULL when it does not convert.

    Numbers must read as numbers: integral types take an optionally signed run of digits,
    fractional types a decimal number (so 'n/a', 'NaN' and ' 5' do not convert).  Strings take
    any text; other types follow Spark's own casts.
    """
    if type_name == "string":
        return text
    if type_name in _INTEGRAL:
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
    if type_name.startswith(_FRACTIONAL_PREFIX):
        return F.when(text.rlike(FLOAT_PATTERN), text.try_cast(type_name))
    return text.try_cast(type_name)
