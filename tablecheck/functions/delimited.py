"""Splitting delimited text lines into fields with built-in expressions.

A field that holds the delimiter is wrapped in double quotes, and a doubled quote inside a
quoted field stands for one quote.  The delimiter is a per-row column (each landed file
declares its own), so the split pattern is built per row; Spark keeps the last compiled
pattern, and rows of one file share it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, delimiter: Column) -> Column:
    """array<string> of the raw fields of ``line``, quotes still in place.

    Each field is followed by a delimiter once one is appended to the line, so one match of
    (quoted field | text up to the next delimiter) + delimiter is one field.  A quote that
    does not wrap a whole field is ordinary text.  An empty line is one empty field.  The
    possessive pattern never goes back, so fields may be of any length; the delimiter may have
    several characters.
    """
    one = F.length(delimiter) == 1
    literal = F.concat(F.lit("\\x{"), F.hex(F.ascii(delimiter)), F.lit("}"))
    literal = F.when(one, literal).otherwise(F.concat(F.lit("\\Q"), delimiter, F.lit("\\E")))
    plain = F.when(one, F.concat(F.lit("[^"), literal, F.lit("]*+"))).otherwise(
        F.concat(F.lit("(?:(?!"), literal, F.lit(")[\\s\\S])*+"))
    )
    pattern = F.concat(F.lit('("[^"]*+(?:""[^"]*+)*+"|'), plain, F.lit(")"), literal)
    return F.regexp_extract_all(F.concat(line, delimiter), pattern, F.lit(1))


def clean_field(field: Column) -> Column:
    """Remove wrapping quotes and undouble inner quotes; empty and quoted-empty become NULL."""
    quoted = field.rlike('^".*"$') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when(field.isNull() | (field == "") | (field == '""'), F.lit(None).cast("string"))
        .when(quoted, inner)
        .otherwise(field)
    )


def parse_fields(line: Column, delimiter: Column) -> Column:
    """array<string> of cleaned field values of a delimited line."""
    return F.transform(split_fields(line, delimiter), clean_field)
