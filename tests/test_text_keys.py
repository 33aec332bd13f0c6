"""Splitting odd delimited lines, and matching keys of different number types."""

from pyspark.sql import functions as F

from tablecheck.functions.delimited import split_fields
from tablecheck.operators.checks import membership_metrics


def test_no_text_of_a_line_is_lost(spark):
    long = "x" * 200_000
    cases = [
        ('5" pipe,1', ",", ['5" pipe', "1"]),
        ('"open,1', ",", ['"open', "1"]),
        ('"a,b",""', ",", ['"a,b"', '""']),
        (f'"{long},{long}",2', ",", [f'"{long},{long}"', "2"]),
        ("a|b||c||", "||", ["a|b", "c", ""]),
        (f"{long}||1", "||", [long, "1"]),
        ("", ";", [""]),
    ]
    rows = spark.createDataFrame([(line, d) for line, d, _ in cases], "line string, d string")
    found = [r[0] for r in rows.select(split_fields(F.col("line"), F.col("d"))).collect()]
    assert found == [fields for _, _, fields in cases]


def test_fraction_is_no_parent_of_a_whole_number(spark):
    child = spark.createDataFrame([(1,), (2,)], "k int")
    parent = spark.createDataFrame([(1.5,), (2.0,)], "k double")
    assert membership_metrics(child, "k", parent, "k").first()["orphan_count"] == 1
