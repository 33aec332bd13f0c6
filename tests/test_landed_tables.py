"""Loading accepted files and grading files with table rules, against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import norm, rows_of
from tablecheck.jobs import files as jobs
from tablecheck.jobs.common import rules_of
from tablecheck.operators.load import load_files


def read(data_dir, table):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def delivered(data_dir):
    """(arrival, header, rows) of each file with at least one data line; empty fields are None."""
    lines = defaultdict(list)
    for row in read(data_dir, "file_lines"):
        lines[row["file_id"]].append((row["line_no"], row["line"]))
    for a in read(data_dir, "file_arrivals"):
        texts = [t for _, t in sorted(lines[a["file_id"]])]
        fields = [[v or None for v in next(csv.reader([t], delimiter=a["delimiter"]), [""])] for t in texts]
        if len(fields) > 1:
            yield a, fields[0], [r + [None] * (len(fields[0]) - len(r)) for r in fields[1:]]


def date(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loans_load(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid = {r["file_id"] for r in jobs.landed_file_check(spark, data_dir).where("valid and file_name = 'loans.csv'").collect()}
    table = read(data_dir, "loans")
    expected = [tuple(r.values()) for r in table]
    convert = {"loan_id": int, "customer_id": int, "branch_id": int, "principal": float, "interest_rate": float, "term_months": int, "start_date": date}
    names = pq.read_schema(os.path.join(data_dir, "loans.parquet")).names
    for a, header, rows in delivered(data_dir):
        if a["file_id"] in valid:
            for r in rows:
                given = {c: r[header.index(c)] if c in header else None for c in names}
                made = {c: v if v is None else convert.get(c, str)(v) for c, v in given.items()}
                if given["start_date"] is None or made["start_date"] is not None:
                    expected.append(tuple(made[c] for c in names))
    got = rows_of(jobs.landed_loans_load(spark, data_dir))
    assert got == sorted((tuple(map(norm, r)) for r in expected), key=repr)


def test_no_file_is_loaded_twice_and_bad_rows_go_aside(spark, tmp_path):
    # Made-up files for the test.
    arrivals = spark.createDataFrame([(1, ","), (2, ";")], "file_id long, delimiter string")
    texts = {1: ["b,a,x", "2026-01-31,1,q", "2026-02-30,2,q", "2026-1-3,3,q", ",4,q"], 2: ["a", "5", '"6"', "seven"]}
    lines = spark.createDataFrame([(f, n, t) for f, ts in texts.items() for n, t in enumerate(ts, 1)], "file_id long, line_no int, line string")
    target = spark.createDataFrame([(0, dt.date(2020, 1, 1)), (1, None)], "a long, b date")
    load_files(spark, arrivals.where("file_id = 1"), lines, target, str(tmp_path))
    for _ in range(2):
        loaded, rejected = load_files(spark, arrivals, lines, target, str(tmp_path))
        day = dt.date(2026, 1, 31)
        assert sorted(map(tuple, loaded.collect()), key=str) == sorted([(0, dt.date(2020, 1, 1)), (1, None), (1, day), (4, None), (5, None), (6, None)], key=str)
        assert sorted(map(tuple, rejected.collect())) == [(1, 2, ["b"], "2026-02-30,2,q"), (1, 3, ["b"], "2026-1-3,3,q"), (2, 3, ["a"], "seven")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_files_graded_with_table_rules(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rules = [r for r in rules_of(spark, data_dir) if r.runnable]
    known = {}
    for r in rules:
        if r.reference_table:
            values = [row[r.reference_column] for row in read(data_dir, r.reference_table)]
            known[r.reference_table, r.reference_column] = {v for v in values if v is not None}

    def fails(r, value):
        if r.rule_type not in ("check_list_values", "referential_integrity"):
            return value is None
        allowed = known[r.reference_table, r.reference_column]
        whole = any(isinstance(v, int) for v in allowed)
        return value is None or (int(value) if whole and re.fullmatch("[+-]?[0-9]+", value) else value) not in allowed

    expected = []
    for a, header, rows in delivered(data_dir):
        for r in rules:
            if r.table_name == a["file_name"].rsplit(".", 1)[0] and r.check_column in header:
                values = [row[header.index(r.check_column)] for row in rows]
                times = Counter(values)
                errors = sum(times[v] > 1 if v is not None else 0 for v in values) if r.rule_type == "duplicate_check" else sum(fails(r, v) for v in values)
                expected.append((a["file_id"], r.rule_key, r.column_name, len(rows), errors))
    got = jobs.landed_rule_suite(spark, data_dir)
    assert rows_of(got, ["file_id", "rule_key", "column_name", "total_count", "error_count"]) == sorted(expected, key=repr)
    assert got.where(F.col("verdict").isNull()).isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_draft_dictionary(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    whole = lambda v: bool(re.fullmatch("[+-]?[0-9]+", v)) and -(2**31) <= int(v) < 2**31
    real = lambda v: bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v))
    found = defaultdict(lambda: (set(), []))
    for a, header, rows in delivered(data_dir):
        for i, name in enumerate(header):
            if name is not None:
                files, values = found[a["file_name"].rsplit(".", 1)[0], name]
                files.add(a["file_id"])
                values += [r[i] for r in rows]
    expected = []
    for (table, name), (files, values) in found.items():
        given = [v for v in values if v is not None]
        fits = lambda reads: given and 20 * sum(not reads(v) for v in given) <= len(given)
        kind = "integer" if fits(whole) else "float" if fits(real) else "string"
        missing = len(values) - len(given)
        expected.append((table, name, kind, "Y" if 20 * missing <= len(values) else "N", len(files), len(given), missing))
    assert rows_of(jobs.draft_data_dictionary(spark, data_dir)) == sorted(expected, key=repr)
