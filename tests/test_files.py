"""Landed-file job: parsing against Python's csv module, and the classic file cases."""

from __future__ import annotations

import csv
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablecheck.jobs import files as jobs
from tablecheck.operators import files
from tablecheck.sources import landed


def _python_cells(data_dir: str) -> list[tuple]:
    arrivals = pq.read_table(os.path.join(data_dir, "file_arrivals.parquet")).to_pylist()
    lines = pq.read_table(os.path.join(data_dir, "file_lines.parquet")).to_pylist()
    delim = {a["file_id"]: a["delimiter"] for a in arrivals}
    by_file = defaultdict(list)
    for row in lines:
        by_file[row["file_id"]].append((row["line_no"], row["line"]))
    out = []
    for fid, rows in by_file.items():
        if fid not in delim:
            continue
        rows.sort()
        parsed = [next(csv.reader([text], delimiter=delim[fid], quotechar='"')) if text != "" else [""] for _, text in rows]
        header = [h if h != "" else None for h in parsed[0]]
        for row_no, fields in enumerate(parsed[1:], start=1):
            for pos, name in enumerate(header, start=1):
                v = fields[pos - 1] if pos - 1 < len(fields) else None
                out.append((fid, row_no, pos, name, v if v != "" else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cells_match_python_csv(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = sorted(
        (tuple(r) for r in jobs.landed_csv_rows(spark, data_dir).select("file_id", "row_no", "column_pos", "column_name", "value").collect()),
        key=repr,
    )
    assert got == _python_cells(data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_header_groups_match_python_csv(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    arrivals = {a["file_id"]: a for a in pq.read_table(os.path.join(data_dir, "file_arrivals.parquet")).to_pylist()}
    first = {}
    for row in pq.read_table(os.path.join(data_dir, "file_lines.parquet")).to_pylist():
        if row["line_no"] == 1 and row["file_id"] in arrivals:
            first[row["file_id"]] = row["line"]
    groups = defaultdict(list)
    for fid, text in first.items():
        a = arrivals[fid]
        fields = next(csv.reader([text], delimiter=a["delimiter"], quotechar='"')) if text != "" else [""]
        table = a["file_name"].rsplit(".", 1)[0] if "." in a["file_name"] else a["file_name"]
        groups[(table, tuple(f if f != "" else None for f in fields))].append(a["arrived_at"])
    expected = sorted(((t, list(h), len(h), len(ts), min(ts), max(ts)) for (t, h), ts in groups.items()), key=repr)
    got = sorted((tuple(r) for r in jobs.file_header_groups(spark, data_dir).collect()), key=repr)
    assert got == expected


DICTIONARY = [("items", "id", "integer", "Y"), ("items", "name", "String", "y"), ("items", "price", "FLOAT", "N")]

# Made-up delivered files for the test: (file name, delimiter, lines) per case.
CASES = {
    "valid": ("items.csv", ",", ["id,name,price", "1,pen,1.5", "2,ink,"]),
    "reordered": ("items.csv", ",", ["name,note,price,id", "pen,x,1.5,1"]),
    "semicolon": ("items.csv", ";", ["id;name;price", "1;pen;1.5"]),
    "empty": ("items.csv", ",", []),
    "header_only": ("items.csv", ",", ["id,name,price"]),
    "no_header": ("items.csv", ",", ["1,pen,1.5", "2,ink,2.5"]),
    "wrong_case": ("items.csv", ",", ["ID,name,price", "1,pen,1.5"]),
    "bad_values": ("items.csv", ",", ["id,name,price", "x,pen,1.5", "1.5,ink,abc"]),
    "missing_values": ("items.csv", ",", ["id,name,price", ",pen,1.5", '2,"",2.5']),
    "unknown_table": ("other.csv", ",", ["id,name,price", "1,pen,1.5"]),
    "quoted_delimiter": ("items.csv", ",", ["id,name,price", '1,"pen, blue",1.5']),
    "short_row": ("items.csv", ",", ["id,name,price", "1,pen"]),
}

EXPECTED_STATUS = {
    "valid": ("valid", []),
    "reordered": ("valid", []),
    "semicolon": ("valid", []),
    "empty": ("empty_file", None),
    "header_only": ("no_data_rows", None),
    "no_header": ("invalid_columns", ["missing_column:id", "missing_column:name", "missing_column:price"]),
    "wrong_case": ("invalid_columns", ["missing_column:id"]),
    "bad_values": ("invalid_columns", ["wrong_type:id", "wrong_type:price"]),
    "missing_values": ("invalid_columns", ["null_in_required:id", "null_in_required:name"]),
    "unknown_table": ("no_dictionary_entry", None),
    "quoted_delimiter": ("valid", []),
    "short_row": ("valid", []),
}


@pytest.fixture(scope="module")
def case_check(spark):
    arrivals, lines = [], []
    for i, (case, (name, delim, text)) in enumerate(sorted(CASES.items()), start=1):
        arrivals.append((i, f"/landing/{case}/", name, sum(len(t) + 1 for t in text), delim))
        lines.extend((i, n, t) for n, t in enumerate(text, start=1))
    a = spark.createDataFrame(arrivals, "file_id bigint, dir_path string, file_name string, byte_size bigint, delimiter string")
    a = a.withColumn("arrived_at", a.file_id.cast("timestamp"))
    lf = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    d = spark.createDataFrame(DICTIONARY, "table_name string, column_name string, data_type string, is_not_null string")
    ids = {case: i for i, case in enumerate(sorted(CASES), start=1)}
    return files.FileCheck(a, lf, d), ids


def test_file_cases(case_check):
    check, ids = case_check
    status = {r["file_id"]: (r["status"], r["finding_count"]) for r in check.file_status().collect()}
    validation = {r["file_id"]: sorted(r["findings"]) for r in check.dictionary_validation().collect()}
    for case, (want_status, want_findings) in EXPECTED_STATUS.items():
        fid = ids[case]
        assert status[fid][0] == want_status, case
        if want_findings is not None:
            assert validation[fid] == want_findings, case
            assert status[fid][1] == (len(want_findings) if want_status == "invalid_columns" else 0)


def test_error_counts(case_check):
    check, ids = case_check
    types = {(r["file_id"], r["column_name"]): r["error_count"] for r in check.column_types().collect()}
    assert types == {(ids["bad_values"], "id"): 2, (ids["bad_values"], "price"): 1}
    nulls = {(r["file_id"], r["column_name"]): r["error_count"] for r in check.not_null_contract().collect()}
    assert nulls == {(ids["missing_values"], "id"): 1, (ids["missing_values"], "name"): 1}


def test_missing_expected_files(spark):
    a = spark.createDataFrame([(1, "/d1/", "a.csv"), (2, "/d2/", "b.csv")], "file_id bigint, dir_path string, file_name string")
    got = sorted(tuple(r) for r in files.missing_expected_files(a, [("a.csv", 1), ("b.csv", 2)]).collect())
    assert got == [("/d1/", "b.csv", 2), ("/d2/", "a.csv", 1)]


def test_lines_from_real_files(spark, tmp_path):
    # Made-up files for the test; the second one is larger than one read split.
    small = tmp_path / "items.csv"
    small.write_text("id,name,price\n1,pen,1.5\n2,ink,\n")
    big = tmp_path / "big.csv"
    big.write_text("".join(f"{i},row{i}\n" for i in range(1, 20001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = landed.lines_from_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = defaultdict(dict)
    for r in got:
        by_file[os.path.basename(r["file_path"])][r["line_no"]] = r["line"]
    assert by_file["items.csv"] == {1: "id,name,price", 2: "1,pen,1.5", 3: "2,ink,"}
    assert by_file["big.csv"] == {i: f"{i},row{i}" for i in range(1, 20001)}


def test_file_cases_from_storage(spark, tmp_path):
    """The same cases as real files on storage, plus an absent path."""
    from tablecheck.sources.delimited import landed_from_storage, read_delimited

    paths, ids = [], {}
    for case, (name, delim, text) in sorted(CASES.items()):
        folder = tmp_path / case
        folder.mkdir()
        (folder / name).write_text("".join(t + "\n" for t in text))
        paths.append(str(folder / name))
        ids[case] = len(paths)
    paths.append(str(tmp_path / "absent" / "items.csv"))
    arrivals, lines, missing = landed_from_storage(spark, paths)
    # The semicolon file declares its own delimiter.
    arrivals = arrivals.withColumn(
        "delimiter", F.when(arrivals.file_id == ids["semicolon"], F.lit(";")).otherwise(arrivals.delimiter)
    )
    assert missing == [paths[-1]]
    d = spark.createDataFrame(DICTIONARY, "table_name string, column_name string, data_type string, is_not_null string")
    status = {r["file_id"]: r["status"] for r in files.FileCheck(arrivals, lines, d).file_status().collect()}
    for case, (want, _) in EXPECTED_STATUS.items():
        assert status[ids[case]] == want, case
    valid = read_delimited(spark, paths[ids["valid"] - 1]).collect()
    assert [tuple(r) for r in valid] == [("1", "pen", "1.5"), ("2", "ink", None)]


def test_folder_of_real_files(spark, tmp_path):
    """The same cases in folders with odd names; the empty file is there, the absent one is not."""
    root = tmp_path / "landing zone"
    for case, (name, _, text) in CASES.items():
        folder = root / f"{case} +é"
        folder.mkdir(parents=True)
        (folder / name).write_text("".join(t + "\n" for t in text))
    delimiters = spark.createDataFrame([("/semicolon +é/", "items.csv", ";")], "dir_path string, file_name string, delimiter string")
    dictionary = spark.createDataFrame(DICTIONARY, "table_name string, column_name string, data_type string, is_not_null string")
    config = spark.createDataFrame([(1, "file", "items.csv")], "config_key int, source_type string, source_file_name string")
    got = {r["dir_path"]: r for r in jobs.check_folder(spark, str(root), delimiters, dictionary, config).collect() if r["file_name"] == "items.csv"}
    for case, (want, _) in EXPECTED_STATUS.items():
        row = got[f"/{case} +é/"]
        if case == "unknown_table":
            assert (row["status"], row["byte_size"]) == ("file_missing", None)
        else:
            assert (row["status"], row["byte_size"]) == (want, sum(len(t) + 1 for t in CASES[case][2])), case
