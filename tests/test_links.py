"""Links found by values, against plain Python."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import rows_of
from tablecheck.jobs.profiles import CHECKED_TABLES, foreign_key_discovery


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_links_among_the_checked_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = {}
    for t in CHECKED_TABLES:
        table = pq.read_table(os.path.join(data_dir, f"{t}.parquet"))
        for f in table.schema:
            if f.type in (pa.int64(), pa.string()):
                counts[t, f.name] = f.type, Counter(table.column(f.name).to_pylist())
    expected = []
    for child, (kind, values) in counts.items():
        for parent, (other, keys) in counts.items():
            is_key = keys and None not in keys and max(keys.values()) == 1
            shared = set(values) & set(keys) - {None}
            if child != parent and kind == other and is_key and shared:
                given = {v: n for v, n in values.items() if v is not None}
                expected.append((*child, *parent, len(given), len(shared), sum(n for v, n in given.items() if v not in keys)))
    got = foreign_key_discovery(spark, data_dir)
    columns = ["child_table", "child_column", "parent_table", "parent_column", "distinct_values", "matched_values", "orphan_rows"]
    assert rows_of(got, columns) == sorted(expected, key=repr)
    guarded = {(r["child_table"], r["child_column"], r["parent_table"]) for r in got.where("has_rule").collect()}
    assert ("account_txns", "account_id", "accounts") in guarded
