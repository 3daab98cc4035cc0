"""Dump parsing against a direct implementation of the field rules with the
standard json module, on the real dump lines (clean and odd)."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from postlens.schemas import SUBMISSIONS
from postlens.plans.etl import run_parse_submission_dump

INT_RANGE = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def expected_value(kind, present, value):
    if not present or value is None:
        return None
    if kind in INT_RANGE:
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        lo, hi = INT_RANGE[kind]
        return value if lo <= value <= hi else None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    if isinstance(value, str):
        return value
    return ("json", value)


def expected_row(line):
    try:
        rec = json.loads(line)
    except ValueError:
        rec = None
    if not isinstance(rec, dict):
        return True, {f.name: None for f in SUBMISSIONS.fields}
    out = {}
    for f in SUBMISSIONS.fields:
        out[f.name] = expected_value(f.dataType.simpleString(), f.name in rec, rec.get(f.name))
    return False, out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_parsed_fields_follow_the_rules(spark, tables_root, folder_name):
    folder = os.path.join(tables_root, folder_name)
    lines = pq.read_table(os.path.join(folder, "dump_lines.parquet")).to_pylist()
    got = {(r["file_name"], r["line_no"]): r for r in run_parse_submission_dump(spark, folder).collect()}
    kept = [r for r in lines if r["line"].strip(" \t\r\n\f\v") != ""]
    assert len(got) == len(kept)
    for r in kept:
        corrupt, want = expected_row(r["line"])
        row = got[(r["file_name"], r["line_no"])]
        assert row["corrupt"] == corrupt, r
        for name, value in want.items():
            if isinstance(value, tuple):
                assert json.loads(row[name]) == value[1], (name, r["line_no"])
            else:
                assert row[name] == value, (name, r["file_name"], r["line_no"], row[name], value)
