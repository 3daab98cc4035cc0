"""The whole dump job against the feature SQL run over independently parsed
dump rows, and the post-count histograms against the binning rule."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postlens.plans import cohorts, etl, profile
from postlens.schemas import SUBMISSIONS
from tests.compare import assert_same_rows
from tests.test_chart_tables import check_histogram
from tests.test_dump_rules import expected_row

ARROW = {"boolean": pa.bool_(), "string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_dump_to_features(spark, tables_root, folder_name):
    folder = os.path.join(tables_root, folder_name)
    lines = pq.read_table(os.path.join(folder, "dump_lines.parquet")).to_pylist()
    records = []
    for r in lines:
        if r["line"].strip(" \t\r\n\f\v") == "":
            continue
        _, rec = expected_row(r["line"])
        records.append({k: (json.dumps(v[1]) if isinstance(v, tuple) else v) for k, v in rec.items()})
    schema = pa.schema([(f.name, ARROW[f.dataType.simpleString()]) for f in SUBMISSIONS.fields])
    table = pa.Table.from_pylist(records, schema=schema)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("submissions", table)
    expected = con.execute(etl.FEATURE_TABLE_SQL).fetchall()
    actual = [tuple(r) for r in etl.run_dump_to_features(spark, folder).collect()]
    assert_same_rows(actual, expected)


def test_post_count_histograms(spark, sf001):
    features = spark.read.parquet(os.path.join(sf001, "post_features.parquet"))
    balanced = cohorts.balance_cohorts(features)
    kept = cohorts.remove_common_authors(balanced).select("subreddit", "cohort", "post_count").collect()
    groups = {}
    for sub in ("AskReddit", "Jokes", "Showerthoughts"):
        for c in ("above", "below"):
            vals = [math.log10(r["post_count"]) for r in kept if r["subreddit"] == sub and r["cohort"] == c]
            groups[(sub, c)] = vals
    rows = profile.post_count_histograms(balanced).collect()
    check_histogram(rows, groups, 10, lambda r: (r["subreddit"], r["cohort"]))
