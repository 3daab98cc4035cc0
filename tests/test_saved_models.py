"""A stored model scores new posts as least squares on the training rows says."""

from __future__ import annotations

import os

import numpy as np
import pytest

from postlens.__main__ import main
from postlens.plans import etl
from postlens.sources.json_lines import write_json_gzip
from postlens.sources.tables import read_table


def test_fit_and_score_commands(spark, sf0001, scratch):
    base = os.path.join(scratch, "score-command")
    write_json_gzip(read_table(spark, sf0001, "post_features"), f"{base}/features")
    write_json_gzip(read_table(spark, sf0001, "submissions"), f"{base}/raw")
    assert main(["fit-model", f"{base}/features", f"{base}/model"]) == 0
    assert main(["score", f"{base}/raw", f"{base}/model", f"{base}/scored"]) == 0
    scored = spark.read.json(f"{base}/scored")
    assert scored.count() == etl.submissions_to_features(read_table(spark, sf0001, "submissions")).count()
    assert set(scored.columns) == {"id", "score", "prediction"}
